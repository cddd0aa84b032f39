"""Graph analytics on addresses. Every function takes the ``transactions`` table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
)

from nodelens.operators.graphs import connected_components, page_rank
from nodelens.operators.keyed import skew_join
from nodelens.operators.sightings import (
    get_authorization_observations,
    get_valid_observations,
)
from nodelens.storage import checkpoint_df


def cluster_addresses_by_delegation(transactions: DataFrame) -> DataFrame:
    """Cluster set-code senders and their delegates into connected components, which suggest a common operator.

    The cluster ID is the smallest address in the cluster.
    """
    delegations = get_authorization_observations(transactions).select(
        col("from_address").alias("source"), "delegate"
    )
    edges = checkpoint_df(
        delegations.withColumnRenamed("delegate", "target").dropna().distinct()
    )
    members = (
        edges.select(posexplode(array("source", "target")).alias("end", "vertex"))
        .groupBy("vertex")
        .agg(bool_or(col("end") == 1).alias("is_delegate"))
        .join(connected_components(edges), "vertex", "left")
        .withColumn("cluster_id", coalesce("component", "vertex"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        count_if("is_delegate").alias("cluster_delegates"),
    )
    return skew_join(members, cluster_sizes, "cluster_id").select(
        col("vertex").alias("address"),
        "cluster_id",
        "cluster_size",
        "cluster_delegates",
    )


def compute_pagerank(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the sender-to-recipient graph, weighting edges by distinct transaction count."""
    edges = (
        get_valid_observations(transactions)
        .dropna(subset=["from_address", "to_address"])
        .groupBy(col("from_address").alias("source"), col("to_address").alias("target"))
        .agg(count_distinct("tx_hash").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnsRenamed(
        {"vertex": "address", "incoming_weight": "incoming_txs"}
    )
