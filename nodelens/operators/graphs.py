"""Connected components and PageRank implemented with iterative joins.

Each iteration is checkpointed to shared storage. This truncates the query plan and limits
recomputation after an executor failure to at most one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from nodelens.operators.keyed import skew_join
from nodelens.session import get_target_parallelism
from nodelens.storage import checkpoint_df, persisted

# Out-degree above which a vertex's outgoing edges are sharded across multiple tasks.
EDGES_PER_SHARD = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``vertex`` of the undirected edges ``source, target`` to the minimum vertex of its ``component``.

    The minimum vertex itself is omitted. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the iteration count grows
    logarithmically with chain length, and no neighbourhood is ever collected in a single task.
    """
    edges = links.filter(col("source") != col("target"))
    edges = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    while True:
        # Cache first so the checkpoint has accurate size statistics. Each join would square an estimate.
        with persisted(_small_star(_large_star(edges)).distinct()) as contracted:
            converged = _find_unconverged_vertices(contracted).count() == 0
            edges = checkpoint_df(contracted)
        if converged:
            return edges.select(
                col("high").alias("vertex"), col("low").alias("component")
            )


def _get_min_neighbours(edges: DataFrame, vertex_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(vertex_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum vertex in its neighbourhood."""
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum vertex among them."""
    joined = skew_join(edges, _get_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _find_unconverged_vertices(edges: DataFrame) -> DataFrame:
    """Return the vertices that are neither the centre nor a leaf of a star."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "vertex"))
    degrees = endpoints.groupBy("vertex").agg(
        count("*").alias("degree"), bool_or(col("end") == 0).alias("has_lesser")
    )
    return degrees.filter(col("has_lesser") & (col("degree") > 1))


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank over distinct edges ``source, target, weight``.

    Returns ``vertex, score, incoming_weight``. Scores start uniform and always sum to 1. Dangling
    vertices distribute their score across all vertices. Each score is therefore a shared base value
    plus the damped sum of incoming contributions (``received``), and only that sum is carried
    between iterations. Edges are partitioned once and cached.
    """
    edges = checkpoint_df(edges)
    vertices = checkpoint_df(_assign_vertex_ids(edges, edges_per_shard))
    vertex_count = vertices.count()
    contributions = vertices.select("id", "shards", lit(0.0).alias("received")).limit(0)
    score = lit(1 / max(vertex_count, 1))
    shard_ids = when(col("shards") > 0, sequence(lit(0), col("shards") - 1))
    num_partitions = min(
        get_target_parallelism(edges.sparkSession), edges.count() // edges_per_shard + 2
    )
    sharded = (
        _shard_edges(edges, vertices)
        .repartition(num_partitions, "id", "shard")
        .sortWithinPartitions("id", "shard")
    )

    with persisted(sharded) as cached_edges:
        for _ in range(iterations if vertex_count else 0):
            per_shard = contributions.select(
                "id", explode(shard_ids).alias("shard"), "received"
            )
            observation = Observation()
            contributions = checkpoint_df(
                cached_edges.join(per_shard, ["id", "shard"], "left")
                .groupBy(
                    col("target_id").alias("id"), col("target_shards").alias("shards")
                )
                .agg(F.sum(score * col("share")).alias("received"))
                .observe(observation, F.sum("received").alias("total"))
            )
            score = (
                1 - damping * observation.get["total"]
            ) / vertex_count + damping * coalesce("received", lit(0.0))
    return vertices.join(contributions, "id", "left").select(
        "vertex", score.alias("score"), "incoming_weight"
    )


def _assign_vertex_ids(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Return vertices with their weights and an ``id`` that is cheap to shuffle. Checkpoint to keep IDs stable."""
    endpoints = edges.select(
        "weight", posexplode(array("source", "target")).alias("end", "vertex")
    )
    is_outgoing = col("end") == 0
    vertices = endpoints.groupBy("vertex").agg(
        F.sum(when(is_outgoing, col("weight"))).alias("outgoing_weight"),
        F.sum(when(is_outgoing, 0).otherwise(col("weight"))).alias("incoming_weight"),
        ceil(count_if(is_outgoing) / edges_per_shard).alias("shards"),
    )
    return vertices.withColumn("id", monotonically_increasing_id())


def _shard_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Map edges to vertex IDs, then assign shards and normalize weights within each source vertex."""
    targets = vertices.selectExpr(
        "vertex AS target", "id AS target_id", "shards AS target_shards"
    )
    return (
        edges.join(vertices.withColumnRenamed("vertex", "source"), "source")
        .join(targets, "target")
        .select(
            "id",
            pmod(xxhash64("target"), col("shards")).alias("shard"),
            "target_id",
            "target_shards",
            (col("weight") / col("outgoing_weight")).alias("share"),
        )
    )
