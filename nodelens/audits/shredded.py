"""Audits of shredded transactions and summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from nodelens.functions.quantities import hex_to_long, is_quantity
from nodelens.operators.transactions import SNAPSHOT_KEY, is_set_code
from nodelens.schemas import POOL_STATUSES

_DECODED_FIELDS = (
    "gas",
    "gas_price",
    "max_fee_per_gas",
    "max_priority_fee_per_gas",
    "nonce",
    "type_hex",
)


def count_decoding_outcomes(shredded: DataFrame) -> DataFrame:
    """Count decoded, missing, malformed and overflowing values for each decoded field."""
    auths = shredded.filter(is_set_code(col("type_hex"))).select(
        explode("authorization_list").alias("element")
    )
    auths = auths.select(
        *(col("element")[name].alias(f"auth_{name}") for name in ("chain_id", "nonce"))
    )
    raw_values = shredded.unpivot([], list(_DECODED_FIELDS), "field_name", "text")
    raw_values = raw_values.unionByName(
        auths.unpivot([], auths.columns, "field_name", "text")
    )

    text, value = col("text"), col("value")
    outcome = (
        when(value.isNotNull(), "decoded")
        .when(text.isNull(), "missing")
        .when(is_quantity(text), "overflow")
        .otherwise("malformed")
    )
    return (
        raw_values.withColumn("value", hex_to_long(text))
        .withColumn(
            "value",
            when(col("field_name") == "type_hex", value.try_cast("int")).otherwise(
                value
            ),
        )
        .groupBy("field_name", outcome.alias("verdict"))
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def reconcile_counts(summaries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare reported pool sizes with counts of distinct shredded hashes, per node and snapshot timestamp.

    The two come from separate calls to the node, so they may differ even if no data was lost.
    """
    has_timestamp = col("snapshot_timestamp").isNotNull()

    def is_in_pool(status: str) -> Column:
        return col("tx_hash").isNotNull() & (col("pool_status") == status)

    def counts_match(status: str) -> Column:
        return col(f"reported_{status}") == col(f"shredded_{status}")

    reported_counts = (
        summaries.filter(has_timestamp)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("summary_rows"),
            *(
                F.max(f"{status}_count").alias(f"reported_{status}")
                for status in POOL_STATUSES
            ),
        )
    )
    shredded_counts = (
        transactions.filter(has_timestamp)
        .groupBy(*SNAPSHOT_KEY, "tx_hash", "pool_status")
        .count()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("count").alias("transaction_rows"),
            *(
                count_if(is_in_pool(status)).alias(f"shredded_{status}")
                for status in POOL_STATUSES
            ),
        )
    )
    outcome = (
        when(col("summary_rows") == 0, "no_summary")
        .when(counts_match("pending") & counts_match("queued"), "match")
        .when(col("transaction_rows") == 0, "no_transactions")
        .otherwise("differs")
    )
    return (
        reported_counts.join(shredded_counts, SNAPSHOT_KEY, "full")
        .fillna(
            0,
            ["summary_rows", "transaction_rows", "shredded_pending", "shredded_queued"],
        )
        .select(
            *SNAPSHOT_KEY,
            "summary_rows",
            "transaction_rows",
            "reported_pending",
            "reported_queued",
            "shredded_pending",
            "shredded_queued",
            outcome.alias("verdict"),
        )
    )
