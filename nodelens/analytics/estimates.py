"""Approximate dashboard metrics based on fixed-size sketches. Every function takes the ``transactions`` table.

Only sketches are shuffled, never raw hashes, addresses or fees.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lower,
    sequence,
    spark_partition_id,
    when,
)

from nodelens.functions.times import HOUR, period_start
from nodelens.operators.columns import filter_not_null
from nodelens.operators.sightings import fee_cap

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# KLL sketch size that keeps the rank error below 0.1%.
_KLL_SIZE = 4096

# A frequent-items sketch of this size overcounts by less than 0.05% of the total row count.
_MAX_TRACKED_ADDRESSES = 6000

# Number of groups used in the first stage of merging the per-partition sketches.
_MERGE_GROUPS = 256


def estimate_daily_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct transactions and senders per day, plus distinct senders over a trailing 7-day window."""
    day = col("snapshot_date")

    def current_day_value(name: str) -> Column:
        return F.max(when(col("days_later") == 0, col(name))).alias(name)

    def build_sketch(values: Column) -> Column:
        return hll_sketch_agg(values, _HLL_BITS)

    daily = (
        transactions.filter(day.isNotNull())
        .groupBy(day)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(build_sketch(col("tx_hash"))).alias("txs"),
            hll_sketch_estimate(
                build_sketch(when(col("is_eip7702"), col("tx_hash")))
            ).alias("set_code_txs"),
            build_sketch(lower("from_address")).alias("sender_sketch"),
        )
        .withColumn("senders", hll_sketch_estimate("sender_sketch"))
    )
    return (
        daily.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add(day, "days_later").alias("snapshot_date"))
        .agg(
            *map(current_day_value, ("row_count", "txs", "set_code_txs", "senders")),
            hll_sketch_estimate(hll_union_agg("sender_sketch")).alias("senders_7d"),
        )
        .filter(col("row_count").isNotNull())
    )


def estimate_hourly_fee_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate hourly quantiles of pending fee caps.

    Rows are not deduplicated, so each transaction is weighted by its time in the pool.
    The KLL sketch preserves 64-bit integers, whereas ``percentile_approx`` casts them to doubles.
    """
    pending = transactions.filter(
        (col("pool_status") == "pending") & col("snapshot_timestamp").isNotNull()
    )
    hourly = (
        filter_not_null(pending.withColumn("fee_cap", fee_cap()), "fee_cap")
        .groupBy(
            period_start("snapshot_timestamp", HOUR).alias("hour_start"),
            coalesce("is_eip7702", lit(False)).alias("is_set_code"),
        )
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_bigint("fee_cap", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"fee_cap_p{p}": kll_sketch_get_quantile_bigint("sketch", lit(p / 100))
        for p in percentiles
    }
    return hourly.withColumns(quantiles).drop("sketch")


def find_heavy_hitter_addresses(
    transactions: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Find senders and recipients that account for at least ``1 / share_denominator`` of the rows for their role.

    The sketch never undercounts, so there are no false negatives, but addresses just below the threshold
    may be included. This guarantee holds for thresholds down to 0.1%.
    """
    roles = transactions.select(
        lower("from_address").alias("sender"), lower("to_address").alias("recipient")
    )
    size = lit(_MAX_TRACKED_ADDRESSES)
    merged_sketches = (
        roles.unpivot([], roles.columns, "address_role", "address")
        .dropna(subset=["address"])
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("address_role", "merge_group")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", "address", size).alias("sketch"),
        )
        .groupBy("address_role")
        .agg(
            F.sum("rows").alias("role_rows"),
            call_function("approx_top_k_combine", "sketch", size).alias("sketch"),
        )
    )
    return (
        merged_sketches.select(
            "*", inline(call_function("approx_top_k_estimate", "sketch", size))
        )
        .filter(col("count") * share_denominator >= col("role_rows"))
        .select(
            "address_role",
            col("item").alias("address"),
            col("count").alias("estimated_rows"),
            "role_rows",
        )
    )
