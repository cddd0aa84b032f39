"""Audits of the polled pool and memory feeds for dropped memory records and outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from nodelens.functions.times import HOUR, period_number, seconds_between
from nodelens.operators.keyed import skew_join
from nodelens.operators.memory import (
    RECORD_ORDER,
    SAMPLE_KEY,
    parse_memory_fields,
    split_records,
)
from nodelens.operators.ordered import with_previous
from nodelens.operators.transactions import has_pool_transactions
from nodelens.storage import checkpoint_df


def classify_memory_records(files: DataFrame) -> DataFrame:
    """Label each memory record as kept, as a duplicate of an earlier valid record, or with its validation error."""
    error = col("defect")
    position = struct(*RECORD_ORDER)
    records = checkpoint_df(
        parse_memory_fields(split_records(files)).select(
            *SAMPLE_KEY, *RECORD_ORDER, error
        )
    )
    first_valid = (
        records.filter(error.isNull())
        .groupBy(*SAMPLE_KEY)
        .agg(F.min(position).alias("kept"))
    )
    status = coalesce(error, when(position == col("kept"), "kept"), lit("duplicate"))
    return skew_join(records, first_valid, SAMPLE_KEY, "left").select(
        "node_id", "source_file", "record_no", "timestamp", status.alias("verdict")
    )


def detect_outages(
    summaries: DataFrame, memory_series: DataFrame, max_gap_seconds: int = 30
) -> DataFrame:
    """Find gaps over ``max_gap_seconds`` between consecutive valid polls of a node's ``pool`` or ``memory`` feed."""
    pool = summaries.filter(
        has_pool_transactions() & col("snapshot_timestamp").isNotNull()
    )
    polls = pool.select(
        "node_id",
        lit("pool").alias("feed"),
        col("snapshot_timestamp").alias("polled_at"),
    )
    polls = polls.distinct().union(
        memory_series.select("node_id", lit("memory"), "sampled_at")
    )
    gaps = with_previous(
        polls, ["node_id", "feed"], ["polled_at"], period_number("polled_at", HOUR)
    ).select(
        "node_id",
        "feed",
        col("previous.polled_at").alias("gap_start"),
        col("polled_at").alias("gap_end"),
        seconds_between("previous.polled_at", "polled_at").alias("gap_seconds"),
    )
    return gaps.filter(col("gap_seconds") > max_gap_seconds)
