"""Streaming jobs for the memory feed: ingest the time series and join it with pool summaries."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from nodelens.functions.times import MINUTE, period_number
from nodelens.operators.keyed import first_per_key
from nodelens.operators.memory import (
    RECORD_ORDER,
    SAMPLE_KEY,
    extract_valid_records,
    with_sample_time,
)
from nodelens.schemas import MEMSTATS, Table
from nodelens.sources.tables import read_table
from nodelens.streaming.sinks import (
    persisted_changes,
    start,
    start_table_sink,
    store_batch,
)

MATCH_TOLERANCE_SECONDS = 10

MATCHED_READINGS = Table(
    "matched_readings",
    {
        "node_id": "bigint",
        "snapshot_timestamp": "timestamp",
        "sampled_at": "timestamp",
        "alloc_bytes": "bigint",
    },
    sort_by=("snapshot_timestamp",),
    merge=lambda df: df.drop("run").distinct(),
)

# Holds both sides of the join. Pool polls have a null alloc_bytes.
_OBSERVATIONS = Table(
    "observations",
    {
        "node_id": "bigint",
        "minute": "bigint",
        "observed_at": "timestamp",
        "alloc_bytes": "bigint",
    },
    sort_by=("minute",),
)


def start_memory_samples(
    files: DataFrame, base: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``memstats`` as complete memory log files arrive.

    Deduplication keeps the first record by file name and position, so the table matches the batch load
    regardless of file arrival order.
    """
    deduplicate = partial(first_per_key, keys=SAMPLE_KEY, order=RECORD_ORDER)
    return start_table_sink(
        extract_valid_records(files), deduplicate, base, MEMSTATS, checkpoint, every
    )


def deduplicate_samples(files: DataFrame, watermark_delay: str) -> DataFrame:
    """Return deduplicated ``memstats`` rows as a stream for append-mode sinks.

    Sample keys are held in streaming state, and the first record to arrive is kept. Records later than
    ``watermark_delay`` or with an invalid timestamp are dropped. :func:`start_memory_samples` keeps both.
    """
    watermarked_df = with_sample_time(extract_valid_records(files)).withWatermark(
        "sampled_at", watermark_delay
    )
    return watermarked_df.dropDuplicatesWithinWatermark(SAMPLE_KEY).select(
        *MEMSTATS.columns
    )


def match_readings(
    summaries: DataFrame,
    files: DataFrame,
    watermark_delay: str,
    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return ``matched_readings`` rows from a stream-stream join, for append-mode sinks.

    Both sides are held in streaming state for ``watermark_delay``, and rows that arrive later may be dropped.
    :func:`start_matching` never drops late rows.
    """
    polls, readings = (
        df.withWatermark("observed_at", watermark_delay)
        for df in _prepare_join_inputs(summaries, files)
    )
    return _join_within_tolerance(
        polls.distinct(), readings.distinct(), tolerance_seconds
    )


def start_matching(
    summaries: DataFrame,
    files: DataFrame,
    base: str,
    checkpoint: str,
    every: str | None = None,
    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Join pool summaries to memory records within a time tolerance, writing distinct pairs to ``matched_readings``.

    Either side may arrive arbitrarily late. The stream is stateless: both sides are written to a table sorted
    by minute, and each micro-batch is joined only against the minute buckets it affects.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted_changes(
            batch_df.distinct().withColumn(
                "minute", period_number("observed_at", MINUTE)
            )
        ) as new_df:
            store_batch(new_df, base, _OBSERVATIONS, batch_id)
            affected_minutes = new_df.select(
                explode(_minute_buckets("observed_at", tolerance_seconds)).alias(
                    "minute"
                )
            ).distinct()
            # The range predicate lets the scan skip files and row groups.
            in_range = col("minute").between(
                *affected_minutes.agg(F.min("minute"), F.max("minute")).first()
            )
            candidates = (
                read_table(batch_df.sparkSession, base, _OBSERVATIONS)
                .filter(in_range)
                .join(affected_minutes, "minute", "semi")
            )
            is_poll = col("alloc_bytes").isNull()
            matches = _join_within_tolerance(
                new_df.filter(is_poll), candidates.filter(~is_poll), tolerance_seconds
            ).union(
                _join_within_tolerance(
                    candidates.filter(is_poll),
                    new_df.filter(~is_poll),
                    tolerance_seconds,
                )
            )
            store_batch(matches.distinct(), base, MATCHED_READINGS, batch_id)

    polls, readings = _prepare_join_inputs(summaries, files)
    observations = polls.unionByName(readings, allowMissingColumns=True)
    return start(
        observations.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def _prepare_join_inputs(
    summaries: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    polls = summaries.select("node_id", col("snapshot_timestamp").alias("observed_at"))
    readings = with_sample_time(extract_valid_records(files)).withColumnRenamed(
        "sampled_at", "observed_at"
    )
    return polls.filter(col("observed_at").isNotNull()), readings.select(
        "node_id", "observed_at", "alloc_bytes"
    )


def _join_within_tolerance(
    polls: DataFrame, readings: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Range join polls to readings. Using node and minute as the join key limits candidate pairs and reduces skew."""
    polled_at = col("snapshot_timestamp")
    tolerance = expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    poll_buckets = explode(_minute_buckets("observed_at", tolerance_seconds)).alias(
        "minute"
    )
    reading_bucket = period_number("observed_at", MINUTE).alias("minute")
    readings = readings.select(
        "node_id", reading_bucket, col("observed_at").alias("sampled_at"), "alloc_bytes"
    )
    return (
        polls.select(
            "node_id", poll_buckets, col("observed_at").alias("snapshot_timestamp")
        )
        .join(readings, ["node_id", "minute"])
        .filter(col("sampled_at").between(polled_at - tolerance, polled_at + tolerance))
        .select(*MATCHED_READINGS.columns)
    )


def _minute_buckets(time_col: str, seconds: int) -> Column:
    return sequence(
        *(
            floor((unix_seconds(time_col) + offset) / MINUTE)
            for offset in (-seconds, seconds)
        )
    )
