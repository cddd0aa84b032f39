"""Streaming jobs for the trace feed: per-minute counts and burst detection. Both consume a stream of pool events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from nodelens.analytics.rejections import (
    BURST_CELL_KEY,
    burst_cells,
    detect_bursts,
    merge_spans,
)
from nodelens.operators.traces import (
    METRIC_KEY,
    count_per_minute,
    summarize_metrics,
    filter_valid_timestamps,
)
from nodelens.schemas import GETH_METRICS, GETH_METRICS_SUMMARY, Table
from nodelens.session import run_concurrently
from nodelens.sources.tables import read_table
from nodelens.streaming.sinks import (
    persisted_changes,
    start,
    start_table_sink,
    store_batch,
)

_BURST_CELLS = Table(
    "burst_cells",
    {
        "node_id": "bigint",
        "metric_name": "string",
        "cell": "bigint",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "event_count": "bigint",
    },
    merge=lambda df: merge_spans(df, *BURST_CELL_KEY),
)


def start_trace_metrics(
    events: DataFrame, base: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Update ``geth_metrics`` and its summary without dropping late events or waiting for windows to close."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted_changes(count_per_minute(batch_df)) as counts:
            run_concurrently(
                batch_df.sparkSession,
                partial(store_batch, counts, base, GETH_METRICS, batch_id),
                partial(
                    store_batch,
                    summarize_metrics(counts),
                    base,
                    GETH_METRICS_SUMMARY,
                    batch_id,
                ),
            )

    return start(
        events.select(*METRIC_KEY).writeStream.foreachBatch(write_batch),
        checkpoint,
        every,
    )


def windowed_counts(events: DataFrame, watermark_delay: str) -> DataFrame:
    """Return ``geth_metrics`` rows as a stream for update-mode sinks.

    Counts are held in streaming state, so events later than ``watermark_delay`` may be dropped. Events
    with an invalid timestamp are always dropped. :func:`start_trace_metrics` keeps both.
    """
    watermarked_df = filter_valid_timestamps(events).withWatermark(
        "event_time", watermark_delay
    )
    counts = watermarked_df.groupBy(
        window("event_time", "1 minute"), *METRIC_KEY, "metric_category"
    ).count()
    return counts.select(*GETH_METRICS.columns)


def start_burst_tracking(
    events: DataFrame, base: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the ten-second buckets read by :func:`read_current_bursts`.

    Event sequences below the burst threshold are stored too, since a late event may extend one or merge two.
    """
    event_times = events.select("node_id", "metric_name", "event_time")
    return start_table_sink(
        event_times, burst_cells, base, _BURST_CELLS, checkpoint, every
    )


def read_current_bursts(
    spark: SparkSession, base: str, min_events: int = 10
) -> DataFrame:
    """Return the bursts in all data ingested so far, including ongoing bursts."""
    return detect_bursts(read_table(spark, base, _BURST_CELLS), min_events)
