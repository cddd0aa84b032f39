"""Reports on why and when nodes discard transactions.

Totals come from the ``geth_metrics_summary`` table. Time series come from pool events, either one row per
log line or pre-aggregated rows from ``summary_to_events``; events with invalid timestamps are excluded.
Unpartitioned windows only process one row per metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    map_from_entries,
    rank,
    sequence,
    size,
    struct,
    timestamp_seconds,
    when,
)

from nodelens.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from nodelens.operators.ordered import with_lookback, with_run_number
from nodelens.operators.traces import filter_valid_timestamps, count_events
from nodelens.rules import DEFAULT_RULES, EVENT_PHRASES, Rule

# A rule is classified as a set-code rule if its match substring (``needle``) contains any of these keywords.
SET_CODE_KEYWORDS = ("7702", "set code", "delegated", "authority")

BURST_GAP_SECONDS = 10
BURST_CELL_KEY = ["node_id", "metric_name", "cell"]


def rank_category_metrics(
    summary: DataFrame, category: str = "invalidation"
) -> DataFrame:
    """Rank the metrics in ``category`` by descending total count."""
    grouped = summary.filter(col("metric_category") == category).groupBy("metric_name")
    return (
        grouped.agg(F.sum("total_count").alias("total"))
        .withColumn("reason_rank", rank().over(Window.orderBy(desc("total"))))
        .orderBy("reason_rank", "metric_name")
    )


def compute_metric_totals(summary: DataFrame) -> DataFrame:
    """Compute each metric's total, category share, and peak minute on any single node."""
    peak = F.min(struct(-col("total_count"), "timestamp", "total_count"))
    category_total = F.sum("total").over(Window.partitionBy("metric_category"))
    return (
        summary.groupBy("metric_category", "metric_name")
        .agg(F.sum("total_count").alias("total"), peak.alias("peak"))
        .select(
            "metric_category",
            "metric_name",
            "total",
            category_total.alias("category_total"),
            (col("total") / category_total).alias("category_share"),
            col("peak.timestamp").alias("peak_minute"),
            col("peak.total_count").alias("peak_count"),
        )
    )


def compute_hourly_set_code_share(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Compute the hourly share of invalid transactions classified by a set-code rule, and the top set-code metric."""
    set_code_rules = [
        rule.rule_no
        for rule in rules
        if any(keyword in rule.needle for keyword in SET_CODE_KEYWORDS)
    ]
    set_code_metric = when(col("rule_no").isin(set_code_rules), col("metric_name"))
    is_set_code = col("metric").isNotNull()
    count = col("count")
    set_code_events = F.sum(when(is_set_code, count).otherwise(0))
    return (
        filter_valid_timestamps(events.filter(col("event_kind") == "invalid"))
        .groupBy(
            period_start("event_time", HOUR).alias("hour_start"),
            set_code_metric.alias("metric"),
        )
        .agg(count_events(events).alias("count"))
        .groupBy("hour_start")
        .agg(
            F.sum(count).alias("invalid_events"),
            set_code_events.alias("set_code_events"),
            (set_code_events / F.sum(count)).alias("set_code_share"),
            F.min(when(is_set_code, struct(-count, "metric")))["metric"].alias(
                "top_set_code_metric"
            ),
        )
    )


def count_events_per_minute(events: DataFrame, *keys: str) -> DataFrame:
    """Compute ``event_count`` per node, ``minute_start`` and any additional grouping keys."""
    grouped = filter_valid_timestamps(events).groupBy(
        "node_id", *keys, period_start("event_time", MINUTE).alias("minute_start")
    )
    return grouped.agg(count_events(events).alias("event_count"))


def build_minute_grid(events: DataFrame) -> DataFrame:
    """Build zero-filled per-minute counts and a rolling 5-minute total for each hour in which a node has events."""
    minute = col("minute")
    first_minute = col("hour") * 60
    trailing_minutes = 4
    counts_by_kind = (
        count_events(events, col("event_kind") == kind).alias(kind)
        for kind in EVENT_PHRASES
    )
    counts = struct(count_events(events).alias("all"), *counts_by_kind)
    grouped = filter_valid_timestamps(events).groupBy(
        "node_id", period_start("event_time", MINUTE).alias("minute_start")
    )
    counts_by_minute = map_from_entries(
        collect_list(struct(period_number("minute_start", MINUTE), "counts"))
    )
    active_hours = (
        with_lookback(
            grouped.agg(counts.alias("counts")),
            "minute_start",
            trailing_minutes * MINUTE,
        )
        .groupBy("node_id", "hour")
        .agg(
            counts_by_minute.alias("by_minute"), bool_and("is_copy").alias("is_silent")
        )
        .filter(~col("is_silent"))
    )

    def get_count(kind: str, minutes_ago: int = 0) -> Column:
        return coalesce(col("by_minute")[minute - minutes_ago][kind], lit(0))

    return active_hours.withColumn(
        "minute", explode(sequence(first_minute, first_minute + 59))
    ).select(
        "node_id",
        timestamp_seconds(minute * MINUTE).alias("minute_start"),
        *(get_count(kind).alias(f"{kind}_events") for kind in EVENT_PHRASES),
        sum(
            get_count("all", minutes_ago) for minutes_ago in range(trailing_minutes + 1)
        ).alias("events_5min"),
    )


def detect_spikes(
    events: DataFrame,
    lookback_minutes: int = 10,
    min_events: int = 10,
    min_baseline_minutes: int = 3,
    factor: int = 3,
) -> DataFrame:
    """Detect minutes in which a node's count for a metric is at least ``factor`` times its rolling baseline.

    The baseline is the mean over the lookback minutes in which the node logged any event, so gaps
    in logging do not lower it.
    """
    count = col("event_count")
    active_minutes = col("baseline_minutes")

    def lookback_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy("node_id", "hour", *keys)
            .orderBy("minute")
            .rangeBetween(-lookback_minutes, -1)
        )

    return (
        with_lookback(
            count_events_per_minute(events, "metric_name"),
            "minute_start",
            lookback_minutes * MINUTE,
        )
        .withColumn("minute", period_number("minute_start", MINUTE))
        .withColumn(
            "baseline_minutes", size(collect_set("minute").over(lookback_window()))
        )
        .withColumn(
            "baseline_events",
            coalesce(F.sum(count).over(lookback_window("metric_name")), lit(0)),
        )
        .filter(
            ~col("is_copy")
            & (count >= min_events)
            & (active_minutes >= min_baseline_minutes)
        )
        .filter(count * active_minutes >= factor * col("baseline_events"))
        .select(
            "node_id",
            "metric_name",
            "minute_start",
            count,
            active_minutes,
            "baseline_events",
        )
    )


def burst_cells(events: DataFrame) -> DataFrame:
    """Pre-aggregate the time span and event count per node, metric and 10-second tumbling window (``cell``).

    A gap within one window is too short to end a burst, so these aggregates are sufficient for :func:`detect_bursts`.
    """
    event_time = col("event_time")
    span_cols = {
        "cell": period_number(event_time, BURST_GAP_SECONDS),
        "burst_start": event_time,
        "burst_end": event_time,
    }
    return merge_spans(
        filter_valid_timestamps(events).withColumns(
            {**span_cols, "event_count": lit(1)}
        ),
        *BURST_CELL_KEY,
    )


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans into one ``burst_start, burst_end, event_count`` row per key."""
    return spans.groupBy(*keys).agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("event_count").alias("event_count"),
    )


def detect_bursts(buckets: DataFrame, min_events: int = 10) -> DataFrame:
    """Sessionize events per node and metric on gaps over 10 seconds, keeping bursts of at least ``min_events``."""
    keys = ["node_id", "metric_name"]

    def exceeds_max_gap(previous: Column, current: Column) -> Column:
        return (
            seconds_between(previous["burst_end"], current["burst_start"])
            > BURST_GAP_SECONDS
        )

    spans = buckets.select(*keys, "burst_start", "burst_end", "event_count")
    sessionized = with_run_number(
        spans,
        keys,
        ["burst_start"],
        period_number("burst_start", HOUR),
        exceeds_max_gap,
    )
    return (
        merge_spans(sessionized, *keys, "run_no")
        .filter(col("event_count") >= min_events)
        .drop("run_no")
    )
