"""Aggregate trace log lines into per-minute counts of discarded transactions.

Input rows have the columns ``node_id, file_path, line_text``. A typical line is
``TRACE[05-04|10:00:01.001] Discarding invalid transaction err="nonce too low"``. Timestamps have no
year or time zone, so the year is taken from the file path and the time is interpreted as UTC.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    regexp_extract,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from nodelens.functions.paths import DEFAULT_YEAR, base_name, year_from_path
from nodelens.functions.text import ASCII_WHITESPACE, first_matching_label
from nodelens.functions.times import parse_instant
from nodelens.operators.columns import filter_not_null, with_column_once
from nodelens.rules import (
    DEFAULT_RULES,
    EVENT_PHRASES,
    REPLACED_METRIC,
    UNDERPRICED_METRIC,
    FALLBACK_METRIC,
    Rule,
)
from nodelens.schemas import GETH_METRICS, GETH_METRICS_SUMMARY

TRACE_FILE_PREFIX = "geth"

METRIC_KEY = ["node_id", "timestamp", "metric_name", "source_file"]

# Matches the first timestamp and everything after it, excluding trailing whitespace.
_TIMESTAMPED_TEXT_PATTERN = r"(?s)\[\d\d-\d\d\|\d\d:\d\d:\d\d\.\d{3}\](?:.*\S)?"
_TIMESTAMP_LENGTH = len("[MM-DD|HH:MM:SS.mmm]")


def parse_trace_lines(lines: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Parse lines from trace files, adding the file's base name as ``source_file``.

    Also adds the following columns, which are null for lines without a timestamp:

    - ``timestamp``: the minute as ``YYYY-MM-DD HH:MM``, not validated against the calendar;
    - ``event_time``: the exact time, also null if the timestamp is invalid;
    - ``content``: the stripped text after the timestamp.
    """
    log_entry = col("_stamped")
    df = lines.withColumn("source_file", base_name("file_path"))
    df = df.filter(col("source_file").startswith(TRACE_FILE_PREFIX))
    df = with_column_once(
        df, "_stamped", regexp_extract("line_text", _TIMESTAMPED_TEXT_PATTERN, 0)
    )
    df = df.withColumn("_stamped", when(log_entry != "", log_entry))
    content = ltrim(
        substr(log_entry, lit(_TIMESTAMP_LENGTH + 1)), lit(ASCII_WHITESPACE)
    )
    date_str = concat(
        year_from_path("file_path", default_year), lit("-"), substring(log_entry, 2, 5)
    )
    time_cols = {
        "timestamp": concat(date_str, lit(" "), substring(log_entry, 8, 5)),
        "event_time": parse_instant(
            concat(date_str, lit("T"), substring(log_entry, 8, 12), lit("Z"))
        ),
    }
    return (
        with_column_once(df, "content", content).withColumns(time_cols).drop("_stamped")
    )


def stamped_lines(lines: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the lines from :func:`parse_trace_lines` that have a timestamp."""
    return parse_trace_lines(lines, default_year).filter(col("content").isNotNull())


def metric_category(metric_name: Column | str) -> Column:
    """Return the part of a metric name before the first underscore."""
    return substring_index(metric_name, "_", 1)


def classify_events(
    parsed_lines: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``event_kind``, ``metric_name`` and ``metric_category``, all null unless the line is a pool event.

    For invalid transactions, ``rule_no`` identifies the rule that determined the metric, if any.
    """
    content = col("content")
    kind = col("event_kind")
    sorted_rules = sorted(rules)
    reason = first_matching_label(
        content, [(rule.needle, rule.metric_name) for rule in sorted_rules]
    ).otherwise(FALLBACK_METRIC)
    rule_no = first_matching_label(
        content, [(rule.needle, rule.rule_no) for rule in sorted_rules]
    ).cast("bigint")
    metric = (
        when(kind == "invalid", reason)
        .when(kind == "underpriced", UNDERPRICED_METRIC)
        .when(kind == "replaced", REPLACED_METRIC)
    )
    return (
        with_column_once(
            parsed_lines,
            "event_kind",
            first_matching_label(content, zip(EVENT_PHRASES.values(), EVENT_PHRASES)),
        )
        .withColumns(
            {"metric_name": metric, "rule_no": when(kind == "invalid", rule_no)}
        )
        .withColumn("metric_category", metric_category("metric_name"))
    )


def pool_events(
    lines: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    default_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Parse and classify the timestamped lines that report a discarded transaction."""
    # Prefilter by substring to avoid running the regular expression on most unrelated lines.
    candidates = lines.filter(
        reduce(operator.or_, map(col("line_text").contains, EVENT_PHRASES.values()))
    )
    return classify_events(stamped_lines(candidates, default_year), rules).filter(
        col("event_kind").isNotNull()
    )


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Return the events that have a valid timestamp."""
    return filter_not_null(events, "event_time")


def summary_to_events(
    summary: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Convert ``geth_metrics_summary`` rows to pool events at the start of each minute, with an ``event_count``.

    Per-minute reports accept these in place of log lines. Each metric is attributed to its first rule.
    """
    metric = col("metric_name")
    kind = when(metric == UNDERPRICED_METRIC, "underpriced").when(
        metric == REPLACED_METRIC, "replaced"
    )
    rule_numbers = (
        when(metric == rule.metric_name, rule.rule_no) for rule in sorted(rules)
    )
    return summary.withColumnRenamed("total_count", "event_count").withColumns(
        {
            "event_time": parse_instant(
                concat(translate("timestamp", " ", "T"), lit(":00Z"))
            ),
            "event_kind": kind.otherwise("invalid"),
            "rule_no": coalesce(*rule_numbers, lit(None)).cast("bigint"),
        }
    )


def count_events(events: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate counting events in log lines or :func:`summary_to_events` rows, with an optional filter."""
    weight = col("event_count") if "event_count" in events.columns else lit(1)
    return F.sum(weight if condition is None else when(condition, weight).otherwise(0))


def count_per_minute(events: DataFrame) -> DataFrame:
    """Build ``geth_metrics`` by counting events per node, minute, metric and file. Empty minutes are omitted."""
    counts = events.groupBy(*METRIC_KEY).count()
    return counts.withColumn("metric_category", metric_category("metric_name")).select(
        *GETH_METRICS.columns
    )


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Build ``geth_metrics_summary`` by summing the ``geth_metrics`` counts across each node's files."""
    grouped = metrics.groupBy("node_id", "timestamp", "metric_category", "metric_name")
    return grouped.agg(F.sum("count").alias("total_count")).select(
        *GETH_METRICS_SUMMARY.columns
    )
