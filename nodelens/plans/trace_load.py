"""Load trace logs into the ``geth_metrics`` and ``geth_metrics_summary`` tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from nodelens.functions.paths import DEFAULT_YEAR
from nodelens.operators.traces import (
    METRIC_KEY,
    TRACE_FILE_PREFIX,
    count_per_minute,
    pool_events,
    summarize_metrics,
)
from nodelens.plans.reports import Report, report
from nodelens.rules import DEFAULT_RULES, Rule
from nodelens.schemas import GETH_METRICS, GETH_METRICS_SUMMARY
from nodelens.sinks.tables import (
    insert_if_absent,
    overwrite_table,
    overwrite_partitions,
)
from nodelens.sources.files import Paths
from nodelens.sources.logs import DEFAULT_NODE, LogFolders
from nodelens.sources.tables import read_table
from nodelens.storage import has_folder, persisted

METRICS_BY_LOAD = GETH_METRICS.with_column("load_no", "int")

# Incremental loads partition the summary by day, so each load overwrites only the days it affects.
_SUMMARY_BY_DAY = replace(
    GETH_METRICS_SUMMARY.with_column("day", "string"),
    partition_by=("day",),
    sort_by=("metric_name", "timestamp"),
)


def load_trace_folders(
    spark: SparkSession,
    folders: Paths,
    base: str,
    node_id: int = DEFAULT_NODE,
    rules: Sequence[Rule] = DEFAULT_RULES,
    default_year: int = DEFAULT_YEAR,
    load_no: int | None = None,
) -> Report:
    """Load the plain or gzip ``geth*`` files in ``folders`` into both tables under ``base``.

    Runs a full refresh by default. If ``load_no`` is given, the files are loaded incrementally
    instead, as in :func:`add_metrics`.
    """
    logs = LogFolders(spark, folders, TRACE_FILE_PREFIX, node_id)
    events = pool_events(logs.lines(), rules, default_year)
    input_report = report(trace_files=logs.file_count)
    if load_no is None:
        return (
            input_report | rebuild_metrics(events, base) | rebuild_summary(spark, base)
        )
    with persisted(count_per_minute(events)) as counts:
        days = {day for (day,) in counts.select(_day()).distinct().collect()}
        return (
            input_report
            | _insert_new_counts(counts, base, load_no)
            | refresh_summary(spark, base, days)
        )


def rebuild_metrics(events: DataFrame, base: str) -> Report:
    """Overwrite ``geth_metrics`` with per-minute counts of the given pool events."""
    return report(
        geth_metrics=overwrite_table(count_per_minute(events), base, GETH_METRICS)
    )


def add_metrics(events: DataFrame, base: str, load_no: int) -> Report:
    """Insert counts with a new (node, minute, metric, file) key, tagged with ``load_no``.

    Existing counts are never updated, so reloading a file is a no-op. Only load files that are fully written.
    """
    return _insert_new_counts(count_per_minute(events), base, load_no)


def rebuild_summary(spark: SparkSession, base: str) -> Report:
    """Overwrite ``geth_metrics_summary`` with totals aggregated from the stored metrics."""
    summary = summarize_metrics(read_table(spark, base, GETH_METRICS))
    return report(
        geth_metrics_summary=overwrite_table(summary, base, GETH_METRICS_SUMMARY)
    )


def refresh_summary(spark: SparkSession, base: str, days: set[str]) -> Report:
    """Recompute the summary for ``days``. The first call rebuilds the whole table to partition it by day."""
    metrics = read_table(spark, base, GETH_METRICS)
    if not has_folder(spark, f"{_SUMMARY_BY_DAY.path(base)}/day=*"):
        row_count = overwrite_table(
            summarize_metrics(metrics).withColumn("day", _day()), base, _SUMMARY_BY_DAY
        )
        return report(geth_metrics_summary_renewed=row_count)
    # The range predicate is pushed down so the scan can skip files for other days.
    in_range = col("timestamp").between(
        min(days, default=""), max(days, default="") + "~"
    )
    summary = summarize_metrics(
        metrics.filter(in_range & _day().isin(*days))
    ).withColumn("day", _day())
    return report(
        geth_metrics_summary_renewed=overwrite_partitions(
            summary, base, _SUMMARY_BY_DAY
        ).rows
    )


def _insert_new_counts(counts: DataFrame, base: str, load_no: int) -> Report:
    tagged_counts = counts.withColumn("load_no", lit(load_no))
    return report(
        geth_metrics_added=insert_if_absent(
            tagged_counts, base, METRICS_BY_LOAD, METRIC_KEY
        )
    )


def _day() -> Column:
    return substring("timestamp", 1, len("YYYY-MM-DD"))
