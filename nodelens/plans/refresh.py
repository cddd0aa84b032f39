"""Build all six tables from the three raw feeds in one run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nodelens.functions.paths import DEFAULT_YEAR, base_name
from nodelens.operators.memory import MEMORY_FILE_PREFIX
from nodelens.operators.traces import TRACE_FILE_PREFIX, pool_events
from nodelens.plans.memory_load import load_memory_folders, rebuild_samples
from nodelens.plans.mempool_load import load_dump_lines, load_dumps
from nodelens.plans.reports import Report, report
from nodelens.plans.trace_load import (
    load_trace_folders,
    rebuild_metrics,
    rebuild_summary,
)
from nodelens.rules import DEFAULT_RULES, Rule
from nodelens.session import run_concurrently
from nodelens.sources.files import Paths
from nodelens.sources.logs import DEFAULT_NODE


def refresh_from_files(
    spark: SparkSession,
    dump_paths: Paths,
    log_folders: Paths,
    base: str,
    node_id: int = DEFAULT_NODE,
    rules: Sequence[Rule] = DEFAULT_RULES,
    default_year: int = DEFAULT_YEAR,
) -> Report:
    """Load dump files, and the trace and memory logs in ``log_folders``, into the tables under ``base``.

    Mempool rows are replaced per source file. The three log tables are fully overwritten.
    """
    mempool_report, trace_report, memory_report = run_concurrently(
        spark,
        lambda: load_dumps(spark, dump_paths, base, node_id),
        lambda: load_trace_folders(
            spark, log_folders, base, node_id, rules, default_year
        ),
        lambda: load_memory_folders(spark, log_folders, base, node_id),
    )
    return mempool_report | trace_report | memory_report


def refresh(
    dump_lines: DataFrame,
    trace_lines: DataFrame,
    memory_files: DataFrame,
    base: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    default_year: int = DEFAULT_YEAR,
) -> Report:
    """Build all six tables from DataFrame feeds; see :func:`refresh_from_files` for file input."""
    spark = dump_lines.sparkSession

    def load_traces() -> Report:
        files = trace_lines.select("node_id", "file_path").distinct()
        files_report = report(
            trace_files=files.filter(
                base_name("file_path").startswith(TRACE_FILE_PREFIX)
            ).count()
        )
        metrics_report = rebuild_metrics(
            pool_events(trace_lines, rules, default_year), base
        )
        return files_report | metrics_report | rebuild_summary(spark, base)

    def load_memory() -> Report:
        files = memory_files.filter(col("file_name").startswith(MEMORY_FILE_PREFIX))
        return report(memory_files=files.count()) | rebuild_samples(files, base)

    mempool_report, trace_report, memory_report = run_concurrently(
        spark, lambda: load_dump_lines(dump_lines, base), load_traces, load_memory
    )
    return mempool_report | trace_report | memory_report
