"""Append captured responses to the pool and memory logs that downstream jobs read."""

from pyspark.sql import DataFrame, SparkSession

from nodelens.operators.captures import format_memory_log_lines, format_pool_log_lines
from nodelens.operators.memory import MEMORY_FILE_PREFIX
from nodelens.plans.reports import Report, report
from nodelens.sinks.lines import append_lines
from nodelens.sources.logs import LogFolders
from nodelens.storage import has_folder

# Memory logs are cheapest to read as whole files, so rotate them after a day's worth of polls.
MAX_RECORDS_PER_MEMORY_LOG = 8640


def append_pool_captures(captures: DataFrame, folder: str) -> Report:
    """Append one line per capture to ``<folder>/node_id=<n>/log_date=<UTC date>``.

    The folder can be passed directly to the jobs that read dumps.
    """
    return report(pool_records=append_lines(format_pool_log_lines(captures), folder))


def append_memory_responses(responses: DataFrame, folder: str) -> Report:
    """Append one record per response to the memory logs in ``<folder>/node_id=<n>``."""
    record_count = append_lines(
        format_memory_log_lines(responses),
        folder,
        MEMORY_FILE_PREFIX,
        MAX_RECORDS_PER_MEMORY_LOG,
    )
    return report(memory_records=record_count)


def read_memory_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by :func:`append_memory_responses` as input for the memory load."""
    node_glob = f"{folder}/node_id=*"
    return LogFolders(
        spark, node_glob if has_folder(spark, node_glob) else folder, MEMORY_FILE_PREFIX
    ).whole_files()
