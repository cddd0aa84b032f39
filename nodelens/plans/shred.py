"""Shred pool dumps into JSON Lines: one record per transaction in each snapshot, and one summary per snapshot.

This interchange format preserves every transaction field. If only the typed tables are needed,
use :mod:`nodelens.plans.mempool_load`, which skips this step.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from nodelens.functions.json_values import parse_partial, to_json_with_nulls
from nodelens.operators import dumps
from nodelens.operators.dump_lines import (
    DEFAULT_LIMITS,
    JSON_TEXT,
    DumpLine,
    SizeLimits,
)
from nodelens.plans.reports import Report, report
from nodelens.schemas import LINE_ISSUES, SUMMARY_FIELDS
from nodelens.session import setting, run_concurrently
from nodelens.sinks.lines import (
    STAGING_DATE_PREFIX,
    overwrite_lines_by_source,
    with_source_partitions,
)
from nodelens.sources.files import Paths
from nodelens.sources.logs import (
    DEFAULT_NODE,
    select_all_files,
    scan_lines,
    list_files,
    with_line_numbers,
)
from nodelens.storage import exists, persisted, scratch_folder

_FILE_KEY = ["node_id", "file_path"]
# Summary write cost scales with file count rather than data size, so even small outputs benefit from several tasks.
_MIN_PARTITION_SIZE_CONFIG = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "1k",
)


def shred_dumps(
    spark: SparkSession,
    paths: Paths,
    transactions_folder: str,
    summaries_folder: str,
    node_id: int = DEFAULT_NODE,
    limits: SizeLimits = DEFAULT_LIMITS,
) -> Report:
    """Shred plain or gzip dumps from the given files or folders; see :func:`shred_lines`."""
    files = select_all_files(spark, paths)
    lines = scan_lines(files, node_id)
    file_listing = list_files(files, node_id)
    return shred_lines(
        lines, transactions_folder, summaries_folder, limits, file_listing
    )


def shred_lines(
    lines: DataFrame,
    transactions_folder: str,
    summaries_folder: str,
    limits: SizeLimits = DEFAULT_LIMITS,
    file_listing: DataFrame | None = None,
) -> Report:
    """Write transactions and summaries, overwriting earlier output for the files in ``lines`` or ``file_listing``.

    The input is read and parsed once. That pass streams the transactions to their files and stages one small
    header per line in an adjacent scratch folder. Summaries and issues are derived from the headers.
    """
    spark = lines.sparkSession
    scratch_prefix = (
        f"{transactions_folder.rstrip('/')}/snapshot_date={STAGING_DATE_PREFIX}"
    )
    with (
        scratch_folder(spark, scratch_prefix) as scratch_path,
        persisted(
            _write_transactions(lines, transactions_folder, scratch_path, limits)
        ) as headers,
        setting(spark, *_MIN_PARTITION_SIZE_CONFIG),
    ):
        record_counts = headers.select(*_FILE_KEY, "snapshots", "transactions")
        if file_listing is not None:
            record_counts = record_counts.union(
                file_listing.select(*_FILE_KEY, lit(0), lit(0))
            )
        summary_json = to_json_with_nulls({name: col(name) for name in SUMMARY_FIELDS})
        summaries = dumps.extract_snapshot_summaries(headers).select(
            "node_id", "original_source_file", summary_json
        )
        *_, run_report = run_concurrently(
            spark,
            lambda: _write(
                _build_placeholder_lines(record_counts, "transactions"),
                transactions_folder,
            ),
            lambda: _write(
                _build_placeholder_lines(record_counts, "snapshots").union(summaries),
                summaries_folder,
            ),
            lambda: _build_report(headers, summaries_folder),
        )
    return run_report


def count_lines(headers: DataFrame, *sum_columns: str) -> dict[str, int]:
    """Count the ``dump_files`` and ``issues`` across parsed lines, and sum each of ``sum_columns``."""
    totals = headers.agg(
        count_distinct(*_FILE_KEY).alias("dump_files"),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.sum(size("issues")).alias("issues"),
    )
    return totals.fillna(0).first().asDict()


def save_issues(headers: DataFrame, folder: str) -> str:
    """Write this run's issues under ``<folder>/_issues``, which readers of ``folder`` ignore, and return the path."""
    path = f"{folder.rstrip('/')}/_issues/run-{uuid.uuid4().hex}"
    dumps.extract_line_issues(with_line_numbers(headers)).hint(
        "rebalance"
    ).write.parquet(path)
    return path


def read_issues(spark: SparkSession, run_report: Report) -> DataFrame:
    """Read the issues saved by a run, or return an empty DataFrame if there were none."""
    return spark.read.schema(LINE_ISSUES.schema).parquet(
        *filter(None, [run_report.issues_path])
    )


def _write_transactions(
    lines: DataFrame, folder: str, scratch_path: str, limits: SizeLimits
) -> DataFrame:
    """Write the transactions and return the headers, which are staged in an extra date partition, ``scratch_path``."""

    def build_columns(line: DumpLine) -> dict[str, Column]:
        return dumps.header_of(line) | {
            "snapshots": line.is_record.cast("int"),
            "entries": line.transactions,
        }

    parsed = dumps.parse_lines(
        with_source_partitions(lines), build_columns, JSON_TEXT, limits
    )
    header = struct(
        *dumps.header_columns(lines), "snapshots", size("entries").alias("transactions")
    )
    parsed = parsed.withColumn("header", header).withColumnRenamed(
        "file_path", "original_source_file"
    )
    header_entry = struct(
        lit(None).cast("string").alias("pool_status"), to_json("header").alias("body")
    )
    is_header = col("pool_status").isNull()
    output_columns = {
        "snapshot_date": when(is_header, scratch_path.rpartition("=")[2]).otherwise(
            col("snapshot_date")
        ),
        "node_id": when(~is_header, col("node_id")),
        "source_key": when(~is_header, col("source_key")),
        "line_text": when(is_header, col("body")).otherwise(
            dumps.append_json_lineage(col("body"))
        ),
    }
    entries = parsed.select("*", inline(concat(array(header_entry), "entries")))
    overwrite_lines_by_source(entries.withColumns(output_columns), folder)

    spark = lines.sparkSession
    header_lines = spark.read.text(
        [scratch_path] if exists(spark, scratch_path) else [], recursiveFileLookup=True
    )
    return header_lines.select(
        inline(array(parse_partial(col("value"), dict(parsed.dtypes)["header"])))
    )


def _build_report(headers: DataFrame, folder: str) -> Report:
    counts = count_lines(headers, "snapshots", "transactions")
    return report(save_issues(headers, folder) if counts["issues"] else None, **counts)


def _build_placeholder_lines(record_counts: DataFrame, count_column: str) -> DataFrame:
    """Return one blank line for each file with no records, so stale output from an earlier run is overwritten."""
    totals = record_counts.groupBy(*_FILE_KEY).agg(
        F.sum(count_column).alias(count_column)
    )
    return totals.filter(col(count_column) == 0).select(
        *_FILE_KEY, lit("").alias("line_text")
    )


def _write(lines: DataFrame, folder: str) -> None:
    overwrite_lines_by_source(
        with_source_partitions(lines.hint("rebalance", *_FILE_KEY)), folder
    )
