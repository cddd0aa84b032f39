"""End-to-end mempool job: load raw dumps into the three tables, parsing each line once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nodelens.functions.paths import path_hash
from nodelens.operators.dump_lines import DEFAULT_LIMITS, SizeLimits
from nodelens.operators.dumps import shred_with_headers, extract_snapshot_summaries
from nodelens.operators.transactions import decode_summaries, decode_transactions
from nodelens.plans.convert import write_mempool_tables
from nodelens.plans.partial_load import replace_sources
from nodelens.plans.reports import Report, report
from nodelens.plans.shred import count_lines, save_issues
from nodelens.session import run_concurrently
from nodelens.sources.files import Paths
from nodelens.sources.logs import DEFAULT_NODE, select_all_files, scan_lines, list_files
from nodelens.storage import persisted


def decode_dumps(lines: DataFrame, limits: SizeLimits = DEFAULT_LIMITS) -> DataFrame:
    """Decode dump lines into transactions, attaching each line's ``header`` to its first row.

    Calldata and signatures are dropped, so the result is small enough to cache.
    """
    return decode_transactions(shred_with_headers(lines, limits), "header")


class DecodedDumps:
    """The output of :func:`decode_dumps`, split into transactions, headers and summaries."""

    def __init__(self, rows: DataFrame):
        self.transactions = rows.filter(col("pool_status").isNotNull()).drop("header")
        self.headers = rows.filter(col("header").isNotNull()).select("header.*")
        self.summaries = decode_summaries(extract_snapshot_summaries(self.headers))


def load_dumps(
    spark: SparkSession,
    paths: Paths,
    base: str,
    node_id: int = DEFAULT_NODE,
    limits: SizeLimits = DEFAULT_LIMITS,
) -> Report:
    """Load plain or gzip dumps from the given files or folders; see :mod:`nodelens.plans.partial_load`."""
    files = select_all_files(spark, paths)
    file_listing = list_files(files, node_id).withColumn(
        "path_hash", path_hash("file_path")
    )
    return _load(
        scan_lines(files, node_id),
        base,
        limits,
        partial(replace_sources, listed=file_listing),
    )


def load_dump_lines(
    lines: DataFrame, base: str, limits: SizeLimits = DEFAULT_LIMITS
) -> Report:
    """Write the three mempool tables under ``base``, overwriting every date partition present in ``lines``."""
    return _load(
        lines, base, limits, partial(write_mempool_tables, from_same_lines=True)
    )


def _load(
    lines: DataFrame, base: str, limits: SizeLimits, write_tables: Callable[..., Report]
) -> Report:
    with persisted(decode_dumps(lines, limits)) as rows:
        decoded = DecodedDumps(rows)
        counts = count_lines(decoded.headers)
        tables_report, issues_path = run_concurrently(
            lines.sparkSession,
            lambda: write_tables(decoded.transactions, decoded.summaries, base=base),
            lambda: save_issues(decoded.headers, base) if counts["issues"] else None,
        )
    return report(issues_path, **counts) | tables_report
