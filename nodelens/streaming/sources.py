"""Streaming file sources. Each file is read only once, so it must be complete when it lands."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from nodelens.session import set_default_config
from nodelens.sources.files import FileSelection
from nodelens.sources.logs import DEFAULT_NODE, scan_lines, scan_whole_files
from nodelens.storage import get_scheme

FILES_PER_BATCH = 1000

# File systems where listing a path on the driver is cheaper than the round trip to a task.
_FAST_LISTING_SCHEMES = ("file", "hdfs")
# Lower bound for clusters whose executors have not all been allocated yet.
_MIN_LISTING_TASKS = 16


def stream_lines(
    spark: SparkSession,
    path: str,
    prefix: str | None = None,
    node_id: int = DEFAULT_NODE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from all files under a directory or glob, or only top-level files matching ``prefix`` if given."""
    return scan_lines(
        _select_stream_files(spark, path, prefix, files_per_batch), node_id
    )


def stream_whole_files(
    spark: SparkSession,
    path: str,
    prefix: str,
    node_id: int = DEFAULT_NODE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the full text of each top-level file matching ``prefix*`` in a directory or directory glob."""
    return scan_whole_files(
        _select_stream_files(spark, path, prefix, files_per_batch), node_id
    )


def stream_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files that land in a feed table's directory."""
    return (
        _create_stream_reader(spark, path, files_per_batch).schema(schema).parquet(path)
    )


def _select_stream_files(
    spark: SparkSession, path: str, prefix: str | None, files_per_batch: int
) -> FileSelection:
    return FileSelection(
        spark,
        partial(_create_stream_reader, spark, path, files_per_batch),
        path,
        prefix,
    )


def _create_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataStreamReader:
    _limit_listing_tasks(spark, path)
    # By default Spark ignores files a week older than the newest one, which would skip backfills from an archive.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        ignoreCorruptFiles=False,
    )


def _limit_listing_tasks(spark: SparkSession, path: str) -> None:
    """Cap file listing tasks. By default Spark launches one per watched directory, plus one per file in each batch.

    A source reads these settings from the session that defined it for as long as it runs, so they are not restored.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    set_default_config(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(parallelism),
    )
    if get_scheme(spark, path) in _FAST_LISTING_SCHEMES:
        set_default_config(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.threshold",
            str(FILES_PER_BATCH),
        )
