"""Helpers for materializing intermediate results and accessing any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of the directory for checkpoints and intermediate tables, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = "file:" + tempfile.mkdtemp(prefix="nodelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    if urlparse(shared_dir).scheme:
        return shared_dir.rstrip("/")
    fs, hadoop_path = _get_filesystem_and_path(spark, shared_dir)
    return fs.makeQualified(hadoop_path).toString()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Spark also knows its actual
    size, so it uses a broadcast join if and only if the table is below the session's broadcast threshold.
    The table is deleted when the application exits.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        df.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_folder(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return any(status.isDirectory() for status in fs.globStatus(hadoop_path) or [])


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of a path or glob, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme for a path or glob, even if the path is unqualified."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme()


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths of the files matching a glob, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toUri().getPath()
        for status in fs.globStatus(hadoop_path) or []
        if status.isFile()
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one ``file_uri`` row per input file of ``df``. The URIs stay in the JVM and never pass through Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    file_uris = jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles())
    return spark.range(1, numPartitions=1).select(
        explode(Column(file_uris)).alias("file_uri")
    )


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path starting with ``prefix`` and delete it recursively on exit."""
    path = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace the suffix of the files that a job has just written to a new directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        if path.endswith(old_suffix) and not fs.rename(
            status.getPath(),
            _to_hadoop_path(spark, path.removesuffix(old_suffix) + new_suffix),
        ):
            raise OSError(f"Could not rename {path}")


def _to_hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
