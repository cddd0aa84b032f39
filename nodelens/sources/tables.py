"""Read the output tables. A table that was never written is read as an empty DataFrame."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from nodelens.schemas import Table
from nodelens.sources.runs import get_active_runs, count_stored_batches
from nodelens.storage import exists

# Values of a date column as ``YYYY-MM-DD``, or None.
Days = set[str | None]

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, base: str, table: Table) -> DataFrame:
    """Read a table written under ``base`` by a batch or streaming job. Supports partition pruning."""
    runs = get_active_runs(count_stored_batches(spark, table.path(base)))
    if not runs:
        return _read(spark, table, _filter_existing_folders(spark, [table.path(base)]))
    runs_df = read_runs(spark, base, table, runs)
    return (table.merge(runs_df) if len(runs) > 1 else runs_df).select(*table.columns)


def read_runs(
    spark: SparkSession, base: str, table: Table, runs: Iterable[str]
) -> DataFrame:
    """Read the given runs of a streaming table without merging them. The ``run`` column holds the run name."""
    folders = [f"{table.path(base)}/{run}" for run in runs]
    return _read(
        spark, table.with_column("run", "string"), folders, basePath=table.path(base)
    )


def read_days(
    spark: SparkSession, base: str, table: Table, days: Iterable[str | None]
) -> DataFrame:
    """Read the given days from a date-partitioned table without listing its other partitions."""
    return _read(
        spark,
        table,
        list_day_partitions(spark, base, table, days),
        basePath=table.path(base),
    )


def read_table_files(spark: SparkSession, base: str, table: Table) -> DataFrame:
    """Read all of a table's files recursively, regardless of folder layout. Partition columns are omitted."""
    df = _read(
        spark,
        table,
        _filter_existing_folders(spark, [table.path(base)]),
        recursiveFileLookup="true",
    )
    return df.drop(*table.partition_by)


def list_day_partitions(
    spark: SparkSession, base: str, table: Table, days: Iterable[str | None]
) -> list[str]:
    """Return the existing partition paths for ``days``, each given as ``YYYY-MM-DD`` or None."""
    prefix = f"{table.path(base)}/{table.partition_by[0]}="
    return _filter_existing_folders(
        spark, sorted({prefix + (day or _NULL_PARTITION) for day in days})
    )


def _filter_existing_folders(spark: SparkSession, folders: list[str]) -> list[str]:
    return [folder for folder in folders if exists(spark, folder)]


def _read(
    spark: SparkSession, table: Table, folders: list[str], **options: str
) -> DataFrame:
    reader = spark.read.options(**options) if folders else spark.read
    return reader.schema(table.schema).parquet(*folders).select(*table.columns)
