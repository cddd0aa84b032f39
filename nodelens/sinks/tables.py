"""Batch write modes for Parquet tables: partition overwrite, full overwrite and insert-if-absent."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from nodelens.operators.keyed import anti_join
from nodelens.schemas import Table
from nodelens.sources.tables import list_day_partitions, read_days, read_table
from nodelens.storage import persisted


class WriteResult(NamedTuple):
    """Write metrics: the row count, the first partition column's values as strings, and any extra aggregates."""

    rows: int
    partitions: set[str | None]
    measures: dict


def overwrite_partitions(
    rows: DataFrame, base: str, table: Table, **measures: Column
) -> WriteResult:
    """Overwrite only the partitions present in ``rows``. An empty input overwrites nothing.

    Rebalancing splits large partitions across tasks and writes each small one as a single file.
    The returned metrics are observed during the write.
    """
    # Wrap the value in a struct because collect_set drops nulls.
    partitions = collect_set(struct(col(table.partition_by[0]).cast("string")))
    aggregates = {"rows": count("*"), "partitions": partitions, **measures}
    observation = Observation()
    rebalanced_df = rows.select(*table.columns).hint("rebalance", *table.partition_by)
    observed_df = rebalanced_df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    _write(observed_df, base, table, "overwrite", partitionOverwriteMode="dynamic")
    metrics = observation.get
    return WriteResult(
        metrics.pop("rows"), {value for (value,) in metrics.pop("partitions")}, metrics
    )


def append_to_partitions(rows: DataFrame, base: str, table: Table) -> None:
    """Append rows as new files, using the same layout as :func:`overwrite_partitions`."""
    _write(
        rows.select(*table.columns).hint("rebalance", *table.partition_by),
        base,
        table,
        "append",
    )


def clear_day_partitions(
    spark: SparkSession, base: str, table: Table, days: Iterable[str | None]
) -> None:
    """Truncate stale day partitions, which :func:`overwrite_partitions` skips when a rerun has no rows for them."""
    for folder in list_day_partitions(spark, base, table, days):
        empty_df = read_days(spark, base, table, []).drop(*table.partition_by)
        empty_df.write.mode("overwrite").parquet(folder, compression="snappy")


def overwrite_table(rows: DataFrame, base: str, table: Table) -> int:
    """Overwrite the entire table and return the number of rows written."""
    return _write_clustered(
        rows, base, table, "overwrite", partitionOverwriteMode="static"
    )


def insert_if_absent(
    rows: DataFrame, base: str, table: Table, keys: Sequence[str]
) -> int:
    """Append rows whose key is not already in the table and return the number inserted.

    ``rows`` must be unique by key. The key must include the table's leading sort column, because only
    files overlapping that column's incoming range are read. Retries are idempotent: rows written by
    an interrupted call are skipped. Concurrent writers are not supported.
    """
    sort_column = table.sort_by[0]
    with persisted(rows) as incoming_df:
        min_value, max_value = incoming_df.agg(
            F.min(sort_column), F.max(sort_column)
        ).first()
        existing_df = read_table(rows.sparkSession, base, table).filter(
            col(sort_column).between(min_value, max_value)
        )
        return _write_clustered(
            anti_join(incoming_df, existing_df, keys), base, table, "append"
        )


def _write_clustered(
    rows: DataFrame, base: str, table: Table, mode: str, **options: str
) -> int:
    """Write files range-partitioned on the sort columns, so Parquet min/max statistics enable data skipping."""
    observation = Observation()
    clustered_df = rows.select(*table.columns).repartitionByRange(
        *table.partition_by, *table.sort_by
    )
    _write(
        clustered_df.observe(observation, count("*").alias("rows")),
        base,
        table,
        mode,
        **options
    )
    return observation.get["rows"]


def _write(rows: DataFrame, base: str, table: Table, mode: str, **options: str) -> None:
    if table.sort_by:
        rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
    writer = rows.write.mode(mode).options(**options).partitionBy(*table.partition_by)
    writer.parquet(table.path(base), compression="snappy")
