"""Helpers for starting streaming queries and writing their micro-batches to Parquet tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nodelens.schemas import Table
from nodelens.session import setting
from nodelens.sources.runs import (
    BATCH_MARKER_PREFIX,
    get_active_runs,
    count_stored_batches,
)
from nodelens.sources.tables import read_runs
from nodelens.storage import create_file, persisted


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with a processing-time trigger, or with ``availableNow`` if ``every`` is None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_table_sink(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    base: str,
    table: Table,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and write the result to ``table``, without state or a watermark."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(transform(batch_df), base, table, batch_id)

    return start(stream_df.writeStream.foreachBatch(write_batch), checkpoint, every)


@contextmanager
def persisted_changes(changes_df: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch aggregate for the duration of the context, letting AQE coalesce its partitions.

    Otherwise every action on it would launch one task per shuffle partition, however small the batch.
    """
    allow_coalescing = setting(
        changes_df.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    )
    with allow_coalescing, persisted(changes_df) as cached_df:
        yield cached_df


def store_batch(changes_df: DataFrame, base: str, table: Table, batch_id: int) -> None:
    """Idempotently write a micro-batch to a table, using the layout described in :mod:`nodelens.sources.runs`.

    Rows within ``changes_df`` must already be merged. Existing rows are read only to compact a full level.
    """
    spark = changes_df.sparkSession
    table_path = table.path(base)
    num_committed = count_stored_batches(spark, table_path)
    if num_committed not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"{table_path} holds {num_committed} batches, so it does not belong to a stream at batch {batch_id}."
        )
    *retained_runs, new_run = get_active_runs(batch_id + 1)
    runs_to_compact = get_active_runs(batch_id)[len(retained_runs) :]
    if num_committed == batch_id:
        rows = changes_df.select(
            *(col(name).cast(dtype) for name, dtype in table.columns.items())
        )
        if runs_to_compact:
            rows = table.merge(
                read_runs(spark, base, table, runs_to_compact).union(
                    rows.withColumn("run", lit(""))
                )
            )
        _overwrite_run(rows, f"{table_path}/{new_run}", table)
        create_file(
            spark, f"{table_path}/{new_run}/{BATCH_MARKER_PREFIX}{batch_id + 1}", b""
        )
    for run in runs_to_compact:
        _overwrite_run(read_runs(spark, base, table, []), f"{table_path}/{run}", table)


def _overwrite_run(rows: DataFrame, run_path: str, table: Table) -> None:
    """Overwrite a run, partitioned by date only: a batch spans few dates but all values of other partition columns."""
    date_cols = [name for name in table.partition_by if table.columns[name] == "date"]
    rows = rows.select(*table.columns).hint("rebalance", *date_cols)
    if table.sort_by:
        rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*date_cols).parquet(run_path, compression="snappy")
