"""Window operations for ordered series that are too large for a single task.

A standard window sends all rows for a key to one task, so a busy node or sender causes a straggler.
These operators split each series into buckets, such as hours, and sort each bucket independently.
The window over the full series then processes only one summary row per bucket.

Unless stated otherwise, ``order`` must be unique within a key. ``bucket`` must be non-decreasing
with respect to ``order``, and neither the keys nor the bucket may be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    length,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from nodelens.functions.times import HOUR, period_number

_BUCKET_COLUMN = "_bucket"


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``previous``, the key's preceding row as a struct, and ``position``, the 1-based row number."""
    current = _to_sortable_struct(df, keys, order)
    df, row_window, summary_window = _partition_by_bucket(df, keys, order, bucket)
    summaries = df.groupBy(*keys, _BUCKET_COLUMN).agg(
        F.max(current).alias("_last"), count("*").alias("_size")
    )
    bucket_offsets = summaries.select(
        *keys,
        _BUCKET_COLUMN,
        lag("_last").over(summary_window).alias("_last_before"),
        (F.sum("_size").over(summary_window) - col("_size")).alias("_rows_before"),
    )
    return (
        df.withColumns(
            {
                "previous": lag(current).over(row_window),
                "position": row_number().over(row_window),
            }
        )
        .join(bucket_offsets, [*keys, _BUCKET_COLUMN])
        .withColumn("previous", coalesce("previous", "_last_before"))
        .withColumn("position", col("position") + col("_rows_before"))
        .drop(_BUCKET_COLUMN, "_last_before", "_rows_before")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    amount_col: str,
) -> DataFrame:
    """Add three sums of ``amount_col``: ``preceding_total``, ``running_total`` and the per-key ``total``.

    Ties in ``order`` are allowed. The running total includes a row and its ties; the preceding total excludes them.
    """
    df, row_window, summary_window = _partition_by_bucket(df, keys, order, bucket)
    summaries = df.groupBy(*keys, _BUCKET_COLUMN).agg(
        F.sum(amount_col).alias("_amount")
    )
    bucket_offsets = summaries.select(
        *keys,
        _BUCKET_COLUMN,
        (F.sum("_amount").over(summary_window) - col("_amount")).alias(
            "_amount_before"
        ),
        F.sum("_amount").over(Window.partitionBy(*keys)).alias("total"),
    )
    tie_window = Window.partitionBy(*keys, _BUCKET_COLUMN, *order)
    return (
        df.withColumns(
            {
                "running_total": F.sum(amount_col).over(row_window),
                "_tied": F.sum(amount_col).over(tie_window),
            }
        )
        .join(bucket_offsets, [*keys, _BUCKET_COLUMN])
        .withColumn("running_total", col("running_total") + col("_amount_before"))
        .withColumn("preceding_total", col("running_total") - col("_tied"))
        .drop(_BUCKET_COLUMN, "_amount_before", "_tied")
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    is_boundary: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``run_no``, which starts at 1 and increments whenever ``is_boundary(previous, current)`` is true."""
    current = _to_sortable_struct(df, keys, order)
    df, row_window, summary_window = _partition_by_bucket(df, keys, order, bucket)
    df = df.withColumn("_previous", lag(current).over(row_window))
    df = df.withColumn(
        "_breaks", count_if(is_boundary(col("_previous"), current)).over(row_window)
    )
    summaries = (
        df.groupBy(*keys, _BUCKET_COLUMN)
        .agg(
            F.min(current).alias("_first"),
            F.max(current).alias("_last"),
            F.max("_breaks").alias("_inner"),
        )
        .withColumn("_previous", lag("_last").over(summary_window))
    )
    is_run_start = col("_previous").isNull() | is_boundary(
        col("_previous"), col("_first")
    )
    first_run = (
        count_if(is_run_start).over(summary_window)
        + F.sum("_inner").over(summary_window)
        - col("_inner")
    )
    return (
        df.join(
            summaries.select(*keys, _BUCKET_COLUMN, first_run.alias("_first_run")),
            [*keys, _BUCKET_COLUMN],
        )
        .withColumn("run_no", col("_first_run") + col("_breaks"))
        .drop(_BUCKET_COLUMN, "_previous", "_breaks", "_first_run")
    )


def with_lookback(df: DataFrame, time_col: str, lookback_seconds: int) -> DataFrame:
    """Replicate rows so a window that looks back at most ``lookback_seconds`` can be partitioned by ``hour``.

    Rows near the end of an hour are copied into the next one, with ``is_copy`` set. Add ``hour`` to
    the window's partition keys, and drop the copies afterwards.
    """
    event_hour = period_number(time_col, HOUR)
    last_hour = floor((unix_seconds(time_col) + lookback_seconds) / HOUR)
    replicated = df.withColumn("hour", explode(sequence(event_hour, last_hour)))
    return replicated.withColumn("is_copy", col("hour") != event_hour)


def get_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, numbered from 1. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def magnitude_bucket(value: Column, leading_bits: int = 8) -> Column:
    """Bucket integers of unknown range by clearing all but their ``leading_bits`` most significant bits."""
    bit_length = length(F.bin(when(value < 0, bitwise_not(value)).otherwise(value)))
    bits_to_clear = greatest(bit_length - leading_bits, lit(0))
    return value.bitwiseAND(
        call_function("shiftleft", lit(-1).cast("bigint"), bits_to_clear)
    )


def _to_sortable_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order``."""
    return struct(*order, *(name for name in df.columns if name not in (*keys, *order)))


def _partition_by_bucket(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows repartitioned by key and bucket, a within-bucket window and a window over bucket summaries.

    Rows and summaries reuse the same shuffle, so the input is computed once. This requires a non-nullable
    bucket column; otherwise the join would push a null filter into only one of the two branches.
    """
    return (
        df.withColumn(_BUCKET_COLUMN, coalesce(bucket, lit(0))).repartition(
            *keys, _BUCKET_COLUMN
        ),
        Window.partitionBy(*keys, _BUCKET_COLUMN).orderBy(*order),
        Window.partitionBy(*keys).orderBy(_BUCKET_COLUMN),
    )
