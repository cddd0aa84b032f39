"""Compute exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nodelens.operators.ordered import magnitude_bucket, with_running_total


def with_cumulative_frequency(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative totals to a table holding the ``frequency`` of each integer in ``value_col`` per key.

    Group the result by the keys and aggregate with :func:`percentile`. Unlike Spark's built-in exact
    percentiles, this does not load all distinct values of a group into one task's memory.
    """
    return with_running_total(
        frequencies, keys, [value_col], magnitude_bucket(col(value_col)), "frequency"
    )


def percentile(value: Column, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` percent of the group at or below it (nearest rank)."""
    return F.min(when(col("running_total") * 100 >= col("total") * percent, value))
