"""Replacements for Spark aggregates that lose precision or fail on degenerate groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, unix_seconds, when


def slope_over_time(amount: Column, timestamp: Column) -> Column:
    """Compute the least-squares slope of an integer amount per second, or null if all rows fall in the same second.

    Epoch seconds are large relative to the time span of a series, so ``regr_slope`` loses half its significant
    digits. To avoid this, the sums use exact decimals and are shifted to the series start before dividing.
    """
    x = unix_seconds(timestamp).cast("decimal(12, 0)")
    y = amount.cast("decimal(19, 0)")
    count, start = F.count("*"), F.min(x)
    sum_x = (F.sum(x) - count * start).cast("double")
    sum_xx = (F.sum(x * x) - 2 * start * F.sum(x) + count * start * start).cast(
        "double"
    )
    sum_xy = (F.sum(x * y) - start * F.sum(y)).cast("double")
    return try_divide(
        count * sum_xy - sum_x * F.sum(y).cast("double"), count * sum_xx - sum_x * sum_x
    )


def correlation(x: Column, y: Column, min_pairs: int = 3) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null for too few pairs or a constant column."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    is_defined = (
        (F.count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
