"""Deduplication and join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, breaking ties with the remaining columns.

    Unlike ``dropDuplicates``, this is deterministic. Unlike a ranking window, it uses map-side
    aggregation, so hot keys do not become a bottleneck.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("first")
    )
    return first_rows.select(*keys, "first.*").select(*rows.columns)


def skew_join(
    rows: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
    aggregate is already partitioned by the join keys, so this small side is rebalanced to force one.
    """
    return rows.join(
        agg_df.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def anti_join(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``. Keys must not be null."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )
