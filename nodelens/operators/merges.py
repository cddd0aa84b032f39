"""Merge strategies for combining the rows written by multiple streaming micro-batches.

Each merge takes a table's columns plus ``run``, which identifies the stored part. Merges are associative,
so the same function can compact a subset of parts or combine all of them on read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelens.operators.keyed import first_per_key, skew_join

Merge = Callable[[DataFrame], DataFrame]


def keeping_all(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged, for append-only tables."""
    return rows


def merge_by_sum(amount_col: str) -> Merge:
    """Return a merge that sums ``amount_col``, grouping by all other columns except ``run``."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.drop(amount_col, "run").columns).agg(
            F.sum(amount_col).alias(amount_col)
        )

    return merge


def merge_keep_first(keys: Sequence[str], order: Sequence[str] = ()) -> Merge:
    """Return a merge that deduplicates by ``keys``, keeping the first row by ``order``."""
    return lambda rows: first_per_key(rows.drop("run"), keys, order)


def merge_group_totals(keys: Sequence[str], total_col: str) -> Merge:
    """Return a merge that keeps all rows and sums each key's per-run ``total_col`` across runs (0 for null keys)."""

    def merge(rows: DataFrame) -> DataFrame:
        totals = (
            rows.select(*keys, "run", total_col)
            .distinct()
            .groupBy(*keys)
            .agg(F.sum(total_col).alias(total_col))
        )
        return skew_join(rows.drop(total_col), totals, keys, "left").fillna(
            0, [total_col]
        )

    return merge
