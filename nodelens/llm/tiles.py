"""Skew-tolerant pairwise comparison of the entries in each index bucket.

An oversized bucket is split into blocks, and each pair of blocks forms a *tile*. This bounds the tile
size, distributes skewed buckets across the cluster, and compares each pair of entries in a bucket
exactly once. No entries are dropped, and pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from nodelens.llm.workers import Batches, map_batches
from nodelens.storage import stored

MAX_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. Row ``i`` is to be compared with the rows in ``[first[i], end[i])``."""

    rows: pa.RecordBatch
    first: np.ndarray
    end: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[name].to_numpy()


def assign_tiles(
    entries: DataFrame, bucket_keys: Sequence[str], id_column: str, block_rows: int
) -> DataFrame:
    """Add ``tile`` and ``side``, replicating each entry of an oversized bucket once per block in that bucket.

    ``id_column`` must be unique within a bucket. Two entries in a tile are to be compared if their sides
    sum to 0: a tile has either two blocks, with sides -1 and 1, or a single block, with side 0.
    """
    block_counts = entries.groupBy(*bucket_keys).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    skewed_buckets = stored(block_counts.filter(col("blocks") > 1), "crowded-buckets")
    num_blocks = coalesce("blocks", lit(1))
    partner_block = col("partner")
    block = pmod(xxhash64(id_column), num_blocks)
    return (
        entries.join(skewed_buckets, list(bucket_keys), "left")
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *entries.columns,
            (
                least(block, partner_block) * num_blocks
                + greatest(block, partner_block)
            ).alias("tile"),
            signum(block - partner_block).cast("tinyint").alias("side"),
        )
    )


def compare_tiles(
    tiled: DataFrame,
    bucket_keys: Sequence[str],
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by tile and apply ``compare``, batching many small tiles into each call."""
    keys = [*bucket_keys, "tile"]

    def compare_partition(batches: Batches) -> Batches:
        return (
            compare(_with_comparison_ranges(rows, keys))
            for rows in _rebatch_by_tile(batches, keys)
        )

    return map_batches(
        tiled.repartition(*keys).sortWithinPartitions(*keys, "side"),
        compare_partition,
        schema,
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index ``i`` with every value in ``[starts[i], ends[i])``, yielding arrays of bounded length."""
    sizes = ends - starts
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // MAX_PAIRS_PER_BATCH)) + 1
    for indices in np.split(np.arange(len(sizes)), split_points):
        counts = sizes[indices]
        offsets = starts[indices] - (np.cumsum(counts) - counts)
        yield np.repeat(indices, counts), np.repeat(offsets, counts) + np.arange(
            counts.sum()
        )


def _rebatch_by_tile(batches: Batches, keys: Sequence[str]) -> Batches:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.searchsorted(_run_ends(rows, keys), len(rows))
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _with_comparison_ranges(rows: pa.RecordBatch, keys: Sequence[str]) -> TileBatch:
    """Compute each row's comparison range, which extends to the end of its tile.

    The range starts at the next row for side 0, and otherwise after the last row on the same side.
    """
    starts = np.where(
        rows["side"].to_numpy() == 0,
        np.arange(len(rows)) + 1,
        _run_ends(rows, [*keys, "side"]),
    )
    return TileBatch(rows, starts, _run_ends(rows, keys))


def _run_ends(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of consecutive rows with equal keys."""
    key_changed = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
    ends = np.append(np.flatnonzero(key_changed) + 1, len(rows))
    return np.repeat(ends, np.diff(ends, prepend=0))
