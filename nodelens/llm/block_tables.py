"""Permuted block tables for exact Hamming radius search over 64-bit fingerprints.

Each fingerprint is split into blocks. Fingerprints within ``radius`` bits match in at least ``blocks - radius``
blocks. There is one table for each combination of that many blocks, which are permuted to
the front, so near-duplicate fingerprints share a prefix in at least one table (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007).
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

BITS = 64
BUCKET_KEY = ("table_no", "prefix")


@dataclass(frozen=True)
class BlockTables:
    """Table layout for a Hamming radius. More ``blocks`` give more tables and smaller buckets, but the same pairs."""

    radius: int
    blocks: int

    @classmethod
    def for_size(
        cls, radius: int, num_fingerprints: int, entry_cost: float
    ) -> "BlockTables":
        """Choose the lowest-cost layout for the input size. ``entry_cost`` is the cost per entry in comparisons."""
        if not 0 <= radius < BITS:
            raise ValueError(f"The radius must be between 0 and {BITS - 1}.")

        def estimate_cost(blocks: int) -> float:
            return math.comb(blocks, radius) * (
                entry_cost + num_fingerprints / 2 ** (BITS * (1 - radius / blocks))
            )

        return cls(radius, min(range(radius + 1, BITS + 1), key=estimate_cost))

    def entries(self, df: DataFrame, fingerprint_column: str) -> DataFrame:
        """Explode each row into one entry per table, adding the ``BUCKET_KEY`` columns."""
        return df.select(
            "*", posexplode(self._prefixes(col(fingerprint_column))).alias(*BUCKET_KEY)
        )

    def first_shared_table(self, left: Column, right: Column) -> Column:
        """Return the index of the first table in which two fingerprints share a prefix."""
        return array_position(self._prefixes(left.bitwiseXOR(right)), 0) - 1

    def _prefixes(self, fingerprint: Column) -> Column:
        bounds = pairwise(
            BITS * block // self.blocks for block in range(self.blocks + 1)
        )
        prefixes = []
        for prefix_bounds in combinations(bounds, self.blocks - self.radius):
            prefix = lit(0).cast("long")
            for start, end in prefix_bounds:
                block = shiftrightunsigned(
                    shiftleft(fingerprint, BITS - end), BITS - end + start
                )
                prefix = shiftleft(prefix, end - start).bitwiseOR(block)
            prefixes.append(prefix)
        return array(*prefixes)
