"""Index vectors by their ranked nearest pivots for approximate similarity search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, greatest, least, struct

from nodelens.llm.tiles import TileBatch, expand_ranges

MIN_PIVOTS, MAX_PIVOTS = 256, 2**15 - 1
MAX_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-permutation index for cosine similarity.

    A vector's *signature* is its ``signature_length`` nearest pivots by inner product, nearest first.
    It is added to the inverted lists of the first ``leading`` pivots. Candidates must share two of those, so each
    pivot's list is subdivided by a second pivot, which keeps it short. They must also share at least
    ``min_shared`` pivots across their full signatures.

    Pivots are seeded Gaussian points rather than rows of the data. The probability of finding a pair thus depends
    only on its angle, and a large cluster of near-duplicates cannot dominate the pivots. The defaults
    give over 90% recall at a cosine similarity of 0.95, and nearly 100% at 0.98 or above. For lower thresholds,
    increase ``leading`` and decrease ``min_shared``.
    """

    pivots: int
    signature_length: int = 16
    leading: int = 6
    min_shared: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.leading <= self.signature_length <= self.pivots <= MAX_PIVOTS:
            raise ValueError(
                f"Expected 2 <= leading <= signature_length <= pivots <= {MAX_PIVOTS}."
            )

    @classmethod
    def for_size(cls, num_vectors: int) -> "PivotIndex":
        """Create an index for ``num_vectors`` vectors, with enough pivots to keep each list to a few entries."""
        return cls(min(max(4 * math.isqrt(num_vectors), MIN_PIVOTS), MAX_PIVOTS))

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Compute the signature of each vector."""
        result = np.empty((len(vectors), self.signature_length), np.int16)
        for rows, unit_vectors in normalize_vectors(vectors):
            pivot_matrix = _generate_pivots(
                unit_vectors.shape[1], self.pivots, self.seed
            )
            for batch in np.array_split(
                np.arange(len(rows)),
                math.ceil(len(rows) * self.pivots / MAX_VALUES_PER_BATCH),
            ):
                distances = -unit_vectors[batch] @ pivot_matrix
                nearest = np.argpartition(distances, self.signature_length - 1)[
                    :, : self.signature_length
                ]
                order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
                result[rows[batch]] = np.take_along_axis(nearest, order, axis=1)
        return pa.FixedSizeListArray.from_arrays(
            result.ravel(), self.signature_length
        ).cast(pa.list_(pa.int16()))

    def lists(self, signature: Column) -> Column:
        """Return a signature's inverted list keys as structs with ``pivot`` < ``second_pivot``."""
        pairs = combinations((signature[rank] for rank in range(self.leading)), 2)
        return array(
            *(
                struct(least(*p).alias("pivot"), greatest(*p).alias("second_pivot"))
                for p in pairs
            )
        )

    def candidates(self, tiles: TileBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield entry pairs that share enough pivots, only from their first common list to avoid duplicates."""
        signatures = (
            tiles.rows["signature"]
            .flatten()
            .to_numpy()
            .reshape(-1, self.signature_length)
            .T.copy()
        )
        leading_pivots = signatures[: self.leading]
        second_pivot = tiles.column("second_pivot")
        for left, right in expand_ranges(tiles.first, tiles.end):
            left_pivots = leading_pivots.take(left, axis=1)
            is_earlier_match = _is_among(
                left_pivots, leading_pivots.take(right, axis=1)
            ) & (left_pivots < second_pivot[left])
            is_first_list = is_earlier_match.sum(axis=0) == 1
            left = left[is_first_list]
            right = right[is_first_list]
            num_shared = _is_among(
                signatures.take(left, axis=1), signatures.take(right, axis=1)
            ).sum(axis=0)
            yield left[num_shared >= self.min_shared], right[
                num_shared >= self.min_shared
            ]


def normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized float64 vectors, grouped by dimension. Vectors must be finite and nonzero."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme components.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_among(pivots: np.ndarray, other_pivots: np.ndarray) -> np.ndarray:
    """Return a mask of the ``pivots`` that occur in the same column of ``other_pivots`` (one column per pair)."""
    return np.array([(pivot == other_pivots).any(axis=0) for pivot in pivots])


@lru_cache(maxsize=2)
def _generate_pivots(dimension: int, num_pivots: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimension, num_pivots))
