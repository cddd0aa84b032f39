"""Cluster near-duplicate embeddings using a pivot-permutation index and cosine similarity verification.

Identical vectors are deduplicated first. Candidate retrieval then shuffles only signatures, and a vector is
joined back only for the inverted lists in which it has a candidate. Edges are counted during verification,
so the row count for a large near-duplicate cluster grows linearly with its size instead of quadratically.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from nodelens.llm.components import UnionFind, with_connected_components
from nodelens.llm.pivots import MAX_VALUES_PER_BATCH, PivotIndex, normalize_vectors
from nodelens.llm.tiles import TileBatch, compare_tiles, assign_tiles
from nodelens.llm.workers import make_arrow_udf
from nodelens.operators.keyed import skew_join
from nodelens.storage import stored

COSINE_THRESHOLD = 0.95
BLOCK_ROWS = 512

_INVERTED_LIST_KEY = ("dimension", "pivot", "second_pivot")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: PivotIndex | None = None,
    *,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if the index retrieves them as candidates and their double-precision cosine similarity is at least
    ``threshold``; identical vectors always match. ``n_links`` counts a row's matches, ``component_id`` is the minimum
    id in its connected component, and ``kept`` flags rows with that id. Every row is indexed, by default with
    ``PivotIndex.for_size``, and neither inverted lists nor neighbour counts are capped.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, never match; nor do
    vectors of different dimensions. Duplicate and null ids get no special handling. Other columns are ignored,
    and empty input produces empty output.
    """
    df = embeddings.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    index = index or PivotIndex.for_size(df.count())
    distinct_vectors = stored(
        _distinct_vectors_with_signatures(df, index), "vector-classes"
    )
    verified = stored(
        _find_verified_edges(distinct_vectors, index, threshold, block_rows),
        "vector-links",
    )

    edges = verified.select(col("vertex").alias("source"), col("root").alias("target"))
    degrees = verified.groupBy("vertex").agg(F.sum("partners").alias("partners"))
    vertices = distinct_vectors.select("vertex", "digest", "least_id", "copies").join(
        degrees, "vertex", "left"
    )
    row_digests = df.select(
        "id", when(_is_valid_vector("vector"), _hash_vector("vector")).alias("digest")
    )
    component_id = coalesce("component_id", "id")
    return skew_join(
        row_digests, with_connected_components(vertices, edges), "digest", "left"
    ).select(
        col("id").alias(id_column),
        (coalesce("copies", lit(1)) - 1 + coalesce("partners", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(column: str) -> Column:
    return forall(column, lambda value: F.abs(value) < math.inf) & exists(
        column, lambda value: value != 0
    )


def _hash_vector(column: str) -> Column:
    """Compute a 128-bit hash of a vector for use as a join key."""
    return array(xxhash64(column), xxhash64(size(column), column))


def _distinct_vectors_with_signatures(df: DataFrame, index: PivotIndex) -> DataFrame:
    """Deduplicate valid vectors and add their signatures. Materialize the result to keep ``vertex`` ids stable."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return index.signatures(vectors)

    valid_vectors = df.filter(_is_valid_vector("vector"))
    distinct_vectors = valid_vectors.groupBy("vector").agg(
        F.min("id").alias("least_id"), count("*").alias("copies")
    )
    return distinct_vectors.withColumns(
        {
            "vertex": monotonically_increasing_id(),
            "digest": _hash_vector("vector"),
            "dimension": size("vector"),
            "signature": make_arrow_udf(compute_signatures, "array<smallint>")(
                "vector"
            ),
        }
    )


def _find_verified_edges(
    distinct_vectors: DataFrame, index: PivotIndex, threshold: float, block_rows: int
) -> DataFrame:
    """Return the matching row count (``partners``) and union-find ``root`` for each matched ``vertex`` in each tile."""
    entries = distinct_vectors.select(
        "vertex", "dimension", "signature", inline(index.lists(col("signature")))
    )
    tiled = assign_tiles(entries, _INVERTED_LIST_KEY, "vertex", block_rows)
    candidates = compare_tiles(
        tiled,
        _INVERTED_LIST_KEY,
        partial(_retrieve_candidates, index),
        tiled.drop("signature").schema.toDDL(),
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("vertex", "signature", "vector", "copies"), "vertex"
    )
    return compare_tiles(
        candidate_vectors,
        _INVERTED_LIST_KEY,
        partial(_verify_candidates, index, threshold),
        "vertex long, partners long, root long",
    )


def _retrieve_candidates(index: PivotIndex, tiles: TileBatch) -> pa.RecordBatch:
    has_candidate = np.zeros(len(tiles.rows), bool)
    for left, right in index.candidates(tiles):
        has_candidate[left] = has_candidate[right] = True
    return tiles.rows.drop_columns("signature").filter(has_candidate)


def _verify_candidates(
    index: PivotIndex, threshold: float, tiles: TileBatch
) -> pa.RecordBatch:
    vertices = tiles.column("vertex")
    copies = tiles.column("copies")
    vectors_by_dim = list(normalize_vectors(tiles.rows["vector"]))
    match_counts = np.zeros(len(vertices), np.int64)
    union_find = UnionFind(len(vertices))
    for left, right in index.candidates(tiles):
        is_match = _cosine_similarities(vectors_by_dim, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        union_find.link(left, right)
    result = pa.record_batch(
        {
            "vertex": vertices,
            "partners": match_counts,
            "root": vertices[union_find.roots],
        }
    )
    return result.filter(match_counts > 0)


def _cosine_similarities(
    vectors_by_dim: list[tuple[np.ndarray, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarity per row pair. Tiles are sorted by dimension, so each dimension's rows are contiguous."""
    similarities = np.empty(len(left))
    for rows, unit_vectors in vectors_by_dim:
        pair_indices = np.flatnonzero((rows[0] <= left) & (left <= rows[-1]))
        for chunk in np.array_split(
            pair_indices,
            len(pair_indices) * unit_vectors.shape[1] // MAX_VALUES_PER_BATCH + 1,
        ):
            similarities[chunk] = np.einsum(
                "ij,ij->i",
                unit_vectors[left[chunk] - rows[0]],
                unit_vectors[right[chunk] - rows[0]],
            )
    return similarities
