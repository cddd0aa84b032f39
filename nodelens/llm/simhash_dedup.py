"""Near-duplicate document detection using bit-sliced comparison of SimHash fingerprints.

Texts are scanned once and only their fingerprints are shuffled. Identical fingerprints are deduplicated
before the search, so any number of copies costs the same as one document. The search is exact.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from nodelens.llm.bit_slices import to_bit_matrix, find_pairs_within_radius
from nodelens.llm.block_tables import BITS, BUCKET_KEY, BlockTables
from nodelens.llm.components import UnionFind, with_connected_components
from nodelens.llm.tiles import TileBatch, compare_tiles, assign_tiles
from nodelens.llm.workers import make_arrow_udf, chunk_text, encode_utf8
from nodelens.operators.keyed import skew_join
from nodelens.storage import stored

HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
BLOCK_ROWS = 4096
# Approximate cost of shuffling one table entry, measured in bit-sliced comparisons.
ENTRY_COST = 1000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    *,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (a long) and ``component_id`` of each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is the
    minimum id in the connected component. Null, empty and blank texts have fingerprint 0 and are matched
    normally. Grouping depends only on the text, even for duplicate or null ids; a group whose ids are all null
    has a null ``component_id``. Texts are never truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    components = _assign_components(
        docs, shingle_words, radius, block_rows, id_column, text_column
    )
    return components.select(
        col("id").alias(id_column), col("vertex").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each ``find_near_duplicate_groups`` group, with all its columns.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    components = _assign_components(
        docs, shingle_words, radius, BLOCK_ROWS, id_column, text_column
    )
    candidates = components.filter(col("id").eqNullSafe(col("component_id"))).groupBy(
        "component", "component_id"
    )
    canonical = stored(
        candidates.agg(F.min("text_hash").alias("kept_hash"), count("*").alias("ties")),
        "kept-documents",
    )

    rows = docs.select(struct("*").alias("row"), *_identity(id_column, text_column))
    is_canonical = col("id").eqNullSafe(col("component_id")) & (
        col("text_hash") == col("kept_hash")
    )
    rows = rows.join(canonical, is_canonical, "left_semi")
    if not canonical.filter(col("ties") > 1).isEmpty():
        rows = rows.dropDuplicates(["id", "text_hash"])
    return rows.select("row.*")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    bit_counts, shingle_count, words = np.zeros(BITS, np.int64), 0, []
    for chunk in chunk_text(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        shingle_count += len(hashes)
    if words and not shingle_count:
        return compute_simhash(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _identity(id_column: str, text_column: str) -> tuple:
    return col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    block_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's id, text hash, fingerprint (as ``vertex``) and connected component."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    vertex = make_arrow_udf(compute_fingerprints, "long")(
        encode_utf8(text_column)
    ).alias("vertex")
    fingerprints = stored(
        docs.select(*_identity(id_column, text_column), vertex), "fingerprints"
    )
    vertices = stored(
        fingerprints.groupBy("vertex").agg(F.min("id").alias("least_id")),
        "fingerprint-classes",
    )

    entries = BlockTables.for_size(radius, vertices.count(), ENTRY_COST).entries(
        vertices.select("vertex"), "vertex"
    )
    tiled = assign_tiles(entries, BUCKET_KEY, "vertex", block_rows)
    edges = compare_tiles(
        tiled,
        BUCKET_KEY,
        partial(_find_spanning_edges, radius=radius),
        "source long, target long",
    )
    return skew_join(
        fingerprints,
        with_connected_components(vertices, stored(edges, "fingerprint-links")),
        "vertex",
    )


def _find_spanning_edges(tiles: TileBatch, radius: int) -> pa.RecordBatch:
    fingerprints = tiles.column("vertex")
    union_find = UnionFind(len(tiles.rows))
    for left, right in find_pairs_within_radius(
        fingerprints, tiles.first, tiles.end, radius
    ):
        union_find.link(left, right)
    roots = fingerprints[union_find.roots]
    return pa.record_batch({"source": fingerprints, "target": roots}).filter(
        fingerprints != roots
    )
