import math

import numpy as np
import pyarrow as pa
import pytest

from nodelens.llm.embedding_dedup import find_near_duplicate_vectors
from nodelens.llm.pivots import MAX_PIVOTS, MIN_PIVOTS, PivotIndex
from nodelens.llm.queries import embedding_duplicates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_df,
    compute_component_ids,
    read_table_rows,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_dedup(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    group_ids = compute_component_ids(range(len(vectors)), lambda a, b: adjacency[a, b])
    return [
        (i, int(adjacency[i].sum()) - 1, group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((100, 48)))
    cluster = random_vectors_at_cosine(np.repeat(base[:1], 90, axis=0), 0.997, rng)
    chain = np.array(
        [
            math.cos(step / 5) * base[1] + math.sin(step / 5) * base[2]
            for step in range(1, 6)
        ]
    )
    below_threshold = random_vectors_at_cosine(base[10:60], 0.949, rng)
    vectors = np.concatenate(
        [base, cluster, cluster[:3], 7 * base[3:5], chain, below_threshold]
    )
    df = with_conflicting_columns(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )
    assert collect_rows(
        find_near_duplicate_vectors(df, block_rows=16)
    ) == reference_dedup(vectors)


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1000, 64)))
    vectors = np.concatenate(
        [originals, random_vectors_at_cosine(originals, 0.9501, rng)]
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )
    link_counts = [n for (n,) in collect_rows(result_df, "n_links")]
    assert max(link_counts) == 1 and sum(link_counts) >= 0.97 * len(vectors)


@pytest.mark.parametrize(
    "pivots, dimension", [(MIN_PIVOTS, 3), (MAX_PIVOTS, 16), (MAX_PIVOTS, 128)]
)
def test_signature_recall_across_pivot_counts_and_dimensions(pivots, dimension):
    rng = np.random.default_rng(2)
    index = PivotIndex(pivots)
    originals = normalize_rows(rng.standard_normal((600, dimension)))
    neighbours = random_vectors_at_cosine(originals, 0.95, rng)
    left, right = (
        index.signatures(pa.array(list(matrix))).to_pylist()
        for matrix in (originals, neighbours)
    )
    is_candidate = [
        len({*a[: index.leading]} & {*b[: index.leading]}) >= 2
        and len({*a} & {*b}) >= index.min_shared
        for a, b in zip(left, right)
    ]
    assert np.mean(is_candidate) >= 0.9


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    valid = [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [1e300, 1e298]),
        (23, [5e-324, 0.0]),
        (24, [1.0, 0.0, 0.0]),
    ]
    valid += [(25, [2.0, 0.01, 0.0]), (26, [-1.0, 0.0])]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (23, 3, 20, False),
        (24, 1, 24, True),
    ]
    expected += [
        (25, 1, 24, False),
        (26, 0, 26, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
    ]
    result_df = find_near_duplicate_vectors(
        create_df(spark, [*enumerate(invalid), *valid], EMBEDDING_SCHEMA)
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            find_near_duplicate_vectors(create_df(spark, [], EMBEDDING_SCHEMA))
        )
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(data_dir, "embeddings")]
    )
    assert collect_rows(embedding_duplicates(spark, data_dir)) == reference_dedup(
        vectors
    )
