import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from nodelens.llm.bit_slices import find_pairs_within_radius
from nodelens.llm.components import UnionFind
from nodelens.llm.queries import simhash_duplicates
from nodelens.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_simhash,
)
from nodelens.llm.tiles import compare_tiles, expand_ranges, assign_tiles
from nodelens.session import setting
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    compute_component_ids,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(bit_strings)))
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_duplicate_groups(ids, texts, radius=4):
    fingerprints = [reference_fingerprint(text) for text in texts]
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(
                ids,
                lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
            ),
        )
    )


def make_near_duplicate_chain(count):
    """Return texts that each differ from the previous by one word, so distant texts match only transitively."""
    words = generate_text(1, 150).split()
    return [
        " ".join(["changed"] * n_changed + words[n_changed:])
        for n_changed in range(count)
    ]


def test_simhash_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a b c",
        "a b c d",
        "a b a b a b",
        generate_text(0, 70_000),
        "a" + " " * 600_000 + "b",
    ]:
        assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_search_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(300)
    ]
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    starts, ends = np.sort(
        [[rng.randrange(301) for _ in fingerprints] for _ in range(2)], axis=0
    )
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), starts, ends, radius
        )
        for pair in zip(*batch)
    ]
    candidates = ((a, b) for a in range(300) for b in range(starts[a], ends[a]))
    assert sorted(actual) == [
        (a, b)
        for a, b in candidates
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_union_find_computes_connected_components():
    edge_batches = np.random.default_rng(0).integers(200, size=(3, 2, 50))
    union_find = UnionFind(200)
    for left, right in edge_batches:
        union_find.link(left, right)
    edges = {
        frozenset(pair)
        for left, right in edge_batches.tolist()
        for pair in zip(left, right)
    }
    assert union_find.roots.tolist() == compute_component_ids(
        range(200), lambda *pair: frozenset(pair) in edges
    )


def test_skewed_bucket_pairs_are_compared_once_in_small_tiles(spark):
    def generate_pairs(tiles):
        left, right = map(np.concatenate, zip(*expand_ranges(tiles.first, tiles.end)))
        return pa.record_batch(
            {"a": tiles.column("id")[left], "b": tiles.column("id")[right]}
        )

    buckets = [0 if row_id < 60 else row_id % 7 + 1 for row_id in range(80)]
    tiled_df = assign_tiles(
        spark.range(80).selectExpr("id", "if(id < 60, 0, id % 7 + 1) bucket"),
        ["bucket"],
        "id",
        6,
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        pair_counts = Counter(
            frozenset(row)
            for row in collect_rows(
                compare_tiles(tiled_df, ["bucket"], generate_pairs, "a long, b long")
            )
        )
    assert pair_counts == {
        frozenset((a, b)): 1
        for a, b in combinations(range(80), 2)
        if buckets[a] == buckets[b]
    }
    assert max(Counter(collect_rows(tiled_df, "bucket", "tile")).values()) <= 24


def test_groups_match_brute_force_on_edge_case_rows(spark):
    texts = [
        *make_near_duplicate_chain(60),
        *EDGE_CASE_TEXTS,
        *[generate_text(2, 30)] * 40,
        generate_text(3, 9),
        generate_text(4, 9),
        generate_text(5, 9),
    ]
    ids = [*range(109, -1, -1), None, 7, -(2**63)]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts, ids)), block_rows=4
    )
    expected = reference_duplicate_groups(ids, texts)
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in collect_rows(groups_df)
        ],
        expected,
    )
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 4
        for a, b in combinations(expected, 2)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    texts = [
        generate_text(0, 50),
        generate_text(0, 50),
        generate_text(0, 50),
        generate_text(1, 50),
        None,
        "",
        generate_text(2, 50),
        generate_text(2, 50),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [5, 3, 3, 3, 9, 8, None, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [(3, texts[0]), (3, texts[3]), (8, ""), (None, texts[6])],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(find_near_duplicate_groups(create_documents_df(spark, []))) == []
    )


def test_query_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    expected = reference_duplicate_groups(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    assert_same_rows(
        collect_rows(simhash_duplicates(spark, data_dir)),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
