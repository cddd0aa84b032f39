import random
from itertools import zip_longest

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from nodelens.llm.block_tables import BlockTables
from nodelens.llm.fingerprints import (
    MAX_TERM_WEIGHT,
    fingerprint_texts,
    find_near_fingerprints,
    with_neighbour_counts,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words, votes = (text or "").lower().encode().split(), [0] * 64
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        term_hash = xxhash.xxh64_intdigest(word, 42)
        term_hash = (
            xxhash.xxh64_intdigest(next_word, term_hash) if next_word else term_hash
        )
        weight = min(len(word + next_word), MAX_TERM_WEIGHT)
        votes = [
            vote + weight if term_hash >> bit & 1 else vote - weight
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_clustered_fingerprints(count):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(count)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "same id",
        "same id",
        "same id, other text",
        "no id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 99, 99, 99, None]
    result_df = fingerprint_texts(
        with_conflicting_columns(create_documents_df(spark, texts, ids))
    )
    assert_same_rows(
        collect_rows(result_df),
        {(doc_id, reference_fingerprint(text)) for doc_id, text in zip(ids, texts)},
    )
    assert "Python" not in get_physical_plan(result_df)


def test_small_edit_yields_small_hamming_distance(spark):
    text = generate_text(0, 2000)
    actual = dict(
        collect_rows(
            fingerprint_texts(
                create_documents_df(
                    spark, [text, text + " and more", generate_text(1, 2000)]
                )
            )
        )
    )
    assert (
        hamming_distance(actual[0], actual[1]) <= 3
        and hamming_distance(actual[0], actual[2]) >= 20
    )


def test_finds_each_neighbour_within_radius_once(spark):
    fingerprints = sorted(set(make_clustered_fingerprints(200)))
    result_df = find_near_fingerprints(
        create_df(spark, zip([None, *fingerprints]), FINGERPRINT_SCHEMA),
        radius=3,
        block_rows=8,
    )
    pairs = [
        (value, other["fingerprint"])
        for value, neighbours in collect_rows(result_df)
        for other in neighbours
    ]
    assert sorted(pairs) == [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= 3
    ]


@pytest.mark.parametrize("radius, blocks", [(0, 1), (3, 6), (4, 7)])
def test_fingerprints_within_radius_share_a_block_table(spark, radius, blocks):
    rng = random.Random(blocks)
    flip_masks = [
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(64), radius)))
        for _ in range(500)
    ]
    shared_table = BlockTables(radius, blocks).first_shared_table(
        col("fingerprint"), lit(0)
    )
    table_ids = dict(
        collect_rows(
            create_df(spark, zip([*flip_masks, -1]), FINGERPRINT_SCHEMA),
            "fingerprint",
            shared_table,
        )
    )
    assert table_ids.pop(-1) == -1 and min(table_ids.values()) == 0


def test_block_count_grows_with_corpus_size():
    assert [
        BlockTables.for_size(4, size, 1000).blocks for size in (0, 10**6, 10**9, 10**11)
    ] == [5, 5, 6, 7]
    with pytest.raises(ValueError):
        BlockTables.for_size(64, 1, 1)


def test_neighbour_counts_include_exact_duplicates(spark):
    fingerprints = make_clustered_fingerprints(120)
    df = create_df(spark, zip([None, None, *fingerprints]), FINGERPRINT_SCHEMA)
    counts_df = with_neighbour_counts(df.selectExpr("*", "'old' n_near"))
    expected = [
        (a, sum(hamming_distance(a, b) <= 3 for b in fingerprints) - 1)
        for a in fingerprints
    ]
    assert_same_rows(collect_rows(counts_df), [(None, 0), (None, 0), *expected])


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        collect_rows(
            with_neighbour_counts(fingerprint_texts(create_documents_df(spark, [])))
        )
        == []
    )
