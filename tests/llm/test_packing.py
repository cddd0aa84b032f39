import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nodelens.llm.min_slack import solve_subset_sum, plan_splits, plan_bin_patterns
from nodelens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    assign_chunks_to_sequences,
)
from nodelens.llm.queries import PACKING_TOKENIZER, packed_pieces, packing_layout
from nodelens.llm.tokenization import Vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import library_encoder


def total(length_counts):
    return sum(length * count for length, count in length_counts.items())


def reference_chunks(doc_id, text, window):
    """Return (doc_id, start, length, document token count, token ID bytes) for each chunk."""
    token_ids = np.array([*library_encoder(PACKING_TOKENIZER)(text or ""), 1], "<u4")
    chunks = (
        (start, token_ids[start : start + window])
        for start in range(0, len(token_ids), window)
    )
    return [
        (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
        for start, chunk in chunks
    ]


def validated_sequence_lengths(packed_df, window):
    """Return each sequence's unpadded length, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return list(sequence_lengths.values())


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(available, capacity):
    sums = (
        total(dict(zip(available, counts)))
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    subset = solve_subset_sum(available, capacity)
    assert subset <= Counter(available) and total(subset) == max(
        value for value in sums if value <= capacity
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 10**12)))
def test_plan_packs_all_items_with_bounded_pattern_count(histogram):
    plan = list(plan_bin_patterns(histogram, 64))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        assert total(pattern) <= 64
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram) and len(plan) <= 4 * 64


def test_min_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(n_bins for _, n_bins in plan_bin_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10))
        == 2
    )


@settings(derandomize=True, deadline=None)
@given(
    st.sampled_from([50, 64]),
    st.dictionaries(st.integers(1, 50), st.integers(0, 10**9), max_size=6),
)
def test_splits_preserve_token_count_and_bound_padding(capacity, histogram):
    split_histogram = plan_splits(histogram, capacity, 0.01).applied_to(histogram)
    min_bins = -(-total(histogram) // capacity)
    assert total(split_histogram) == total(histogram)
    assert sum(
        n_bins for _, n_bins in plan_bin_patterns(split_histogram, capacity)
    ) <= math.ceil(1.01 * min_bins)


def test_splits_only_lengths_that_pack_poorly():
    assert not plan_splits({1100: 500, 948: 500, 7: 1}, 2048, 0.01).lengths
    assert plan_splits({2048: 90, 1500: 40, 548: 40, 1100: 500}, 2048, 0.01) == (
        {1100},
        1024,
    )


def test_documents_just_over_half_window_are_split_to_fill_sequences(spark):
    texts = [f"{doc_id % 10}" + " a b" * 549 for doc_id in range(60)]
    packed_df = packed_pieces(
        with_conflicting_columns(create_documents_df(spark, texts)), with_ids=True
    )
    reassembled = defaultdict(bytes)
    for doc_id, start, length, token_bytes, checksum in collect_rows(
        packed_df, "doc_id", "start", "length", "ids", "ids_crc32"
    ):
        assert (4 * start, 4 * length, checksum) == (
            len(reassembled[doc_id]),
            len(token_bytes),
            zlib.crc32(token_bytes),
        )
        reassembled[doc_id] += token_bytes
    assert reassembled == {
        doc_id: reference_chunks(doc_id, text, 2048)[0][-1]
        for doc_id, text in enumerate(texts)
    }
    assert len(validated_sequence_lengths(packed_df, 2048)) == math.ceil(
        60 * 1100 / 2048
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["twice"] * 40,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(40)),
        "a" + " a" * 62,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), *[7] * 40, None, *range(100, 141)]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    chunks_df = tokenize_and_chunk(
        docs_df, Vocabulary.load(PACKING_TOKENIZER), end_id=1, window=64
    )
    packed_df = assign_chunks_to_sequences(
        chunks_df.selectExpr("*", "'mine' AS salt", "'old' AS offset"), window=64
    )
    expected = [
        chunk
        for doc_id, text in zip(doc_ids, texts)
        for chunk in reference_chunks(doc_id, text, 64)
    ]
    assert_same_rows(collect_rows(packed_df, *chunks_df.columns), expected)

    sequences = collect_rows(assemble_sequences(packed_df, pad_id=7, window=64))
    for (_, token_bytes, lengths), n_tokens in zip(
        sequences, validated_sequence_lengths(packed_df, 64), strict=True
    ):
        assert sum(lengths) == n_tokens and token_bytes[
            4 * n_tokens :
        ] == b"\7\0\0\0" * (64 - n_tokens)
    for sequence_id, offset, token_bytes, salt in collect_rows(
        packed_df, "sequence_id", "offset", "ids", "salt"
    ):
        assert (
            sequences[sequence_id][1][4 * offset :].startswith(token_bytes)
            and salt == "mine"
        )


def test_rejects_invalid_chunk_lengths_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_chunks_to_sequences(
            spark.sql("SELECT explode(array(1, 0, null, 9)) AS length"), window=8
        )
    assert (
        collect_rows(
            pack_chunks(
                tokenize_and_chunk(
                    create_documents_df(spark, []),
                    Vocabulary.load(PACKING_TOKENIZER),
                    1,
                )
            )
        )
        == []
    )


def test_query_packs_all_documents_with_little_padding(spark, data_dir):
    packed_df = packing_layout(spark, data_dir)
    chunks = [
        c
        for doc in read_table_rows(data_dir, "documents")
        for c in reference_chunks(doc["doc_id"], doc["text"], 2048)
    ]
    actual = collect_rows(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert_same_rows(
        actual,
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks],
    )
    assert np.mean(validated_sequence_lengths(packed_df, 2048)) >= 0.995 * 2048
