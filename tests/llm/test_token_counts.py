import json
import os
import re
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from nodelens.llm.byte_ranks import SAFE_CHARACTERS
from nodelens.llm.length_table import ABSENT, LengthTable
from nodelens.llm.queries import document_token_counts
from nodelens.llm.token_counts import build_length_table, with_token_counts
from nodelens.llm.tokenization import CachingEncoder, PreTokens, Vocabulary
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")
CHARACTERS = "   \n\r\t\x0b\x1c\x7f\x85\xa0   　▁́aZé9.'漢😀"
FRAGMENTS = [*CHARACTERS, "'s", "the", "<s>", "<|endoftext|>"]


@cache
def library_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name):
    return CachingEncoder(Vocabulary.load(name), cache_entries=5)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    pre_tokens = PreTokens.of(pa.array(["skipped", *texts])[1:])
    encoded = encoder.inner_ids(pre_tokens.inner.to_pylist()) + encoder.opening_ids(
        pre_tokens.opening.to_pylist()
    )
    for text, start, end in zip(texts, pre_tokens.starts, pre_tokens.starts[1:]):
        token_bytes = b"".join(
            encoded[position] for position in pre_tokens.positions[start:end]
        )
        assert memoryview(token_bytes).cast("I").tolist() == library_encoder(name)(text)


@given(st.lists(st.binary(max_size=18), unique=True), st.integers(0, 50))
def test_length_table_lookup_matches_dict(keys, n_entries):
    table = LengthTable(pa.array(keys[:n_entries], pa.binary()), range(n_entries))
    expected = {
        key: value for value, key in enumerate(keys[:n_entries]) if len(key) < 16
    }
    lookup_keys = [*keys, *(key + b"\0" for key in keys)]
    assert table.look_up(pa.array(lookup_keys, pa.binary())).tolist() == [
        expected.get(key, ABSENT) for key in lookup_keys
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_counts_tokens_in_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 60_000)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    vocabulary = Vocabulary.load(name)
    table = build_length_table(docs_df, vocabulary, entries=20)
    assert table.look_up(pa.array([" ka", " kakakaka"])).tolist() == [
        len(library_encoder(name)("a ka")) - 1,
        ABSENT,
    ]
    expected = [
        (len((text or "").encode()), len(library_encoder(name)(text or "")), "mine")
        for text in texts
    ]
    assert_same_rows(
        collect_rows(
            with_token_counts(docs_df, vocabulary, table),
            "n_bytes",
            "n_tokens",
            "count",
        ),
        expected,
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0])
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    malformed_df = spark.sql("SELECT string(X'6120FF2062') AS text")
    expected = len(library_encoder(TOKENIZER_FILES[0])("a � b"))
    assert collect_rows(with_token_counts(malformed_df, vocabulary), "n_tokens") == [
        (expected,)
    ]
    assert (
        collect_rows(with_token_counts(create_documents_df(spark, []), vocabulary))
        == []
    )


def test_rejects_vocabulary_with_tokens_spanning_words(tmp_path):
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    (tmp_path / "phrases.json").write_text(
        json.dumps({"version": "1.0", "model": model})
    )
    with pytest.raises(ValueError, match="several words"):
        Vocabulary.load("phrases.json", str(tmp_path))


def test_query_matches_library_encoder_without_shuffle(spark, data_dir):
    counts_df = document_token_counts(spark, data_dir)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    token_counts = {
        doc_id: len(library_encoder(TOKENIZER_FILES[0])(text))
        for doc_id, text in texts.items()
    }
    assert_same_rows(
        collect_rows(counts_df),
        [
            (doc_id, len(texts[doc_id].encode()), n, n > 4096)
            for doc_id, n in token_counts.items()
        ],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_byte_rank_encoder_matches_library_on_all_safe_characters():
    vocabulary = Vocabulary.load(TOKENIZER_FILES[1])
    safe_chars = re.findall(f"[{SAFE_CHARACTERS}]", "".join(map(chr, range(0xD800))))
    batches = (
        safe_chars[start : start + 50] for start in range(0, len(safe_chars), 50)
    )
    texts = ["".join(f"a{c}'s {c}1 {c}{c}." for c in batch) for batch in batches]
    assert (
        vocabulary.is_plain_byte_bpe
        and not Vocabulary.load(TOKENIZER_FILES[2]).is_plain_byte_bpe
    )
    assert vocabulary.open()(texts) == list(
        map(library_encoder(TOKENIZER_FILES[1]), texts)
    )
