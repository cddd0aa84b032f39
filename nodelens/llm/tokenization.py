"""Tokenization with per-word caching, so the token ids of a repeated word are computed once.

A text is split into *pre-tokens* before each space that follows a visible character. No token in a
supported vocabulary crosses such a split point, so concatenating the token ids of the pre-tokens gives
the same result as encoding the whole text with the tokenizer's library.
"""

import os
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from nodelens.llm.byte_ranks import is_plain_byte_bpe, build_tiktoken_encoder

CACHE_ENTRIES = 600_000
MAX_CACHED_BYTES = 64
ID_BYTES = 4
TEXTS_PER_CALL = 512

# Non-ASCII whitespace, plus SentencePiece's space marker.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(codepoint).encode()[-2:], "big") for codepoint in _UNICODE_SPACES
]
_CROSSES_SPLIT_POINT = re.compile("[^\\s▁][ ▁]")
# Placeholder for the text before a pre-token, since tokenizers treat the start of a text differently.
_DUMMY_PREFIX = "a"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, sent to executors so they do not need a local copy."""

    content: bytes = field(repr=False)
    is_sentencepiece: bool = False
    is_plain_byte_bpe: bool = False

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a sentencepiece ``.model`` or tokenizers ``.json`` file, from TOKENIZER_DIR by default."""
        content = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        if name.endswith(".model"):
            processor = sentencepiece.SentencePieceProcessor(model_proto=content)
            vocabulary = cls(content, is_sentencepiece=True)
            tokens = processor.id_to_piece(list(range(len(processor))))
        else:
            tokenizer = tokenizers.Tokenizer.from_buffer(content)
            vocabulary = cls(content, is_plain_byte_bpe=is_plain_byte_bpe(tokenizer))
            tokens = [
                tokenizer.decode([token_id])
                for token_id in range(tokenizer.get_vocab_size())
            ]
            tokens += [
                token.content + " " * token.rstrip
                for token in tokenizer.get_added_tokens_decoder().values()
            ]
        if any(map(_CROSSES_SPLIT_POINT.search, tokens)):
            raise ValueError(f"{name} has tokens that span several words.")
        return vocabulary

    @cached_property
    def encoder(self) -> "CachingEncoder":
        """The caching encoder. If the vocabulary is broadcast, a worker reuses it until it runs an unrelated task."""
        return CachingEncoder(self)

    def open(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a function that encodes a batch of texts without special tokens, truncation or padding."""
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.is_plain_byte_bpe:
            return build_tiktoken_encoder(tokenizer)
        return lambda texts: [
            result.ids
            for result in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class CachingEncoder:
    """Encodes pre-tokens as 32-bit token ids packed into ``bytes``, caching the results for short pre-tokens.

    A full cache evicts its newest half: frequent pre-tokens are seen early, so newer entries are mostly rare.
    """

    def __init__(self, vocabulary: Vocabulary, cache_entries: int = CACHE_ENTRIES):
        self._encode = vocabulary.open()
        self._lead_in = "" if vocabulary.is_plain_byte_bpe else _DUMMY_PREFIX
        self._cache_entries = cache_entries
        self._cache: dict[bytes, bytes] = {}

    def opening_ids(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of pre-tokens at the start of a text."""
        return self._ids(pre_tokens, "")

    def inner_ids(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of pre-tokens that follow another pre-token."""
        cache = self._cache
        if len(cache) >= self._cache_entries:
            for _ in range(len(cache) - self._cache_entries // 2):
                cache.popitem()
        encoded = list(map(cache.get, pre_tokens))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        misses = [pre_tokens[index] for index in miss_indices]
        for index, token, ids in zip(
            miss_indices, misses, self._ids(misses, self._lead_in)
        ):
            encoded[index] = ids
            if len(token) <= MAX_CACHED_BYTES:
                cache[token] = ids
        return encoded

    def _ids(self, pre_tokens: Sequence[bytes], prefix: str) -> list[bytes]:
        num_prefix_tokens = len(self._encode([prefix])[0])
        texts = [prefix + token.decode("utf-8", "replace") for token in pre_tokens]
        batches = (
            self._encode(texts[start : start + TEXTS_PER_CALL])
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        return [
            array("I", ids[num_prefix_tokens:]).tobytes()
            for batch in batches
            for ids in batch
        ]


@dataclass(frozen=True)
class PreTokens:
    """The pre-tokens of a batch of texts, stored as indices into the concatenation of ``inner`` and ``opening``.

    ``opening`` holds each text's first pre-token (empty for an empty text), and ``inner`` holds the remaining
    pre-tokens, deduplicated. The indices for text ``i`` are ``positions[starts[i]:starts[i + 1]]``.
    """

    inner: pa.Array
    opening: pa.Array
    positions: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PreTokens":
        """Split non-null UTF-8 texts into pre-tokens without copying the texts."""
        data, offsets = flatten_binary_array(texts)
        split_points = _find_split_points(data, offsets)
        insert_at = np.searchsorted(split_points, offsets)
        starts = insert_at + np.arange(len(offsets))
        pre_tokens = build_binary_array(
            data, np.insert(split_points, insert_at, offsets)
        )
        is_inner = np.ones(len(pre_tokens), bool)
        is_inner[starts[:-1]] = False
        encoded = pre_tokens.filter(is_inner).dictionary_encode()
        positions = np.insert(
            encoded.indices.to_numpy(),
            insert_at[:-1],
            len(encoded.dictionary) + np.arange(len(texts)),
        )
        return cls(encoded.dictionary, pre_tokens.take(starts[:-1]), positions, starts)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous data buffer and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the spaces guaranteed to follow a visible character in the same text. Missing one is harmless."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    is_split[offsets] = False
    splits = np.flatnonzero(is_split)
    return splits[
        ~np.isin(
            data[splits - 2].astype(np.int32) << 8 | data[splits - 1],
            _UNICODE_SPACE_SUFFIXES,
            kind="table",
        )
    ]
