"""A faster encoder for plain byte-level BPE vocabularies.

On single words, tiktoken is five times as fast as tokenizers. It merges the adjacent pair that forms
the lowest token id, whereas tokenizers follows a merge list. Their output matches if ids increase
along that list and every token encodes to itself, which ``is_plain_byte_bpe`` verifies.
"""

import json
import re
from collections.abc import Callable
from itertools import pairwise

import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's split regex, and the bytes it maps to the code point of the same value.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul: their categories are stable across Unicode versions.
SAFE_CHARACTERS = "\x00-ԯ‐-⁞　-ヿ一-龥가-힣"


def is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check whether the encoder from ``build_tiktoken_encoder`` produces the same token ids as the tokenizer."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
    ):
        return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    return (
        _bytes_by_character().keys() <= model["vocab"].keys()
        and all(
            prev_id < next_id
            for prev_id, next_id in pairwise(map(model["vocab"].get, merged_tokens))
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def build_tiktoken_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], list[list[int]]]:
    """Build a tiktoken encoder that falls back to the tokenizer for texts with added tokens or unsafe characters."""
    model = json.loads(tokenizer.to_str())["model"]
    char_to_byte = _bytes_by_character()
    tokens = (*char_to_byte, *map("".join, model["merges"]))
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token] for token in tokens
    }
    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    added_token_patterns = (
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    needs_fallback = re.compile(
        "|".join([f"[^{SAFE_CHARACTERS}]", *added_token_patterns])
    ).search
    return lambda texts: [
        (
            tokenizer.encode(text, add_special_tokens=False).ids
            if needs_fallback(text)
            else encode(text)
        )
        for text in texts
    ]


def _bytes_by_character() -> dict[str, int]:
    remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
    return {chr(byte): byte for byte in VISIBLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
