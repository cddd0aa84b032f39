"""Exact token counts using a map-side, two-tier lookup.

The first tier is a broadcast table of token counts for the corpus's frequent pre-tokens. Lookup misses
fall back to the worker's caching encoder. Neither texts nor their pre-tokens are shuffled.
"""

import math
import pickle
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from nodelens.llm.length_table import ABSENT, MAX_KEY_BYTES, LengthTable
from nodelens.llm.tokenization import ID_BYTES, CachingEncoder, PreTokens, Vocabulary
from nodelens.llm.workers import (
    Batches,
    make_arrow_udf,
    map_batches,
    slice_by_bytes,
    encode_utf8,
)

MAX_TABLE_ENTRIES = 2**16
# Maximum number of summaries merged in one task.
FAN_IN = 16

_EMPTY_SUMMARY = pa.schema(
    {"pre_token": pa.large_binary(), "count": pa.int64()}
).empty_table()


def with_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    table: LengthTable | None = None,
    *,
    text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_bytes`` and ``n_tokens``: the full length of each text in UTF-8 bytes and in tokens.

    BOS and EOS tokens are not counted. Both counts are 0 for null and empty texts, and invalid bytes are
    encoded as U+FFFD. Each row is counted independently, including duplicates. Other columns are preserved,
    and empty input produces empty output.

    ``table`` only affects performance. By default it is built from ``docs``, which requires an extra scan. To
    avoid that, pass a table that ``build_length_table`` built for the same vocabulary.
    """
    table = table or build_length_table(docs, vocabulary, text_column=text_column)
    broadcast = docs.sparkSession.sparkContext.broadcast((table, vocabulary))

    def count_tokens(texts: pa.Array) -> pa.Array:
        length_table = broadcast.value[0]
        encoder = broadcast.value[1].encoder
        return pa.array(
            np.concatenate(
                [
                    _count(texts[chunk], length_table, encoder)
                    for chunk in slice_by_bytes(texts)
                ]
            )
        )

    text = encode_utf8(text_column)
    n_tokens = make_arrow_udf(count_tokens, "long")(text)
    return docs.withColumns(
        {"n_bytes": length(text).cast("long"), "n_tokens": n_tokens}
    )


def build_length_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    entries: int = MAX_TABLE_ENTRIES,
    *,
    text_column: str = "text"
) -> LengthTable:
    """Build a token count lookup table for up to ``entries`` frequent pre-tokens (2.2 MB by default).

    Each task reduces its texts to one frequency summary of that size, and these are merged by tree aggregation.
    """
    merge = partial(_merge_summaries, entries=entries)

    def summarize(batches: Batches) -> Batches:
        counts = (
            _count_pre_tokens(batch["text"][chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        )
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(merge, counts, _EMPTY_SUMMARY))]}
        )

    summaries = map_batches(
        docs.select(encode_utf8(text_column).alias("text")), summarize, "summary binary"
    ).rdd
    depth = math.ceil(math.log(summaries.getNumPartitions() + 2, FAN_IN))
    merged = summaries.map(lambda row: pickle.loads(row.summary)).treeAggregate(
        _EMPTY_SUMMARY, merge, merge, depth
    )
    top_pre_tokens = merged["pre_token"].to_pylist()
    return LengthTable(
        pa.array(top_pre_tokens, pa.binary()),
        _lengths(CachingEncoder(vocabulary).inner_ids(top_pre_tokens)),
    )


def _count(texts: pa.Array, table: LengthTable, encoder: CachingEncoder) -> np.ndarray:
    pre_tokens = PreTokens.of(texts)
    inner_lengths = table.look_up(pre_tokens.inner)
    miss_indices = np.flatnonzero(inner_lengths == ABSENT)
    inner_lengths[miss_indices] = _lengths(
        encoder.inner_ids(pre_tokens.inner.take(miss_indices).to_pylist())
    )
    lengths = np.append(
        inner_lengths, _lengths(encoder.opening_ids(pre_tokens.opening.to_pylist()))
    )
    return np.add.reduceat(lengths[pre_tokens.positions], pre_tokens.starts[:-1])


def _lengths(encoded: list[bytes]) -> list[int]:
    return [len(ids) // ID_BYTES for ids in encoded]


def _count_pre_tokens(texts: pa.Array) -> pa.Table:
    pre_tokens = PreTokens.of(texts)
    counts = np.bincount(pre_tokens.positions)[: len(pre_tokens.inner)]
    within_key_limit = pc.less_equal(pc.binary_length(pre_tokens.inner), MAX_KEY_BYTES)
    return pa.table([pre_tokens.inner, counts], schema=_EMPTY_SUMMARY.schema).filter(
        within_key_limit
    )


def _merge_summaries(one: pa.Table, other: pa.Table, entries: int) -> pa.Table:
    combined = pa.concat_tables([one, other])
    encoded = combined["pre_token"].combine_chunks().dictionary_encode()
    totals = np.bincount(
        encoded.indices.to_numpy(), combined["count"].to_numpy()
    ).astype(np.int64)
    return pa.table([encoded.dictionary, totals], schema=combined.schema).take(
        np.argsort(-totals)[:entries]
    )
