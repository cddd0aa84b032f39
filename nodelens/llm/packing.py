"""Pack tokenized documents into training sequences with little padding.

A document longer than one sequence is split into full-length chunks and a remainder. Chunks are then
packed with the minimum bin slack heuristic, planned on the global length histogram. They are split further
only when no combination fills the sequences, for example when most are just over half a sequence long.

    chunks = tokenize_and_chunk(docs, vocabulary, end_id)
    sequences = assemble_sequences(pack_chunks(chunks), pad_id)

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from nodelens.llm.min_slack import SplitPlan, plan_splits, plan_bin_patterns
from nodelens.llm.tokenization import (
    ID_BYTES,
    CachingEncoder,
    PreTokens,
    Vocabulary,
    build_binary_array,
    flatten_binary_array,
)
from nodelens.llm.workers import Batches, map_batches, slice_by_bytes, encode_utf8
from nodelens.session import get_target_parallelism
from nodelens.storage import stored

WINDOW = 2048
MAX_WASTE = 0.01
GROUPS_PER_TASK = 16

_SLOT_COLUMNS = ("length", "first_rank", "end_rank", "sequence", "count", "offset")


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = WINDOW,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of up to ``window`` tokens, without a shuffle.

    Each chunk has the document id, ``start`` (its token offset), ``length``, ``doc_tokens`` and ``ids``.
    Null or empty text yields only ``end_id``. Every row is a separate document, even if its id is
    duplicated or null. Other columns are ignored. Empty input yields empty output.
    """
    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batches(batches: Batches) -> Batches:
        encoder = broadcast_vocab.value.encoder
        return (
            _chunk_batch(batch[row_slice], encoder, end_id, window)
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        )

    schema = (
        f"id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    )
    return map_batches(texts, chunk_batches, schema).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame,
    window: int = WINDOW,
    max_waste: float = MAX_WASTE,
    *,
    carried: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign the output of ``tokenize_and_chunk`` to sequences, splitting chunks that pack poorly.

    Behaves like ``assign_chunks_to_sequences`` unless whole chunks would exceed the lower bound on the sequence
    count by more than the fraction ``max_waste``; ``chunks`` is then recomputed and split. ``carried`` maps the
    final chunks to the rows to store and shuffle, for example replacing their token ids with a checksum.
    """
    numbered_chunks, histogram = _number_chunks(carried(chunks), window)
    split_plan = plan_splits(histogram, window, max_waste)
    if split_plan.lengths:
        numbered_chunks, histogram = _number_chunks(
            carried(_split_chunks(chunks, split_plan)), window
        )
    return _assign_slots(numbered_chunks, histogram, window)


def assign_chunks_to_sequences(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add or replace contiguous, zero-based ``sequence_id`` and ``offset`` by packing whole rows on ``length``.

    All other columns pass through, so drop the token ids first if only the layout is needed. Duplicate rows
    get separate slots, and ties between chunks of equal length are broken arbitrarily. Raises
    ``ValueError`` if a length is null, below 1 or above ``window``.

    The n-th chunk of a given length takes the n-th planned slot for that length. Only the plan and
    aggregate counts are collected or broadcast; ``window`` and the number of tasks bound their size.
    """
    return _assign_slots(*_number_chunks(chunks, window), window)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and the chunk ``lengths`` in order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _chunk_batch(
    docs: pa.RecordBatch, encoder: CachingEncoder, end_id: int, window: int
) -> pa.RecordBatch:
    pre_tokens = PreTokens.of(docs["text"])
    encoded = encoder.inner_ids(pre_tokens.inner.to_pylist()) + encoder.opening_ids(
        pre_tokens.opening.to_pylist()
    )
    data, byte_offsets = flatten_binary_array(
        pa.array(encoded, pa.large_binary()).take(pre_tokens.positions)
    )
    doc_offsets = byte_offsets[pre_tokens.starts] // ID_BYTES
    ids = np.insert(data.view(np.uint32), doc_offsets[1:], end_id).astype(
        "<u4", copy=False
    )

    doc_tokens = np.diff(doc_offsets) + 1
    doc_indices = np.repeat(np.arange(len(docs)), -(-doc_tokens // window))
    starts = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    ) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": build_binary_array(
                ids, np.append(0, np.cumsum(lengths)) * ID_BYTES
            ).cast(pa.binary()),
        }
    )


def _split_chunks(chunks: DataFrame, split_plan: SplitPlan) -> DataFrame:
    chunk, offset = col("piece"), col("skipped")
    step = when(chunk["length"].isin(*split_plan.lengths), split_plan.part).otherwise(
        chunk["length"]
    )
    length = least(step, chunk["length"] - offset)
    subchunk = (
        chunk.withField("start", chunk["start"] + offset)
        .withField("length", length)
        .withField(
            "ids", substring(chunk["ids"], offset * ID_BYTES + 1, length * ID_BYTES)
        )
    )
    rows = chunks.select(struct("*").alias("piece"))
    rows = rows.withColumn(
        "skipped", explode(sequence(lit(0), chunk["length"] - 1, step))
    )
    return rows.select(subchunk.alias("part")).select("part.*")


def _number_chunks(chunks: DataFrame, window: int) -> tuple[DataFrame, dict[int, int]]:
    """Return the chunks as ``piece`` structs with ``length`` and a unique ``serial``, plus the length histogram."""
    # Materialize the serial numbers with the chunks so they stay stable if a downstream task is retried.
    serial = monotonically_increasing_id().alias("serial")
    numbered_chunks = stored(
        chunks.select(struct("*").alias("piece"), "length", serial), "pieces"
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(numbered_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}."
        )
    return numbered_chunks, histogram


def _assign_slots(
    numbered_chunks: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    ranked = _rank_within_length(numbered_chunks, histogram)
    slots = _build_lookup_table(
        numbered_chunks.sparkSession, _plan_slots(histogram, window), _SLOT_COLUMNS
    )
    join_condition = (ranked["length"] == slots["length"]) & col("rank").between(
        col("first_rank"), col("end_rank") - 1
    )
    assigned_chunk = (
        col("piece")
        .withField("sequence_id", expr("sequence + (rank - first_rank) div count"))
        .withField(
            "offset", expr("offset + (rank - first_rank) % count * piece.length")
        )
    )
    return (
        ranked.join(slots, join_condition)
        .select(assigned_chunk.alias("placed"))
        .select("placed.*")
    )


def _rank_within_length(
    numbered_chunks: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Assign each chunk a zero-based rank within its length, using salted window partitions.

    Each length gets salts in proportion to its chunk count to avoid skew. Regardless of input size,
    this creates at most one group per length plus ``GROUPS_PER_TASK`` per task.
    """
    spark = numbered_chunks.sparkSession
    group_size = (
        sum(histogram.values()) // (GROUPS_PER_TASK * get_target_parallelism(spark)) + 1
    )
    salt_counts = [
        (length, count // group_size + 1) for length, count in histogram.items()
    ]
    salted = numbered_chunks.join(
        _build_lookup_table(spark, salt_counts, ("length", "salts")), "length"
    )
    salted = salted.withColumn("salt", pmod(xxhash64("serial"), col("salts")))

    group_offsets, next_rank = [], Counter()
    for length, salt, count in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        group_offsets.append((length, salt, next_rank[length]))
        next_rank[length] += count
    with_offsets = salted.join(
        _build_lookup_table(spark, group_offsets, ("length", "salt", "before")),
        ["length", "salt"],
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("serial")) - 1
    )
    return with_offsets.select(
        "piece", "length", (col("before") + local_rank).alias("rank")
    )


def _build_lookup_table(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    """Build a broadcast lookup table from a bounded list of integer rows."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))


def _plan_slots(histogram: Mapping[int, int], window: int) -> list[tuple[int, ...]]:
    """Map rank ranges of each length to ``count`` slots per sequence, starting at ``sequence`` and ``offset``."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan_bin_patterns(histogram, window):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    return slots
