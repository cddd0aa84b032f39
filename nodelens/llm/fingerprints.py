"""64-bit SimHash fingerprints of documents, and the search for near ones, in built-in functions only.

A fingerprint depends on its text alone, so those of different corpora and runs can be compared.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from nodelens.llm.block_tables import BITS, BUCKET_KEY, BlockTables
from nodelens.llm.tiles import assign_tiles
from nodelens.operators.keyed import skew_join
from nodelens.storage import stored

RADIUS = 3
MAX_TERM_WEIGHT = 24
BLOCK_ROWS = 128
# About as many comparisons in an array function take as long as shuffling one table entry.
ENTRY_COST = 50

_HALF_BITS = BITS // 2


def fingerprint_texts(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id and ``fingerprint`` (a long) of every document; rows equal in id and text give one.

    The terms of a text are its lower-cased words, each together with the next. Every occurrence of a
    term votes for the bits set in its hash and against the others, and a bit is set if its votes are
    positive. A vote weighs the term's length in bytes, up to ``MAX_TERM_WEIGHT``: long terms are the rare
    ones. Null, empty and blank texts have the fingerprint 0. A null id is an id like any other, and
    other columns are ignored; no rows give no rows. Votes are added up in the task that reads the text,
    which may have up to a gigabyte.
    """
    text = coalesce(text_column, lit(""))
    documents = docs.select(
        col(id_column).alias("id"),
        xxhash64(text).alias("text_hash"),
        array_remove(split(lower(text), r"\s+"), "").alias("word"),
    )
    documents = documents.withColumn("next_word", F.slice("word", 2, size("word")))
    length = coalesce(octet_length("word"), lit(0)) + coalesce(
        octet_length("next_word"), lit(0)
    )
    terms = documents.select(
        "id", "text_hash", inline_outer(arrays_zip("word", "next_word"))
    ).withColumns(
        {
            "term_hash": xxhash64("word", "next_word"),
            "weight": least(length, lit(MAX_TERM_WEIGHT)).cast("long"),
        }
    )
    tallies = terms.groupBy("id", "text_hash").agg(
        F.sum("weight").alias("total"),
        *(
            F.sum(_packed_bit_weight(bit)).alias(f"support_{bit}")
            for bit in range(_HALF_BITS)
        ),
    )
    bits = (
        shiftleft((_signed_bit_weight(bit) > 0).cast("long"), bit)
        for bit in range(BITS)
    )
    return tallies.select(
        col("id").alias(id_column),
        reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"),
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about a half for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_fingerprints(
    classes: DataFrame, radius: int = RADIUS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For rows with distinct values of ``fingerprint``, all others within ``radius`` bits, as ``neighbours``.

    The neighbours are whole rows, in arrays of bounded length. A fingerprint may so have several rows, which
    together name each neighbour once, or none if it is null or has no neighbour. ``classes`` is read thrice.
    """
    tables = BlockTables.for_size(radius, classes.count(), ENTRY_COST)
    nested = classes.filter(col("fingerprint").isNotNull()).select(
        "fingerprint", struct("*").alias("row")
    )
    tiled = assign_tiles(
        tables.entries(nested, "fingerprint"), BUCKET_KEY, "fingerprint", block_rows
    )
    tiles = (
        tiled.repartition(*BUCKET_KEY, "tile")
        .groupBy(*BUCKET_KEY, "tile")
        .agg(collect_list(struct("fingerprint", "side", "row")).alias("members"))
        .filter(size("members") > 1)
    )

    def with_neighbours(member: Column) -> Column:
        def is_reported_here(other: Column) -> Column:
            return (
                bit_count(member.fingerprint.bitwiseXOR(other.fingerprint)).between(
                    1, radius
                )
                & (member.side + other.side == 0)
                & (
                    tables.first_shared_table(member.fingerprint, other.fingerprint)
                    == col("table_no")
                )
            )

        neighbours = F.filter("members", is_reported_here)["row"]
        return struct(
            member.fingerprint.alias("fingerprint"), neighbours.alias("neighbours")
        )

    return tiles.select(inline(transform("members", with_neighbours))).filter(
        size("neighbours") > 0
    )


def with_neighbour_counts(fingerprinted: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add or replace ``n_near``: how many other rows have a ``fingerprint`` within ``radius`` bits, or an equal one.

    A null fingerprint has none. Equal fingerprints are counted before the search. The input is read twice.
    """
    classes = stored(
        fingerprinted.groupBy("fingerprint").agg(count("*").alias("copies")),
        "fingerprint-classes",
    )
    near_copies = aggregate(
        "neighbours.copies", lit(0).cast("long"), lambda total, copies: total + copies
    )
    counts = (
        classes.select("fingerprint", (col("copies") - 1).alias("n_near"))
        .union(
            find_near_fingerprints(classes, radius).select("fingerprint", near_copies)
        )
        .filter(col("n_near") > 0)
        .groupBy("fingerprint")
        .agg(F.sum("n_near").alias("n_near"))
    )
    counted = skew_join(fingerprinted.drop("n_near"), counts, "fingerprint", "left")
    return counted.withColumn("n_near", coalesce("n_near", lit(0)))


def _packed_bit_weight(bit: int) -> Column:
    """A term's weight where its hash has a bit set. Two bits share one sum, in its lower and upper half."""
    return shiftrightunsigned("term_hash", bit).bitwiseAND(1 << _HALF_BITS | 1) * col(
        "weight"
    )


def _signed_bit_weight(bit: int) -> Column:
    """The weight of the terms that are for a bit, less that of the others."""
    support = shiftrightunsigned(
        f"support_{bit % _HALF_BITS}", bit // _HALF_BITS * _HALF_BITS
    ).bitwiseAND(2**_HALF_BITS - 1)
    return support - (col("total") - support)
