"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nodelens.storage import stored

# One task makes at most so many copies of a document.
COPIES_PER_RUN = 256

_DRAW_BITS = 52


@dataclass(frozen=True)
class Mixture:
    """What share of the output each source should have, and how large the output should be.

    A source's share is in proportion to its entry in ``weights``, or else ``other_weight``, times its size
    to the power ``size_exponent``. With the exponent 0 the weights alone decide; 1 keeps the natural
    shares, and values between flatten them. The output is ``epochs`` times as large as the input.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 0.0
    size_exponent: float = 0.0
    epochs: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.other_weight, self.epochs)
        ):
            raise ValueError("Weights and epochs must be finite and not negative.")

    def weight(self, source: Column, size: Column) -> Column:
        """A source's share, before all are scaled to add up to 1."""
        named = (
            when(source == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*named, lit(float(self.other_weight))) * F.pow(
            size, self.size_exponent
        )


def compute_repetition_rates(
    docs: DataFrame,
    mixture: Mixture,
    *,
    source_column: str = "source",
    size_column: str | None = "n_chars",
) -> DataFrame:
    """Per ``source``: its ``size``, its ``target_share``, and the ``rate`` at which its documents must repeat.

    Sizes add up ``size_column``, in which null and values below 1 count as 1; without it, they count
    documents. The null source is one source that ``weights`` does not name. If no source has any weight,
    all rates are 0.
    """
    size = greatest(col(size_column), lit(1)) if size_column else lit(1)
    sizes = docs.groupBy(col(source_column).alias("source")).agg(
        F.sum(size).alias("size")
    )
    weighted = stored(sizes, "source-sizes").withColumn(
        "weight", mixture.weight(col("source"), col("size"))
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / total_weight if total_weight else lit(0.0)
    rate = share * (mixture.epochs * (total_size or 0)) / col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str | None = "n_chars",
) -> DataFrame:
    """Repeat each row a Poisson number of times, with its source's rate as the mean, in random order.

    ``copy_no`` (from 0), ``repetition_rate`` and ``shuffle_key`` are added or replaced. The draw is a hash of
    seed, source, id and size, so the rows do not depend on partitioning or retries; rows equal in all of
    these, nulls included, draw alike. Each partition is a random part of the whole, sorted by
    ``shuffle_key``. The documents are shuffled once, unless there are too many sources to broadcast.
    Texts, whether null, empty or long, and all other columns are copied unread. No rows give no rows.
    """
    rates = compute_repetition_rates(
        docs, mixture, source_column=source_column, size_column=size_column
    )
    draw = xxhash64(
        lit(seed), source_column, id_column, *([size_column] if size_column else [])
    )
    rows = docs.select(
        struct("*").alias("row"),
        col(source_column).alias("own_source"),
        draw.alias("draw"),
    )
    uniform = (shiftrightunsigned("draw", 64 - _DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    counted = rows.join(rates, col("own_source").eqNullSafe(col("source"))).select(
        "row", "draw", "rate", poisson_quantile(uniform, col("rate")).alias("copies")
    )

    runs = counted.withColumn(
        "first_copy", explode(sequence(lit(0), "copies", lit(COPIES_PER_RUN)))
    )
    runs = runs.filter(col("first_copy") < col("copies"))
    is_heavy = col("rate") > COPIES_PER_RUN
    if not rates.filter(is_heavy).isEmpty():
        # A tiny source with a large share lies in few tasks, which must not make all its copies.
        runs = runs.filter(~is_heavy).union(
            runs.filter(is_heavy).repartition("draw", "first_copy")
        )

    last_copy = least(col("first_copy") + COPIES_PER_RUN, col("copies")) - 1
    copy = (
        col("row")
        .withField("copy_no", col("copy_no"))
        .withField("repetition_rate", col("rate"))
        .withField("shuffle_key", xxhash64("draw", "copy_no"))
    )
    copies = runs.withColumn(
        "copy_no", explode(sequence("first_copy", last_copy))
    ).select(copy.alias("copy"))
    return (
        copies.select("copy.*")
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The least count whose cumulative Poisson probability reaches ``probability``.

    It adds up the distribution to ten standard deviations past the mean. Each term follows from the one
    before as a logarithm, since the first ones underflow for a large mean.
    """

    def step(state: Column, count: Column) -> Column:
        log_mass = state.log_mass + log(mean / count)
        falls_short = (state.total < probability).cast("long")
        return _build_accumulator(
            log_mass, state.total + exp(log_mass), state.quantile + falls_short
        )

    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 5))
    quantile = aggregate(
        counts,
        _build_accumulator(-mean, exp(-mean), lit(0).cast("long")),
        step,
        lambda last: last.quantile,
    )
    return when(mean > 0, quantile).otherwise(0)


def _build_accumulator(log_mass: Column, total: Column, quantile: Column) -> Column:
    return struct(
        log_mass.alias("log_mass"), total.alias("total"), quantile.alias("quantile")
    )
