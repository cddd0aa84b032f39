"""Check that bucketed operators match a sequential pass over each sorted series, regardless of bucket size."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, floor, timestamp_seconds

from nodelens.operators import ordered
from nodelens.operators.keyed import first_per_key
from nodelens.operators.percentiles import percentile, with_cumulative_frequency
from tests.compare import assert_same_rows, collect_rows

SERIES = {
    "hot": sorted(random.Random(0).sample(range(-300, 300), 200)),
    "sparse": [-900, 5, 6, 900],
    "lone": [0],
}

parametrize_bucket_sizes = pytest.mark.parametrize("size", [1, 7, 10_000])


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(
        [(key, x) for key, xs in SERIES.items() for x in xs], "key string, x bigint"
    )


@parametrize_bucket_sizes
def test_with_previous_adds_previous_row_and_position(series, size):
    result_df = ordered.with_previous(series, ["key"], ["x"], floor(col("x") / size))
    expected = [
        (key, x, xs[i - 1] if i else None, i + 1)
        for key, xs in SERIES.items()
        for i, x in enumerate(xs)
    ]
    assert_same_rows(
        collect_rows(
            result_df, "key", "x", col("previous.x").alias("before"), "position"
        ),
        expected,
    )


@parametrize_bucket_sizes
def test_running_totals_with_ties(series, size):
    result_df = ordered.with_running_total(
        series.union(series), ["key"], ["x"], floor(col("x") / size), "x"
    )
    expected = [
        (key, x, 2 * (total - x), 2 * total, 2 * sum(xs))
        for key, xs in SERIES.items()
        for x, total in zip(xs, accumulate(xs))
    ]
    assert_same_rows(
        collect_rows(
            result_df, "key", "x", "preceding_total", "running_total", "total"
        ),
        2 * expected,
    )


@parametrize_bucket_sizes
def test_run_number_increments_after_each_gap(series, size):
    result_df = ordered.with_run_number(
        series,
        ["key"],
        ["x"],
        floor(col("x") / size),
        lambda previous, row: row["x"] - previous["x"] > 4,
    )
    expected = [
        (key, x, run_no)
        for key, xs in SERIES.items()
        for x, run_no in zip(
            xs, accumulate((b - a > 4 for a, b in zip(xs, xs[1:])), initial=1)
        )
    ]
    assert_same_rows(collect_rows(result_df, "key", "x", "run_no"), expected)


@pytest.mark.parametrize("seconds", [300, 9000])
def test_lookback_covers_full_window_for_each_row(series, seconds):
    timestamped_df = series.withColumn("second", col("x") * 100).withColumn(
        "at", timestamp_seconds("second")
    )
    window = (
        Window.partitionBy("key", "hour").orderBy("second").rangeBetween(-seconds, 0)
    )
    result_df = ordered.with_lookback(timestamped_df, "at", seconds).withColumn(
        "recent", count("*").over(window)
    )
    expected = [
        (key, x, sum(0 <= (x - y) * 100 <= seconds for y in xs))
        for key, xs in SERIES.items()
        for x in xs
    ]
    assert_same_rows(
        collect_rows(result_df.filter("NOT is_copy"), "key", "x", "recent"), expected
    )


def test_percentiles_are_exact_over_full_bigint_range(spark):
    rng = random.Random(1)
    values = [
        rng.choice((-1, 1)) * rng.getrandbits(rng.randrange(1, 64)) for _ in range(496)
    ]
    values = sorted([*values, -(2**63), 2**63 - 2, 2**63 - 1, 2**63 - 1])
    df = spark.createDataFrame(
        [(1, value) for value in values], "key int, value bigint"
    )
    frequencies_df = df.groupBy("key", "value").agg(count("*").alias("frequency"))
    percents = range(1, 101, 3)
    cumulative_df = with_cumulative_frequency(frequencies_df, ["key"], "value")
    actual = cumulative_df.agg(
        *(percentile(col("value"), percent) for percent in percents)
    ).first()
    assert list(actual) == [
        values[math.ceil(len(values) * percent / 100) - 1] for percent in percents
    ]


def test_first_per_key_keeps_the_whole_first_row(spark):
    df = spark.createDataFrame(
        [(9, "a", 1), (1, "a", 2), (None, "b", 1), (5, "b", 2)], ["value", "key", "at"]
    )
    assert_same_rows(
        collect_rows(first_per_key(df, ["key"], ["at"])), [(9, "a", 1), (None, "b", 1)]
    )
