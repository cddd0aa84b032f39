"""Compare sketch estimates with exact results, on the feed tables and on data that exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, timestamp_seconds, when

from nodelens.analytics import estimates, queries
from tests.compare import collect_rows, run_dependent_sql


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_distinct_counts(spark, feed_dir):
    exact_rows = run_dependent_sql(
        "typed_transactions",
        """SELECT snapshot_date, count(*), count(DISTINCT tx_hash), count(DISTINCT tx_hash) FILTER (is_eip7702),
                  count(DISTINCT lower(from_address)),
                  (SELECT count(DISTINCT lower(w.from_address)) FROM typed_transactions w
                   WHERE w.snapshot_date BETWEEN t.snapshot_date - 6 AND t.snapshot_date)
           FROM typed_transactions t WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date""",
        feed_dir,
    )
    for actual, expected in zip(
        collect_rows(queries.approx_distinct_daily(spark, feed_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        for estimate, count in zip(actual[2:], expected[2:], strict=True):
            assert_close_count(estimate, count)


def test_fee_quantiles(spark, feed_dir):
    fees_by_group = defaultdict(list)
    statement = """SELECT date_trunc('hour', snapshot_timestamp), coalesce(is_eip7702, false),
                          coalesce(max_fee_per_gas, gas_price) AS fee
                   FROM typed_transactions
                   WHERE pool_status = 'pending' AND snapshot_timestamp IS NOT NULL AND fee IS NOT NULL"""
    for hour, is_eip7702, fee in run_dependent_sql(
        "typed_transactions", statement, feed_dir
    ):
        fees_by_group[hour, is_eip7702].append(fee)
    actual = collect_rows(queries.approx_fee_quantiles(spark, feed_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(fees)) for key, fees in fees_by_group.items()
    ]
    for hour, is_eip7702, count, *quantiles in actual:
        fees = fees_by_group[hour, is_eip7702]
        for percentile, fee in zip((10, 50, 90, 99), quantiles, strict=True):
            assert fee in fees
            assert bisect_right(fees, fee) * 100 >= (percentile - 1) * count
            assert bisect_left(fees, fee) * 100 <= (percentile + 1) * count


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {address for address, _, _ in actual} >= {
        address for address, n in exact_counts.items() if n >= 0.005 * total
    }
    for address, estimate, role_row_count in actual:
        assert role_row_count == total and exact_counts[address] >= 0.004 * total
        assert abs(estimate - exact_counts[address]) <= 0.001 * total


@pytest.mark.parametrize(
    "role, column", [("sender", "from_address"), ("recipient", "to_address")]
)
def test_heavy_hitter_addresses(spark, feed_dir, role, column):
    statement = (
        f"SELECT lower({column}) FROM typed_transactions WHERE {column} IS NOT NULL"
    )
    exact_counts = Counter(
        address
        for (address,) in run_dependent_sql("typed_transactions", statement, feed_dir)
    )
    actual = [
        row[1:]
        for row in collect_rows(queries.approx_heavy_addresses(spark, feed_dir))
        if row[0] == role
    ]
    assert_heavy_hitters(actual, exact_counts)


@pytest.fixture(scope="module")
def crowd(spark):
    """Create 300,000 skewed rows in one hour: one sender has a third, another exactly 0.5%, and most a single row."""
    row_id = col("id")
    sender = (
        when(row_id % 200 == 1, "edge")
        .when(row_id % 3 == 0, "hot")
        .when(row_id % 190 == 2, "light")
    )
    return spark.range(300_000, numPartitions=12).select(
        sender.otherwise(F.hex(row_id)).alias("from_address"),
        lit(None).cast("string").alias("to_address"),
        F.hex(row_id).alias("tx_hash"),
        timestamp_seconds(lit(0)).alias("snapshot_timestamp"),
        date_from_unix_date(lit(0)).alias("snapshot_date"),
        lit("pending").alias("pool_status"),
        lit(False).alias("is_eip7702"),
        (row_id + 2**60).alias("max_fee_per_gas"),
        lit(0).alias("gas_price"),
    )


def test_heavy_hitter_addresses_at_high_cardinality(crowd):
    exact_counts = Counter(
        address.lower() for (address,) in collect_rows(crowd, "from_address")
    )
    assert_heavy_hitters(
        [row[1:] for row in collect_rows(estimates.find_heavy_hitter_addresses(crowd))],
        exact_counts,
    )


def test_large_fee_quantiles_at_high_cardinality(crowd):
    ((_, _, count, *quantiles),) = collect_rows(
        estimates.estimate_hourly_fee_quantiles(crowd)
    )
    assert [(fee - 2**60) / count for fee in quantiles] == pytest.approx(
        [0.1, 0.5, 0.9, 0.99], abs=0.005
    )


def test_distinct_hash_count_at_high_cardinality(crowd):
    assert_close_count(
        estimates.estimate_daily_distinct_counts(crowd).first().txs, 300_000
    )
