"""Incrementally load source files into the mempool tables, preserving rows from other files.

A run replaces only the existing rows for its own nodes and files, so days and nodes can be loaded in
any grouping and order, regardless of the dates in their lines. New files are appended. A date partition
is rewritten only if it already contains rows from one of the run's files; rows from other files are retained.
Reruns are idempotent, even after an interrupted run. Concurrent writers are not supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from nodelens.functions.paths import path_hash
from nodelens.operators.transactions import (
    decode_authorizations,
    count_set_code_transactions,
    with_set_code_counts,
)
from nodelens.plans.reports import Report, report
from nodelens.schemas import AUTHORIZATIONS, SNAPSHOTS, TRANSACTIONS
from nodelens.sinks.tables import (
    append_to_partitions,
    clear_day_partitions,
    overwrite_partitions,
)
from nodelens.sources.tables import Days, read_days, read_table
from nodelens.storage import stored

_SOURCE_KEY = ["node_id", "path_hash"]
_SOURCE_DATE_KEY = ["node_id", "original_source_file", "snapshot_date"]
_COUNT_COLUMNS = ("transactions", "type4_transactions", "authorizations", "snapshots")


def replace_sources(
    transactions: DataFrame, summaries: DataFrame, listed: DataFrame, base: str
) -> Report:
    """Write decoded rows, replacing existing rows from their sources and the ``node_id, path_hash`` keys in ``listed``.

    Cache ``transactions`` and ``summaries``, as both are read several times. The report counts only this run's rows.
    """
    spark = transactions.sparkSession
    input_counts = stored(
        _count_by_source_and_date(transactions, summaries), "holdings"
    )
    source_keys = stored(
        input_counts.select(*_SOURCE_KEY).union(listed.select(*_SOURCE_KEY)), "sources"
    )

    def find_loaded_days(df: DataFrame) -> Days:
        return _collect_days(
            _with_path_hash(df.select(*_SOURCE_DATE_KEY).distinct()).join(
                source_keys, _SOURCE_KEY, "left_semi"
            )
        )

    def exclude_sources(df: DataFrame) -> DataFrame:
        return (
            _with_path_hash(df)
            .join(source_keys, _SOURCE_KEY, "left_anti")
            .drop("path_hash")
        )

    # Snapshots are written last, so they identify completed runs. Transactions also cover interrupted runs.
    input_days = _collect_days(input_counts)
    rewrite_days = find_loaded_days(read_table(spark, base, SNAPSHOTS))
    rewrite_days |= find_loaded_days(read_days(spark, base, TRANSACTIONS, input_days))
    if rewrite_days:
        merged = exclude_sources(
            read_days(spark, base, TRANSACTIONS, rewrite_days)
        ).unionByName(transactions.filter(_is_in_days(rewrite_days)))
        result = overwrite_partitions(merged, base, TRANSACTIONS)
        clear_day_partitions(
            spark, base, TRANSACTIONS, rewrite_days - result.partitions
        )
        authorizations = decode_authorizations(
            read_days(spark, base, TRANSACTIONS, rewrite_days)
        )
        result = overwrite_partitions(authorizations, base, AUTHORIZATIONS)
        clear_day_partitions(
            spark, base, AUTHORIZATIONS, rewrite_days - result.partitions
        )
    if input_days - rewrite_days:
        new_transactions = transactions.filter(~_is_in_days(rewrite_days))
        append_to_partitions(new_transactions, base, TRANSACTIONS)
        append_to_partitions(
            decode_authorizations(new_transactions), base, AUTHORIZATIONS
        )

    affected_days = input_days | rewrite_days
    summary_columns = [name for name in SNAPSHOTS.columns if name != "type4_tx_count"]
    retained_snapshots = exclude_sources(
        read_days(spark, base, SNAPSHOTS, affected_days)
    )
    snapshots = retained_snapshots.select(*summary_columns).union(
        summaries.select(*summary_columns)
    )
    set_code_counts = count_set_code_transactions(
        read_days(spark, base, TRANSACTIONS, affected_days)
    )
    result = overwrite_partitions(
        with_set_code_counts(snapshots, set_code_counts), base, SNAPSHOTS
    )
    clear_day_partitions(spark, base, SNAPSHOTS, affected_days - result.partitions)
    return report(
        **input_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna(0)
        .first()
        .asDict()
    )


def _count_by_source_and_date(
    transactions: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Count the run's records of each type per source file and date."""
    one, zero = lit(1), lit(0)
    df = transactions.select(
        *_SOURCE_DATE_KEY,
        one,
        col("is_eip7702").cast("int"),
        "authorization_count",
        zero
    )
    df = df.union(summaries.select(*_SOURCE_DATE_KEY, zero, zero, zero, one)).toDF(
        *_SOURCE_DATE_KEY, *_COUNT_COLUMNS
    )
    return _with_path_hash(
        df.groupBy(*_SOURCE_DATE_KEY).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )


def _with_path_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("path_hash", path_hash("original_source_file"))


def _collect_days(df: DataFrame) -> Days:
    return {
        day
        for (day,) in df.select(col("snapshot_date").cast("string"))
        .distinct()
        .collect()
    }


def _is_in_days(days: Days) -> Column:
    return coalesce(col("snapshot_date").cast("string"), lit("")).isin(
        [day or "" for day in days]
    )
