"""Inspect the stored tables with ad-hoc SQL, samples, lookups and row counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_sum,
)

from nodelens.operators.keyed import skew_join
from nodelens.operators.ordered import get_top_n
from nodelens.operators.transactions import SNAPSHOT_KEY
from nodelens.schemas import (
    ALL_TABLES,
    AUTHORIZATIONS,
    GETH_METRICS,
    GETH_METRICS_SUMMARY,
    MEMPOOL_TABLES,
    SNAPSHOTS,
    TRANSACTIONS,
)
from nodelens.sources.tables import read_table, read_table_files
from nodelens.storage import exists

DAILY_OVERVIEW_SQL = """
WITH entries AS (
    SELECT node_id, string(snapshot_date) AS day_text, 'transaction' AS kind, NULL AS amount FROM transactions
    UNION ALL SELECT node_id, string(snapshot_date), 'authorization', NULL FROM authorizations
    UNION ALL SELECT node_id, string(snapshot_date), 'snapshot', NULL FROM snapshots
    UNION ALL SELECT node_id, left(timestamp, 10), 'metric', NULL FROM geth_metrics
    UNION ALL SELECT node_id, left(timestamp, 10), 'summary', total_count FROM geth_metrics_summary
    UNION ALL SELECT node_id, left(timestamp, 10), 'sample', alloc_bytes FROM memstats
)
SELECT node_id, day_text,
       count_if(kind = 'transaction') AS transaction_rows,
       count_if(kind = 'authorization') AS authorization_rows,
       count_if(kind = 'snapshot') AS snapshot_rows,
       count_if(kind = 'metric') AS metric_rows,
       sum(if(kind = 'summary', amount, 0)) AS pool_events,
       count_if(kind = 'sample') AS memory_samples,
       max(amount) FILTER (WHERE kind = 'sample') AS peak_alloc_bytes
FROM entries
WHERE day_text IS NOT NULL
GROUP BY node_id, day_text
"""


def run_sql(spark: SparkSession, base: str, query: str) -> DataFrame:
    """Register the six tables under ``base`` as temporary views of the same names and run a Spark SQL query."""
    if not exists(spark, base):
        raise FileNotFoundError(f"No such folder of tables: {base}")
    for table in ALL_TABLES:
        read_table(spark, base, table).createOrReplaceTempView(table.name)
    return spark.sql(query)


def sample_set_code(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary stored set-code transactions with their authorization counts."""
    transactions = read_table_files(spark, base, TRANSACTIONS)
    return (
        transactions.filter("is_eip7702")
        .select("tx_hash", "authorization_count")
        .limit(limit)
    )


def get_latest_set_code(transactions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest distinct set-code rows, with raw type and authorization count, to spot-check a conversion."""
    columns = [
        "node_id",
        "snapshot_timestamp",
        "tx_hash",
        "tx_type_hex",
        "authorization_count",
    ]
    candidates = (
        transactions.filter("is_eip7702")
        .dropna(subset=["tx_hash", "snapshot_timestamp"])
        .select(*columns)
    )
    order_by = [
        desc("snapshot_timestamp"),
        "node_id",
        "tx_hash",
        "tx_type_hex",
        "authorization_count",
    ]
    return get_top_n(candidates.distinct(), order_by, limit, "row_no").select(
        "row_no", *columns
    )


def read_metrics_between(
    spark: SparkSession, base: str, start: str, end: str
) -> DataFrame:
    """Read the metrics summary for minutes in ``[start, end)``. Predicate pushdown skips other row groups."""
    minute = col("timestamp")
    return read_table(spark, base, GETH_METRICS_SUMMARY).filter(
        (minute >= start) & (minute < end)
    )


def read_metric_series(spark: SparkSession, base: str, metric_name: str) -> DataFrame:
    """Read the summary rows for one metric. Other metrics' partitions are pruned."""
    return read_table(spark, base, GETH_METRICS_SUMMARY).filter(
        col("metric_name") == metric_name
    )


def read_summary_with_file_counts(spark: SparkSession, base: str) -> DataFrame:
    """Read the metrics summary with the number of ``source_files`` contributing to each row."""
    join_keys = ["node_id", "timestamp", "metric_category", "metric_name"]
    file_counts = (
        read_table(spark, base, GETH_METRICS)
        .groupBy(*join_keys)
        .agg(count("*").alias("source_files"))
    )
    return read_table(spark, base, GETH_METRICS_SUMMARY).join(file_counts, join_keys)


def summarize_snapshot_contents(spark: SparkSession, base: str) -> DataFrame:
    """Join each stored snapshot to the transaction and authorization aggregates for its node and timestamp."""
    transactions, authorizations = (
        read_table(spark, base, table).groupBy(*SNAPSHOT_KEY)
        for table in (TRANSACTIONS, AUTHORIZATIONS)
    )
    transaction_totals = transactions.agg(
        count("*").alias("transaction_rows"),
        F.sum("input_data_size_bytes").alias("calldata_bytes"),
        F.max("gas_limit").alias("max_gas_limit"),
    )
    totals = transaction_totals.join(
        authorizations.agg(count("*").alias("authorization_rows")), SNAPSHOT_KEY, "full"
    )
    total_columns = ["transaction_rows", "authorization_rows", "calldata_bytes"]
    snapshots = skew_join(
        read_table(spark, base, SNAPSHOTS), totals, SNAPSHOT_KEY, "left"
    )
    return snapshots.fillna(0, total_columns).select(
        *SNAPSHOTS.columns, *total_columns, "max_gas_limit"
    )


def count_partition_rows(spark: SparkSession, base: str) -> DataFrame:
    """Count rows per mempool table, node and day."""
    table_dfs = (
        read_table(spark, base, table).select(
            lit(table.name).alias("table_name"), "node_id", _day_text()
        )
        for table in MEMPOOL_TABLES
    )
    combined = reduce(DataFrame.unionByName, table_dfs)
    return combined.groupBy(*combined.columns).agg(count("*").alias("row_count"))


def compute_daily_mempool_totals(
    spark: SparkSession, base: str, *total_columns: str
) -> DataFrame:
    """Aggregate the mempool tables for each node and day with a snapshot. ``total_columns`` defaults to all totals."""
    snapshots, transactions, authorizations = (
        read_table(spark, base, table).groupBy("node_id", _day_text())
        for table in (SNAPSHOTS, TRANSACTIONS, AUTHORIZATIONS)
    )
    join_keys = ["node_id", "day_text"]
    snapshot_totals = snapshots.agg(
        count("*").alias("snapshot_rows"),
        count_distinct("original_source_file").alias("source_files"),
        try_sum("pending_count").alias("pending_total"),
        F.sum("type4_tx_count").alias("type4_total"),
    )
    transaction_totals = transactions.agg(
        count("*").alias("transaction_rows"),
        count_if("is_eip7702").alias("type4_rows"),
        F.sum("input_data_size_bytes").alias("calldata_bytes"),
    )
    totals = (
        snapshot_totals.join(transaction_totals, join_keys, "left")
        .join(
            authorizations.agg(count("*").alias("authorization_rows")),
            join_keys,
            "left",
        )
        .fillna(
            0,
            ["transaction_rows", "type4_rows", "authorization_rows", "calldata_bytes"],
        )
    )
    return totals.select(*join_keys, *total_columns) if total_columns else totals


def with_shredded_counts(
    files: DataFrame, summaries: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add each file's shredded summary and transaction counts, joining on ``node_id, file_path``."""
    for name, shredded in {
        "snapshots_written": summaries,
        "transactions_written": transactions,
    }.items():
        per_file = shredded.groupBy(
            "node_id", col("original_source_file").alias("file_path")
        )
        files = files.join(
            per_file.agg(count("*").alias(name)), ["node_id", "file_path"], "left"
        ).fillna(0, [name])
    return files


def _day_text() -> Column:
    return coalesce(col("snapshot_date").cast("string"), lit("none")).alias("day_text")
