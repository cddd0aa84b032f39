"""Entry points that run the batch jobs on a folder of feed tables.

Each function writes a job's output to a new folder under ``spark.checkpoint.dir`` and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    get,
    json_object_keys,
    lit,
)

from nodelens.analytics.timeline import compute_discard_rates_by_load
from nodelens.operators.captures import parse_memory_polls, parse_pool_polls
from nodelens.operators.literals import create_literal_df
from nodelens.plans import capture_logs, inspection
from nodelens.plans.convert import (
    convert,
    convert_shredded,
    write_authorizations,
    write_snapshots,
    write_transactions,
)
from nodelens.plans.mempool_load import load_dump_lines
from nodelens.plans.refresh import refresh
from nodelens.plans.shred import read_issues, shred_lines
from nodelens.plans.trace_load import rebuild_metrics, rebuild_summary
from nodelens.schemas import (
    AUTHORIZATIONS,
    GETH_METRICS,
    GETH_METRICS_SUMMARY,
    MEMSTATS,
    SNAPSHOTS,
    TRANSACTIONS,
)
from nodelens.session import run_concurrently
from nodelens.sources.feeds import Feeds
from nodelens.sources.inputs import InputSource, StoredTables
from nodelens.sources.logs import read_lines
from nodelens.sources.shredded import (
    read_shredded_summaries,
    read_shredded_transactions,
)
from nodelens.sources.tables import read_table
from nodelens.storage import new_work_folder

REFRESH_STAGES = (
    "dump_files",
    "snapshots",
    "transactions",
    "type4_transactions",
    "authorizations",
    "trace_files",
    "geth_metrics",
    "geth_metrics_summary",
    "memory_files",
    "memstats",
)


def pool_capture_daily_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the captured pool responses to daily logs and return one row per logged poll."""
    folder = new_work_folder(spark, "pool-log")
    capture_logs.append_pool_captures(Feeds(spark, data_dir).pool_captures, folder)
    return parse_pool_polls(read_lines(spark, folder))


def memstats_capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the captured memory responses to memory logs and return one row per logged poll."""
    folder = new_work_folder(spark, "memory-log")
    capture_logs.append_memory_responses(
        Feeds(spark, data_dir).raw("memstats_responses"), folder
    )
    return parse_memory_polls(capture_logs.read_memory_logs(spark, folder))


def shred_dump_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the dumps and return one row per written transaction, with its lineage and field count."""
    transactions_folder, _ = _shred(Feeds(spark, data_dir))
    return read_shredded_transactions(spark, transactions_folder).select(
        "node_id",
        "folder_date",
        "original_source_file",
        "snapshot_timestamp",
        "pool_status",
        "tx_hash",
        "from_address",
        col("nonce").alias("nonce_hex"),
        "type_hex",
        array_size(array_distinct(json_object_keys("line_text"))).alias("member_count"),
    )


def shred_dump_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the dumps and return one row per written snapshot summary."""
    _, summaries_folder = _shred(Feeds(spark, data_dir))
    return read_shredded_summaries(spark, summaries_folder)


def shred_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the dumps and return each rejected line or payload with its location, reason and leading text."""
    run_report = shred_lines(
        Feeds(spark, data_dir).dump_lines, *_new_shredded_folders(spark)
    )
    return (
        read_issues(spark, run_report)
        .filter(col("problem") != "large_line")
        .drop("line_chars")
    )


def scan_shredded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the dumps and return each written transaction as the converter reads it, before decoding."""
    transactions_folder, _ = _shred(Feeds(spark, data_dir))
    return read_shredded_transactions(spark, transactions_folder).select(
        "node_id",
        "snapshot_timestamp",
        "pool_status",
        "tx_hash",
        "from_address",
        "to_address",
        "gas",
        "max_fee_per_gas",
        "value_hex",
        "type_hex",
        "chain_id",
        array_size("access_list").alias("access_list_size"),
        array_size("authorization_list").alias("authorization_list_size"),
        get("authorization_list", 0)["address"].alias("first_delegate"),
    )


def convert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``transactions`` table from shredded rows and return it without the authorization list and chain ID."""
    base = new_work_folder(spark, "tables")
    write_transactions(Feeds(spark, data_dir).transactions, base)
    return read_table(spark, base, TRANSACTIONS).drop(
        "raw_authorization_list", "chain_id"
    )


def convert_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``authorizations`` table from shredded rows and return it."""
    base = new_work_folder(spark, "tables")
    write_authorizations(Feeds(spark, data_dir).transactions, base)
    return read_table(spark, base, AUTHORIZATIONS)


def convert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``snapshots`` table from shredded rows and return it."""
    feeds = Feeds(spark, data_dir)
    base = new_work_folder(spark, "tables")
    write_snapshots(feeds.summaries, feeds.transactions, base)
    return read_table(spark, base, SNAPSHOTS)


def sample_set_code_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``transactions`` table and return up to ten arbitrary set-code rows."""
    base = new_work_folder(spark, "tables")
    write_transactions(Feeds(spark, data_dir).transactions, base)
    return inspection.sample_set_code(spark, base)


def latest_set_code_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest set-code rows that a conversion would store, without writing anything."""
    return inspection.get_latest_set_code(Feeds(spark, data_dir).transactions)


def dumps_to_mempool_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three mempool tables from the raw dumps and return each snapshot with its aggregates."""
    base = new_work_folder(spark, "tables")
    load_dump_lines(Feeds(spark, data_dir).dump_lines, base)
    return inspection.summarize_snapshot_contents(spark, base)


def shred_then_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same tables and result as :func:`dumps_to_mempool_tables` via shredded JSON Lines."""
    base = new_work_folder(spark, "tables")
    convert_shredded(spark, *_shred(Feeds(spark, data_dir)), base)
    return inspection.summarize_snapshot_contents(spark, base)


def trace_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``geth_metrics`` table from the trace lines and return it."""
    base = new_work_folder(spark, "tables")
    rebuild_metrics(Feeds(spark, data_dir).events, base)
    return read_table(spark, base, GETH_METRICS)


def trace_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both trace tables and return ``geth_metrics_summary``."""
    base = new_work_folder(spark, "tables")
    _write_trace_tables(Feeds(spark, data_dir), base)
    return read_table(spark, base, GETH_METRICS_SUMMARY)


def metric_range_lookup(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-12-22 00:00",
    end: str = "2025-12-23 00:00",
    metric_name: str = "invalidation_tx_limit_reached",
) -> DataFrame:
    """Write both trace tables and return the union of two summary lookups: by time range and by metric."""
    base = new_work_folder(spark, "tables")
    _write_trace_tables(Feeds(spark, data_dir), base)
    by_time = inspection.read_metrics_between(spark, base, start, end).withColumn(
        "lookup", lit("by_time")
    )
    by_metric = inspection.read_metric_series(spark, base, metric_name).withColumn(
        "lookup", lit("by_metric")
    )
    return by_time.unionByName(by_metric).select(
        "lookup", "node_id", "timestamp", "metric_name", "total_count"
    )


def discards_by_set_code_load(spark: SparkSession, source: InputSource) -> DataFrame:
    """Compute discard rates by reason and set-code load. For feed input, write the two required tables first."""
    if not isinstance(source, StoredTables):
        feeds, source = Feeds(spark, source), StoredTables(
            spark, new_work_folder(spark, "tables")
        )
        run_concurrently(
            spark,
            lambda: write_snapshots(feeds.summaries, feeds.transactions, source.base),
            lambda: _write_trace_tables(feeds, source.base),
        )
    return compute_discard_rates_by_load(source.snapshots, source.metrics_summary)


def full_refresh_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six tables from the three raw feeds and return the file or row count at each stage."""
    feeds = Feeds(spark, data_dir)
    base = new_work_folder(spark, "tables")
    counts = refresh(
        feeds.dump_lines,
        feeds.raw("trace_lines"),
        feeds.memory_files,
        base,
        feeds.rules,
    ).counts
    return create_literal_df(
        spark,
        [(stage, counts[stage]) for stage in REFRESH_STAGES],
        "stage string, item_count bigint",
    )


def _new_shredded_folders(spark: SparkSession) -> tuple[str, str]:
    folder = new_work_folder(spark, "shredded")
    return f"{folder}/transactions", f"{folder}/snapshots"


def _shred(feeds: Feeds) -> tuple[str, str]:
    folders = _new_shredded_folders(feeds.spark)
    shred_lines(feeds.dump_lines, *folders)
    return folders


def _write_trace_tables(feeds: Feeds, base: str) -> None:
    rebuild_metrics(feeds.events, base)
    rebuild_summary(feeds.spark, base)
