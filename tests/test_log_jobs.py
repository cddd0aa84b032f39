import pyarrow.parquet as pq

from nodelens.analytics.rejections import rank_category_metrics
from nodelens.plans.capture_logs import append_memory_responses
from nodelens.plans.inspection import read_metric_series, read_metrics_between
from nodelens.plans.trace_load import (
    METRICS_BY_LOAD,
    load_trace_folders,
    rebuild_metrics,
    rebuild_summary,
)
from nodelens.rules import Rule
from nodelens.schemas import GETH_METRICS_SUMMARY
from nodelens.sources.feeds import Feeds
from nodelens.sources.tables import read_table
from tests.compare import get_physical_plan, collect_rows
from tests.samples import TRACE_LOGS, TRACE_SUMMARY, write_files


def test_aggregates_trace_logs_into_per_minute_counts(spark, tmp_path):
    base_path = str(tmp_path / "tables")
    report = load_trace_folders(
        spark, write_files(tmp_path / "logs", TRACE_LOGS), base_path
    )
    summary_df = read_table(spark, base_path, GETH_METRICS_SUMMARY)
    assert report.counts == {
        "trace_files": 3,
        "geth_metrics": 6,
        "geth_metrics_summary": 5,
    }
    assert collect_rows(summary_df.drop("node_id")) == TRACE_SUMMARY
    assert rank_category_metrics(summary_df).collect() == [
        ("invalidation_nonce_low", 3, 1),
        ("invalidation_other", 1, 2),
    ]


def test_rules_and_default_year_are_configurable(spark, tmp_path):
    log_dir = write_files(
        tmp_path / "logs", {"geth.log": TRACE_LOGS["geth-2024-05-04.log"][:2]}
    )
    rules = [Rule(2, "too low", "small_nonce"), Rule(1, "too high", "large_nonce")]
    load_trace_folders(
        spark, log_dir, str(tmp_path), node_id=4, rules=rules, default_year=1999
    )
    assert collect_rows(read_table(spark, str(tmp_path), GETH_METRICS_SUMMARY)) == [
        (4, "1999-05-04 10:00", "large", "large_nonce", 1),
        (4, "1999-05-04 10:00", "small", "small_nonce", 1),
    ]


def test_incremental_load_preserves_existing_counts(spark, tmp_path):
    base_path = str(tmp_path)
    event_lines = TRACE_LOGS["geth.log"]
    load_trace_folders(
        spark,
        write_files(tmp_path / "logs", {"geth.1": event_lines}),
        base_path,
        load_no=1,
    )
    log_dir = write_files(
        tmp_path / "logs", {"geth.1": event_lines * 5, "geth.2": event_lines * 2}
    )
    added_counts = [
        load_trace_folders(spark, log_dir, base_path, load_no=n).counts[
            "geth_metrics_added"
        ]
        for n in (2, 3)
    ]
    assert added_counts == [1, 0]
    stored_rows = collect_rows(
        read_table(spark, base_path, METRICS_BY_LOAD), "source_file", "count", "load_no"
    )
    assert stored_rows == [("geth.1", 1, 1), ("geth.2", 2, 2)]
    assert collect_rows(
        read_table(spark, base_path, GETH_METRICS_SUMMARY), "total_count"
    ) == [(3,)]


def test_incremental_load_rewrites_only_affected_summary_partitions(spark, tmp_path):
    base_path, (event_line,) = str(tmp_path), TRACE_LOGS["geth.log"]
    for load_no, day in ((None, "05-04"), (1, "05-05"), (2, "05-05")):
        files_before = sorted(tmp_path.glob("geth_metrics_summary/day=2025-05-04/*"))
        log_dir = write_files(
            tmp_path / f"logs-{load_no}",
            {f"geth.{load_no}": [event_line.replace("05-04", day)]},
        )
        load_trace_folders(spark, log_dir, base_path, load_no=load_no)
    assert files_before and files_before == sorted(
        tmp_path.glob("geth_metrics_summary/day=2025-05-04/*")
    )
    summary_rows = collect_rows(
        read_table(spark, base_path, GETH_METRICS_SUMMARY), "timestamp", "total_count"
    )
    assert summary_rows == [("2025-05-04 10:00", 1), ("2025-05-05 10:00", 2)]


def test_summary_layout_supports_predicate_pushdown_and_partition_pruning(
    spark, tmp_path, data_dir
):
    base_path = str(tmp_path)
    rebuild_metrics(Feeds(spark, data_dir).events, base_path)
    rebuild_summary(spark, base_path)
    files = list(tmp_path.glob("geth_metrics*/**/*.parquet"))
    assert len(files) > 20
    for file in files:
        timestamps = pq.ParquetFile(file).read(["timestamp"]).column(0).to_pylist()
        assert timestamps == sorted(timestamps)
    assert "LessThan(timestamp,2025-12-23)" in get_physical_plan(
        read_metrics_between(spark, base_path, "2025-12-22", "2025-12-23")
    )
    assert "PartitionFilters: [isnotnull(metric_name" in get_physical_plan(
        read_metric_series(spark, base_path, "mempool_replaced")
    )
