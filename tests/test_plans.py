"""Check physical plan properties that affect performance at scale but are not visible in query results."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr, xxhash64

from nodelens.audits.traces import count_rotation_overlap
from nodelens.cli import discover_queries
from nodelens.operators.keyed import skew_join
from nodelens.plans.convert import write_transactions
from nodelens.schemas import TRANSACTIONS
from nodelens.session import setting
from nodelens.sources.feeds import Feeds
from nodelens.sources.tables import read_table
from tests.compare import get_physical_plan

REPORT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if ".plans." not in query.__module__
}

# This query intentionally scans a table twice, with different projections and filters.
DOUBLE_SCAN_QUERIES = {"hex_decode_audit"}


def get_executed_plan(df):
    """Execute the DataFrame and return its final plan, where a reused exchange replaces its whole subtree."""
    df.collect()
    return get_physical_plan(df, "simple").split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    """Run each report query once and map its name to a completed future holding the executed plan."""

    def get_query_plan(query):
        return get_executed_plan(query(spark, data_dir))

    with setting(
        spark, "spark.sql.maxMetadataStringLength", "1000"
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(get_query_plan, query)
            for name, query in REPORT_QUERIES.items()
        }


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_plan_has_no_redundant_scans_python_udfs_or_cross_joins(plans, name):
    plan = plans[name].result()
    scans = re.findall(r"FileScan parquet .*?(\w+)\.parquet\]", plan, re.DOTALL)
    assert len(scans) == len(set(scans)) + (name in DOUBLE_SCAN_QUERIES)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).select(
        expr("if(id % 3 = 0, 0, id % 500) AS key"), xxhash64("id")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
        ),
    ):
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            skew_join(df, df.groupBy("key").count(), "key")
        )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(REPORT_QUERIES["set_code_tip_rank"](spark, data_dir))
    (schema,) = set(re.findall("ReadSchema: struct<(.*)>", plan))
    assert "EqualTo(pool_status,pending)" in plan
    assert len(schema.split(",")) == 6


def test_date_filter_prunes_partitions(spark, data_dir, tmp_path):
    write_transactions(Feeds(spark, data_dir).transactions, str(tmp_path))
    filtered_df = read_table(spark, str(tmp_path), TRANSACTIONS).where(
        "snapshot_date = '2025-12-22'"
    )
    assert re.search(
        r"PartitionFilters: \[.*snapshot_date#\d+ = 2025-12-22",
        get_physical_plan(filtered_df),
    )


def test_pool_stays_partially_aggregates_before_shuffle(spark, data_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(REPORT_QUERIES["pool_stays"](spark, data_dir))
    (plan_above_scan,) = plan.split("FileScan")[:-1]
    assert (
        "partial_collect_set"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_rotation_overlap_generates_file_pairs_in_blocks(spark):
    events_df = spark.range(300).selectExpr(
        "0 AS node_id", "string(id) AS file_path", "'shared' AS line_text"
    )
    pairs_df = count_rotation_overlap(events_df, block_files=16)
    assert "hashpartitioning(block_a" in get_physical_plan(pairs_df)
    assert pairs_df.where("file_a < file_b").groupBy(
        "shared_lines"
    ).count().collect() == [(1, 300 * 299 // 2)]
