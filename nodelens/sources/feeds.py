"""Raw feeds from a fleet of nodes, stored as Parquet tables in a single data folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftright

from nodelens.functions.times import HOUR, period_number
from nodelens.operators import memory, traces
from nodelens.operators.transactions import (
    decode_summaries,
    decode_transactions,
    count_set_code_transactions,
    with_set_code_counts,
)
from nodelens.rules import Rule, rules_from_table


@dataclass(frozen=True)
class Feeds:
    """Lazy access to the raw ``<folder>/<name>.parquet`` tables and the typed DataFrames derived from them.

    ======================  ==========================================================
    ``pool_captures``       node_id, captured_at, status_json, content_json, error_text
    ``pool_dump_lines``     node_id, file_path, line_no, line_text
    ``shredded_txs``        node_id, known transaction fields, lineage fields
    ``delegation_txs``      same schema, from a poller with heavy set-code traffic
    ``shredded_snapshots``  node_id, summary fields
    ``trace_lines``         node_id, file_path, line_no, line_text
    ``reason_rules``        rule_no, needle, metric_name
    ``memstats_responses``  node_id, captured_at, body_text
    ``memstats_files``      node_id, file_name, file_text
    ======================  ==========================================================
    """

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw feed table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def pool_captures(self) -> DataFrame:
        """The captured mempool responses."""
        return _repartition_if_small(
            self.raw("pool_captures"), "node_id", period_number("captured_at", HOUR)
        )

    @cached_property
    def dump_lines(self) -> DataFrame:
        """The mempool dumps, one row per line."""
        return _repartition_if_small(
            self.raw("pool_dump_lines"),
            "node_id",
            "file_path",
            shiftright("line_no", 6),
        )

    @cached_property
    def memory_files(self) -> DataFrame:
        """The memory logs, one row per file."""
        return _repartition_if_small(self.raw("memstats_files"), "node_id", "file_name")

    @cached_property
    def rules(self) -> tuple[Rule, ...]:
        """The rules that classify invalid transactions."""
        return rules_from_table(self.raw("reason_rules"))

    @cached_property
    def transactions(self) -> DataFrame:
        """The rows of the ``transactions`` table."""
        return decode_transactions(self.raw("shredded_txs"))

    @cached_property
    def delegation_transactions(self) -> DataFrame:
        """Decoded transactions from the poller with heavy set-code traffic."""
        return decode_transactions(self.raw("delegation_txs"))

    @cached_property
    def summaries(self) -> DataFrame:
        """The rows of the ``snapshots`` table, for queries that do not need the set-code count."""
        return decode_summaries(self.raw("shredded_snapshots"))

    @cached_property
    def snapshots(self) -> DataFrame:
        """The rows of the ``snapshots`` table."""
        return with_set_code_counts(
            self.summaries, count_set_code_transactions(self.transactions)
        )

    @cached_property
    def events(self) -> DataFrame:
        """Transaction discard events from the trace logs, classified using the ``reason_rules`` feed."""
        return traces.pool_events(self.raw("trace_lines"), self.rules)

    @cached_property
    def events_by_kind(self) -> DataFrame:
        """Discard events without reason classification, for queries that only need the event kind."""
        return traces.pool_events(self.raw("trace_lines"), ()).drop(
            "metric_name", "metric_category", "rule_no"
        )

    @cached_property
    def metrics_summary(self) -> DataFrame:
        """The rows of the ``geth_metrics_summary`` table."""
        return traces.summarize_metrics(self.events.withColumn("count", lit(1)))

    @cached_property
    def metric_counts(self) -> DataFrame:
        """Events with a ``total_count`` of 1, for computing the summary's totals without per-minute aggregation."""
        return self.events.withColumn("total_count", lit(1))

    @cached_property
    def memory_series(self) -> DataFrame:
        """One memory sample per node and timestamp."""
        return memory.memory_series(memory.extract_valid_records(self.memory_files))


def _repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a table of JSON strings if its scan would leave most cores idle. Larger tables are not shuffled.

    JSON compresses so well that a single input split can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )
