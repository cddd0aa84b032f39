"""Audits of trace logs and their classification rules. Every function takes a DataFrame of pool events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    trim,
    unhex,
    when,
)

from nodelens.operators.literals import create_literal_df
from nodelens.rules import Rule
from nodelens.session import get_target_parallelism

# (pattern, replacement) pairs that normalize the variable parts of a rejection message.
_TEMPLATE_MASKS = ((r"0x[0-9a-fA-F]+", "<hex>"), (r"\d+", "<n>"), (r"\s+", " "))


def count_rotation_overlap(events: DataFrame, block_files: int = 64) -> DataFrame:
    """Count the distinct event lines shared by each pair of a node's files. The summary double-counts these.

    To avoid a self-join, lines are counted per set of files that contain them, and only the distinct
    sets are exploded into file pairs. Large sets are split into blocks of ``block_files`` files and
    repartitioned by block pair to spread that work across tasks.
    """
    files = col("files")
    num_partitions = get_target_parallelism(events.sparkSession)
    file_set_counts = (
        events.groupBy(unhex(sha2("line_text", 256)), "node_id")
        .agg(sort_array(collect_set("file_path")).alias("files"))
        .filter(size(files) > 1)
        .groupBy("node_id", files)
        .count()
    )
    block_starts = sequence(lit(1), size(files), lit(block_files))

    def slice_block(start_col: str) -> Column:
        return F.slice(files, col(start_col), block_files)

    return (
        file_set_counts.withColumn("start_a", explode(block_starts))
        .repartition(num_partitions, files, "start_a")
        .withColumn(
            "start_b",
            explode(F.filter(block_starts, lambda start: start >= col("start_a"))),
        )
        .select(
            "node_id",
            "count",
            slice_block("start_a").alias("block_a"),
            slice_block("start_b").alias("block_b"),
        )
        .repartition(num_partitions, "block_a", "block_b")
        .withColumn("file_a", explode("block_a"))
        .withColumn("file_b", explode("block_b"))
        .filter(col("file_a") < col("file_b"))
        .groupBy("node_id", "file_a", "file_b")
        .agg(F.sum("count").alias("shared_lines"))
    )


def compute_rule_coverage(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count how often each rule matches an invalid transaction, matches first, or is shadowed by an earlier rule."""
    matches = array(
        *(
            when(col("content").contains(rule.needle), rule.rule_no)
            for rule in sorted(rules)
        )
    )
    counts = (
        events.filter(col("event_kind") == "invalid")
        .select(
            posexplode(array_compact(matches.cast("array<bigint>"))).alias(
                "place", "rule_no"
            )
        )
        .groupBy("rule_no")
        .agg(count("*").alias("matched"), count_if(col("place") == 0).alias("decided"))
    )
    rules_df = create_literal_df(
        events.sparkSession, rules, "rule_no bigint, needle string, metric_name string"
    )
    coverage = (
        rules_df.drop("needle")
        .join(counts, "rule_no", "left")
        .fillna(0, ["matched", "decided"])
    )
    return coverage.withColumn("shadowed", col("matched") - col("decided"))


def group_unmatched_reasons(events: DataFrame) -> DataFrame:
    """Group rejections that match no rule by error message template, to identify missing rules."""
    template = regexp_extract("content", r'err="([^"]*)"', 1)
    for pattern, replacement in _TEMPLATE_MASKS:
        template = regexp_replace(template, pattern, replacement)
    return (
        events.filter((col("event_kind") == "invalid") & col("rule_no").isNull())
        .groupBy(trim(template).alias("template"))
        .agg(
            count("*").alias("events"),
            count_distinct("node_id").alias("nodes"),
            F.min("timestamp").alias("first_minute"),
            F.max("timestamp").alias("last_minute"),
        )
    )
