"""Entry points for running the audits on a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from nodelens.audits import dumps, polls, shredded, traces
from nodelens.operators.traces import classify_events, stamped_lines
from nodelens.sources.feeds import Feeds
from nodelens.sources.inputs import InputSource, open_input


def dump_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dump lines that cannot be shredded or that record a failed poll."""
    return dumps.find_rejected_lines(Feeds(spark, data_dir).dump_lines)


def dump_size_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check dump lines and payloads against the default size limits and against 1/8192 of those limits."""
    return dumps.flag_oversized_lines(
        Feeds(spark, data_dir).dump_lines, divisors=(1, 8192)
    )


def dump_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's payload format, transaction counts, and number of skipped entries and pools."""
    return dumps.audit_payloads(Feeds(spark, data_dir).dump_lines)


def dump_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dump file's date folder, output key, and number of records dated on a different day."""
    return dumps.audit_file_routing(Feeds(spark, data_dir).dump_lines)


def dump_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in raw transactions to detect schema drift."""
    return dumps.count_raw_fields(Feeds(spark, data_dir).dump_lines)


def hex_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hex decoding successes and failures per field."""
    return shredded.count_decoding_outcomes(Feeds(spark, data_dir).raw("shredded_txs"))


def snapshot_count_reconciliation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Reconcile reported pool sizes with shredded transaction counts."""
    source = open_input(spark, data)
    return shredded.reconcile_counts(source.summaries, source.transactions)


def classify_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every timestamped trace line with its metric, for drilling down from counts to lines."""
    feeds = Feeds(spark, data_dir)
    labelled = classify_events(stamped_lines(feeds.raw("trace_lines")), feeds.rules)
    return labelled.select(
        "node_id",
        "file_path",
        "line_no",
        "timestamp",
        "content",
        "metric_category",
        "metric_name",
    )


def trace_rotation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pool events duplicated across files by log rotation."""
    return traces.count_rotation_overlap(Feeds(spark, data_dir).events_by_kind)


def reason_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches, is the first match, or is shadowed by an earlier rule."""
    feeds = Feeds(spark, data_dir)
    return traces.compute_rule_coverage(feeds.events_by_kind, feeds.rules)


def unlisted_reason_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error message templates of rejections that match no rule."""
    return traces.group_unmatched_reasons(Feeds(spark, data_dir).events)


def memstats_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each memory record is kept or dropped."""
    return polls.classify_memory_records(Feeds(spark, data_dir).memory_files)


def capture_gaps(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find gaps longer than 30 seconds in each node's pool and memory feeds."""
    source = open_input(spark, data)
    return polls.detect_outages(source.summaries, source.memory_series)
