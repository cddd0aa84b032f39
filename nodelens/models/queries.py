"""Model entry points. Each reads a directory of feed tables or, except for template mining, the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from nodelens.analytics.queries import node_minute_timeline
from nodelens.models.incidents import detect_incidents
from nodelens.models.lingering import predict_lingering
from nodelens.models.memory_cost import fit_memory_cost
from nodelens.models.segments import assign_segments, build_sender_profiles
from nodelens.models.templates import mine_templates
from nodelens.sources.feeds import Feeds
from nodelens.sources.inputs import InputSource, open_input


def memory_load_model(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate a node's memory cost per pending, queued or set-code transaction and per discard."""
    return fit_memory_cost(node_minute_timeline(spark, data))


def lingering_transaction_model(
    spark: SparkSession, data: InputSource, train_before: str = "2026-01-01T00:00:00Z"
) -> DataFrame:
    """Predict the probability that a transaction stays in the pool for over a minute, training on earlier ones."""
    return predict_lingering(open_input(spark, data).transactions, train_before)


def sender_segments(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile each sender and assign it to one of five behavioural segments."""
    return assign_segments(build_sender_profiles(open_input(spark, data).transactions))


def trace_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from the trace logs and report the metric coverage of each."""
    return mine_templates(Feeds(spark, data_dir).raw("trace_lines"))


def node_incident_detection(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect periods of anomalous node behaviour and report their likely cause."""
    source = open_input(spark, data)
    return detect_incidents(source.snapshots, source.events, source.memory_series)
