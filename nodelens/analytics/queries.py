"""Report queries that run on either a directory of feed tables or the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from nodelens.analytics import (
    addresses,
    estimates,
    memory,
    pool,
    rejections,
    senders,
    set_code,
    timeline,
)
from nodelens.sources.inputs import InputSource, open_input


def top_invalidation_reasons(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank transaction invalidation reasons by descending frequency."""
    return rejections.rank_category_metrics(open_input(spark, data).metric_counts)


def metric_totals(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the total, category share and peak for each discard metric."""
    return rejections.compute_metric_totals(open_input(spark, data).metrics_summary)


def set_code_rejection_share(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the hourly share of invalid transactions rejected for a set-code reason."""
    source = open_input(spark, data)
    return rejections.compute_hourly_set_code_share(source.events, source.rules)


def rejection_minute_grid(spark: SparkSession, data: InputSource) -> DataFrame:
    """Build a zero-filled, per-minute time series of discard counts for charts."""
    return rejections.build_minute_grid(open_input(spark, data).events_by_kind)


def rejection_spikes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect minutes in which a discard reason spikes above its rolling baseline."""
    return rejections.detect_spikes(open_input(spark, data).events)


def set_code_adoption_daily(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report daily set-code adoption by share of new transactions and by senders."""
    return set_code.compute_daily_adoption(open_input(spark, data).transactions)


def tx_type_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare transaction types by gas, fees and calldata size."""
    return set_code.profile_transaction_types(open_input(spark, data).transactions)


def top_delegates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the top 100 delegate contracts by authorization count."""
    return set_code.get_top_delegates(open_input(spark, data).transactions)


def authorization_list_sizes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the distribution of authorization list sizes in set-code transactions."""
    return set_code.compute_list_size_distribution(open_input(spark, data).transactions)


def authorization_chain_scope(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count daily authorizations by the chains they are valid on."""
    return set_code.count_by_chain_scope(open_input(spark, data).transactions)


def authorization_reuse(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find signed authorizations that are replayed in multiple transactions."""
    return set_code.find_reused_authorizations(open_input(spark, data).transactions)


def delegation_revocations(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count daily authorizations that revoke a delegation versus those that set one."""
    return set_code.count_daily_revocations(
        open_input(spark, data).delegation_transactions
    )


def set_code_violations(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find validation rule violations among set-code transactions in the pool."""
    return set_code.find_violations(open_input(spark, data).transactions)


def set_code_tip_rank(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank each pending set-code transaction's tip against competing tips."""
    return set_code.rank_tips(open_input(spark, data).transactions)


def transaction_lifetimes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each transaction's observed lifetime per node."""
    return pool.compute_lifetimes(open_input(spark, data).transactions)


def residence_by_type(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarize pool residence time by transaction type."""
    return pool.compute_residence_times(open_input(spark, data).transactions)


def queued_promotions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute how long queued transactions wait for promotion to pending."""
    return pool.find_promotions(open_input(spark, data).transactions)


def pool_churn(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count transactions added, retained and removed between consecutive snapshots."""
    return pool.compute_churn(open_input(spark, data).transactions)


def pool_stays(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find each transaction's continuous residence intervals in a node's pool."""
    return pool.find_residence_intervals(open_input(spark, data).transactions)


def propagation_lag(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute per-node propagation lag of transactions observed by multiple nodes, for set-code and other types."""
    return pool.compute_propagation_lag(open_input(spark, data).transactions)


def pool_size_hourly(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate reported pool size and set-code load per node and hour."""
    return pool.aggregate_hourly_sizes(open_input(spark, data).snapshots)


def fee_replacements(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find replacement transactions and their fee bumps."""
    return senders.find_replacements(open_input(spark, data).transactions)


def nonce_gaps(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find nonce gaps that block a sender's later transactions."""
    return senders.find_nonce_gaps(open_input(spark, data).transactions)


def sender_concentration(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure sender concentration in each snapshot."""
    return senders.compute_concentration(open_input(spark, data).transactions)


def sender_value_totals(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the exact total value of each sender's submitted transactions."""
    return senders.compute_value_totals(open_input(spark, data).transactions)


def delegation_clusters(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster set-code senders and their delegates into connected components."""
    return addresses.cluster_addresses_by_delegation(
        open_input(spark, data).transactions
    )


def address_rank(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each address's PageRank in the sender-to-recipient graph."""
    return addresses.compute_pagerank(open_input(spark, data).transactions)


def approx_distinct_daily(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate distinct transactions and senders per day, plus distinct senders over a trailing 7-day window."""
    return estimates.estimate_daily_distinct_counts(
        open_input(spark, data).transactions
    )


def approx_fee_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate hourly quantiles of pending fee caps, for set-code and other transactions."""
    return estimates.estimate_hourly_fee_quantiles(open_input(spark, data).transactions)


def approx_heavy_addresses(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find senders and recipients estimated to account for at least 0.5% of pool entries."""
    return estimates.find_heavy_hitter_addresses(open_input(spark, data).transactions)


def memory_gc_rates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report allocation changes, garbage collections and restarts between consecutive samples."""
    return memory.compute_sample_deltas(open_input(spark, data).memory_series).drop(
        "alloc_bytes"
    )


def memory_hourly_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute mean, p95 and peak memory usage per node and hour."""
    return memory.compute_hourly_profile(open_input(spark, data).memory_series)


def memory_growth_per_run(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each node's memory growth rate between restarts."""
    return memory.compute_growth_per_run(open_input(spark, data).memory_series)


def snapshot_memory_asof(spark: SparkSession, data: InputSource) -> DataFrame:
    """Join each pool snapshot to the node's latest memory sample as of the snapshot time."""
    source = open_input(spark, data)
    return memory.join_memory_asof(source.summaries, source.memory_series)


def node_minute_timeline(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report pool size, set-code load, discards and memory usage per node and minute."""
    source = open_input(spark, data)
    return timeline.build_minute_timeline(
        source.snapshots, source.events_by_kind, source.memory_series
    )


def load_memory_correlation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute lagged correlations between each node's load and memory usage."""
    return timeline.compute_memory_correlations(node_minute_timeline(spark, data))
