"""Transaction lifecycle metrics reconstructed from each node's pool snapshots.

The same transaction appears in many snapshots, so its observations are pre-aggregated before any
shuffle into one set of timestamps per node and hour. Each set has at most one element per poll.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_position,
    array_prepend,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode_outer,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from nodelens.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    period_start,
    seconds_between,
)
from nodelens.operators.keyed import skew_join
from nodelens.operators.ordered import with_lookback
from nodelens.operators.percentiles import percentile, with_cumulative_frequency
from nodelens.operators.sightings import UNKNOWN_TYPE, get_valid_observations
from nodelens.operators.transactions import SNAPSHOT_KEY, has_pool_transactions
from nodelens.schemas import POOL_STATUSES

# tx_hash comes first because sorting compares a prefix of the first key, and node_id has low cardinality.
_NODE_TX_KEY = ["tx_hash", "node_id"]


def compute_lifetimes(transactions: DataFrame) -> DataFrame:
    """Compute first and last observation times and snapshot counts per node and transaction."""
    totals = (
        _aggregate_hourly_observations(transactions)
        .groupBy(*_NODE_TX_KEY)
        .agg(
            F.min("tx_type").alias("tx_type"),
            F.min("from_address").alias("from_address"),
            F.min(array_min("seen")).alias("first_seen"),
            F.max(array_max("seen")).alias("last_seen"),
            F.sum(size("seen")).alias("snapshots"),
            *(
                F.sum(size(status)).alias(f"{status}_snapshots")
                for status in POOL_STATUSES
            ),
        )
    )
    return totals.select(
        "node_id",
        "tx_hash",
        "tx_type",
        "from_address",
        "first_seen",
        "last_seen",
        seconds_between("first_seen", "last_seen").alias("observed_seconds"),
        "snapshots",
        "pending_snapshots",
        "queued_snapshots",
    )


def compute_residence_times(transactions: DataFrame) -> DataFrame:
    """Summarize pool residence time by transaction type, without correcting for censored lifetimes."""
    micros = col("micros")
    frequency = col("frequency")
    frequencies = (
        get_valid_observations(transactions)
        .groupBy(*_NODE_TX_KEY)
        .agg(
            coalesce(F.min("tx_type"), lit(UNKNOWN_TYPE)).alias("tx_type"),
            (
                unix_micros(F.max("snapshot_timestamp"))
                - unix_micros(F.min("snapshot_timestamp"))
            ).alias("micros"),
            bool_or(col("pool_status") == "queued").alias("was_queued"),
        )
        .groupBy("tx_type", micros, "was_queued")
        .agg(count("*").alias("frequency"))
    )

    def count_lifetimes_if(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    seconds = micros / MICROS_PER_SECOND
    return (
        with_cumulative_frequency(frequencies, ["tx_type"], "micros")
        .groupBy("tx_type")
        .agg(
            F.sum(frequency).alias("lifetimes"),
            count_lifetimes_if(col("was_queued")).alias("ever_queued"),
            count_lifetimes_if(seconds > 60).alias("over_a_minute"),
            (F.sum(seconds * frequency) / F.sum(frequency)).alias("mean_seconds"),
            percentile(seconds, 50).alias("seconds_p50"),
            percentile(seconds, 95).alias("seconds_p95"),
        )
    )


def find_promotions(transactions: DataFrame) -> DataFrame:
    """Find when each node promoted a queued transaction to pending, and flag those demoted from pending earlier.

    Each window partition has one row per hour in which the node observed the transaction.
    """
    first_queued = col("first_queued")
    return (
        _aggregate_hourly_observations(transactions)
        .withColumn(
            "first_queued",
            F.min(array_min("queued")).over(Window.partitionBy(*_NODE_TX_KEY)),
        )
        .filter(first_queued.isNotNull())
        .groupBy("node_id", "tx_hash", first_queued)
        .agg(
            F.min("tx_type").alias("tx_type"),
            F.min(array_min(F.filter("pending", lambda ts: ts > first_queued))).alias(
                "promoted_at"
            ),
            F.min(array_min("pending")).alias("first_pending"),
        )
        .select(
            "node_id",
            "tx_hash",
            "tx_type",
            first_queued,
            "promoted_at",
            seconds_between(first_queued, "promoted_at").alias("wait_seconds"),
            coalesce(col("first_pending") < first_queued, lit(False)).alias(
                "was_demoted"
            ),
        )
    )


def compute_churn(transactions: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Count transactions added, retained and removed between consecutive snapshots at most ``max_gap_seconds`` apart.

    A transaction is retained if and only if its previous observation is in the node's previous snapshot.
    No previous observation can be later than that, so counting by previous observation time avoids a self-join.
    """
    current_ts = col("snapshot_timestamp")
    prev_ts = col("previous.snapshot_timestamp")
    timestamp_pairs = arrays_zip(
        col("seen").alias("snapshot_timestamp"), col("shifted").alias("seen_before")
    )
    snapshots = (
        with_lookback(
            get_valid_observations(transactions), "snapshot_timestamp", max_gap_seconds
        )
        .groupBy(*_NODE_TX_KEY, "hour")
        .agg(sort_array(collect_set(current_ts)).alias("seen"))
        .withColumn("shifted", array_prepend("seen", lit(None).cast("timestamp")))
        .select("node_id", "hour", inline(timestamp_pairs))
        .filter(period_number(current_ts, HOUR) == col("hour"))
        .groupBy(*SNAPSHOT_KEY, "seen_before")
        .count()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("count").alias("pool_txs"),
            F.max(struct("seen_before", "count")).alias("latest"),
        )
    )
    snapshot_window = Window.partitionBy("node_id", "hour").orderBy(current_ts)
    snapshot_pairs = (
        with_lookback(snapshots, "snapshot_timestamp", max_gap_seconds)
        .withColumn(
            "previous", lag(struct(current_ts, "pool_txs")).over(snapshot_window)
        )
        .filter(~col("is_copy"))
    )
    is_recent = seconds_between(prev_ts, current_ts) <= max_gap_seconds
    num_retained = when(
        is_recent,
        when(col("latest.seen_before") == prev_ts, col("latest.count")).otherwise(0),
    )
    return snapshot_pairs.select(
        *SNAPSHOT_KEY,
        "pool_txs",
        when(is_recent, prev_ts).alias("previous_timestamp"),
        (col("pool_txs") - num_retained).alias("entered"),
        num_retained.alias("stayed"),
        (col("previous.pool_txs") - num_retained).alias("departed"),
    )


def find_residence_intervals(transactions: DataFrame) -> DataFrame:
    """Return one row per run of consecutive node snapshots containing a transaction, showing evictions and re-entries.

    This is a gaps-and-islands query. Observations are aggregated into hourly sets and joined to the node's
    snapshot timestamps for that hour. A run ends when the transaction is missing from the next snapshot.
    The window that merges runs across hours has one row per hour in each partition.
    """
    # A non-nullable join key avoids an inferred null filter on one branch, so both branches reuse the same shuffle.
    hour = coalesce(period_number("snapshot_timestamp", HOUR), lit(0)).alias("hour")
    hourly = (
        get_valid_observations(transactions)
        .groupBy(*_NODE_TX_KEY, hour)
        .agg(collect_set("snapshot_timestamp").alias("seen"))
    )

    def pair_with_next_poll(ts: Column) -> Column:
        next_poll = get("polls", array_position("polls", ts).cast("int"))
        return struct(ts.alias("at"), next_poll.alias("next"))

    runs = col("runs")
    tx_window = Window.partitionBy(*_NODE_TX_KEY).orderBy("hour")
    is_continuation = (
        lag(element_at(runs, -1)["gone_at"])
        .over(tx_window)
        .eqNullSafe(runs[0]["first_seen"])
    )
    return (
        skew_join(hourly, _aggregate_hourly_polls(hourly), ["node_id", "hour"])
        .select(
            *_NODE_TX_KEY,
            "hour",
            transform(sort_array("seen"), pair_with_next_poll).alias("seen"),
        )
        .transform(_with_runs)
        .withColumn("new_stays", size(runs) - is_continuation.cast("int"))
        .withColumn(
            "first_stay_no", F.sum("new_stays").over(tx_window) - size(runs) + 1
        )
        .select("*", posexplode_outer(runs).alias("index", "run"))
        .groupBy(
            "node_id",
            "tx_hash",
            (col("first_stay_no") + col("index")).cast("int").alias("stay_no"),
        )
        .agg(
            F.min("run.first_seen").alias("first_seen"),
            F.max("run.last_seen").alias("last_seen"),
            F.sum("run.snapshots").alias("snapshots"),
            max_by("run.gone_at", "run.last_seen").alias("gone_at"),
        )
    )


def compute_propagation_lag(transactions: DataFrame) -> DataFrame:
    """Compute each node's lag behind the first node to observe a transaction, for set-code and other types.

    Only transactions observed by at least two nodes are included. Each window partition has one row per observing node.
    """
    tx_window = Window.partitionBy("tx_hash")
    micros = col("micros")
    frequency = col("frequency")
    keys = ["node_id", "is_set_code"]
    frequencies = (
        get_valid_observations(transactions)
        .groupBy(*_NODE_TX_KEY)
        .agg(
            unix_micros(F.min("snapshot_timestamp")).alias("arrival"),
            bool_or("is_eip7702").alias("set_code"),
        )
        .select(
            "node_id",
            bool_or("set_code").over(tx_window).eqNullSafe(True).alias("is_set_code"),
            (col("arrival") - F.min("arrival").over(tx_window)).alias("micros"),
            count("*").over(tx_window).alias("nodes"),
        )
        .filter(col("nodes") > 1)
        .groupBy(*keys, micros)
        .agg(count("*").alias("frequency"))
    )
    return (
        with_cumulative_frequency(frequencies, keys, "micros")
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("shared_txs"),
            F.sum(when(micros == 0, frequency).otherwise(0)).alias("seen_first"),
            *(
                percentile(micros / MICROS_PER_SECOND, percent).alias(
                    f"lag_seconds_p{percent}"
                )
                for percent in (50, 95)
            ),
        )
    )


def aggregate_hourly_sizes(snapshots: DataFrame) -> DataFrame:
    """Aggregate reported pool size and set-code load per node and hour.

    Empty snapshots are counted but excluded from the other statistics.
    """

    def null_if_pool_empty(name: str) -> Column:
        return when(has_pool_transactions(), col(name))

    return (
        snapshots.filter(col("snapshot_timestamp").isNotNull())
        .groupBy(
            "node_id", period_start("snapshot_timestamp", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("snapshots"),
            count_if(~has_pool_transactions()).alias("empty_snapshots"),
            F.min(null_if_pool_empty("pending_count")).alias("min_pending"),
            avg(null_if_pool_empty("pending_count")).alias("mean_pending"),
            F.max(null_if_pool_empty("pending_count")).alias("max_pending"),
            avg(null_if_pool_empty("queued_count")).alias("mean_queued"),
            avg(null_if_pool_empty("type4_tx_count")).alias("mean_type4"),
            F.max(null_if_pool_empty("type4_tx_count")).alias("max_type4"),
        )
    )


def _aggregate_hourly_observations(transactions: DataFrame) -> DataFrame:
    """Collect the ``seen``, ``pending`` and ``queued`` timestamp sets per transaction, node and hour."""
    ts = col("snapshot_timestamp")
    return (
        get_valid_observations(transactions)
        .groupBy(*_NODE_TX_KEY, period_number(ts, HOUR))
        .agg(
            F.min("tx_type").alias("tx_type"),
            F.min("from_address").alias("from_address"),
            collect_set(ts).alias("seen"),
            *(
                collect_set(when(col("pool_status") == status, ts)).alias(status)
                for status in POOL_STATUSES
            ),
        )
    )


def _aggregate_hourly_polls(hourly: DataFrame) -> DataFrame:
    """Collect sorted, distinct ``seen`` timestamps per node and hour into ``polls``, then append the next poll."""
    timestamps = hourly.select(
        "node_id", "hour", explode_outer("seen").alias("instant")
    )
    polls = timestamps.groupBy("node_id", "hour").agg(
        sort_array(collect_set("instant")).alias("polls")
    )
    next_poll = lead(col("polls")[0]).over(
        Window.partitionBy("node_id").orderBy("hour")
    )
    return polls.withColumn("polls", array_append("polls", next_poll))


def _with_runs(hours: DataFrame) -> DataFrame:
    """Split the sorted observations in ``seen`` into ``runs`` of consecutive snapshots."""
    observations = col("seen")
    start_indices = col("starts")

    def is_run_start(index: Column) -> Column:
        return ~get(observations, index - 1)["next"].eqNullSafe(
            observations[index]["at"]
        )

    def build_run(start: Column, run_index: Column) -> Column:
        stop = coalesce(get(start_indices, run_index + 1), size(observations))
        return struct(
            observations[start]["at"].alias("first_seen"),
            observations[stop - 1]["at"].alias("last_seen"),
            (stop - start).alias("snapshots"),
            observations[stop - 1]["next"].alias("gone_at"),
        )

    hours = hours.withColumn(
        "starts", F.filter(sequence(lit(0), size(observations) - 1), is_run_start)
    )
    return hours.withColumn("runs", transform(start_indices, build_run))
