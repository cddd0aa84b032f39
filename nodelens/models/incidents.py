"""Incident detection and likely-cause attribution using per-node baselines.

Each feed is aggregated into signals per node and minute. A signal's baseline is its median and
interquartile range on that node, which are robust to the incidents themselves. Outliers, failed polls,
restarts and feed gaps are flagged as anomalies, and anomalies close in time are grouped into one incident.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from nodelens.analytics.memory import compute_sample_deltas
from nodelens.analytics.rejections import count_events_per_minute
from nodelens.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from nodelens.operators.keyed import skew_join
from nodelens.operators.ordered import with_lookback, with_run_number
from nodelens.operators.transactions import has_pool_transactions
from nodelens.storage import checkpoint_df


class SignalCauses(NamedTuple):
    """Cause labels for a signal that is far above or, optionally, far below its baseline."""

    if_high: str
    if_low: str | None = None


SIGNALS = {
    "pending": SignalCauses("pool_surge", "pool_drain"),
    "queued": SignalCauses("queue_buildup"),
    "set_code": SignalCauses("set_code_wave"),
    "discards": SignalCauses("discard_burst"),
    "alloc_bytes": SignalCauses("memory_spike", "memory_drop"),
}

# Maps fault signals to causes. Faults are always anomalous and take precedence over other signals.
FAULT_CAUSES = {
    "restarts": "restart",
    "failed_polls": "poll_failure",
    "pool_silence": "pool_feed_silent",
    "memory_silence": "memory_feed_silent",
}

# Maps each polled feed's gap fault to the signal used as its heartbeat.
POLLED_FEEDS = {"pool_silence": "polls", "memory_silence": "alloc_bytes"}
# A feed with no rows for longer than this is considered disabled.
MAX_SILENCE_MINUTES = 60

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_MINUTE_KEY = ["node_id", "minute_start"]


def detect_incidents(
    snapshots: DataFrame,
    events: DataFrame,
    memory_series: DataFrame,
    min_score: float = 4.0,
    max_gap_minutes: int = 2,
) -> DataFrame:
    """Return one row per incident with its time range, the signals involved and its top-ranked anomaly.

    ``score`` is the absolute robust z-score against the baseline. ``likely_cause`` comes from a fault if
    one occurred, otherwise from the highest-scoring signal. ``top_metric`` is the most frequent
    discard reason in the incident's peak discard minute, if discards were anomalous.
    """
    readings = checkpoint_df(_build_signal_readings(snapshots, events, memory_series))
    anomalies = _detect_anomalies(
        readings.unionByName(_detect_feed_gaps(readings), allowMissingColumns=True),
        min_score,
    )
    ranked_anomaly = struct("is_fault", "score", "likely_cause", "observed", "normal")
    minutes = anomalies.groupBy(*_MINUTE_KEY).agg(
        F.max(ranked_anomaly).alias("leading"),
        F.max(
            when(col("top_metric").isNotNull(), struct("observed", "top_metric"))
        ).alias("discards"),
        collect_set("signal").alias("signals"),
    )

    def exceeds_max_gap(previous: Column, current: Column) -> Column:
        return (
            seconds_between(previous["minute_start"], current["minute_start"])
            > max_gap_minutes * MINUTE
        )

    return (
        with_run_number(
            minutes,
            ["node_id"],
            ["minute_start"],
            period_number("minute_start", HOUR),
            exceeds_max_gap,
        )
        .groupBy("node_id", col("run_no").alias("incident_no"))
        .agg(
            F.min("minute_start").alias("first_minute"),
            F.max("minute_start").alias("last_minute"),
            count("*").alias("unusual_minutes"),
            concat_ws(
                ",",
                *(
                    when(bool_or(array_contains("signals", name)), name)
                    for name in (*SIGNALS, *FAULT_CAUSES)
                ),
            ).alias("signals"),
            *(
                F.max("leading")[name].alias(name)
                for name in ("likely_cause", "score", "observed", "normal")
            ),
            F.max("discards")["top_metric"].alias("top_metric"),
        )
    )


def _build_signal_readings(
    snapshots: DataFrame, events: DataFrame, memory_series: DataFrame
) -> DataFrame:
    """Return ``node_id, minute_start, signal, observed`` rows, with ``top_metric`` also set for discards."""

    def aggregate_per_minute(
        df: DataFrame, time_col: str, **signals: Column
    ) -> DataFrame:
        grouped = df.groupBy(
            "node_id", period_start(time_col, MINUTE).alias("minute_start")
        )
        wide = grouped.agg(
            *(value.cast("double").alias(name) for name, value in signals.items())
        )
        return wide.unpivot(_MINUTE_KEY, list(signals), "signal", "observed").dropna()

    def avg_over_valid_polls(name: str) -> Column:
        return avg(when(has_pool_transactions(), col(name)))

    pool = aggregate_per_minute(
        snapshots,
        "snapshot_timestamp",
        polls=count("*"),
        pending=avg_over_valid_polls("pending_count"),
        queued=avg_over_valid_polls("queued_count"),
        set_code=avg_over_valid_polls("type4_tx_count"),
        # A single failed poll is routine, so only flag minutes with multiple failures and no successes.
        failed_polls=when(
            (count("*") > 1) & ~bool_or(has_pool_transactions()), count("*")
        ),
    )
    memory = aggregate_per_minute(
        compute_sample_deltas(memory_series),
        "sampled_at",
        alloc_bytes=avg("alloc_bytes"),
        restarts=nullifzero(count_if("restarted")),
    )
    discards = (
        count_events_per_minute(events, "metric_name")
        .groupBy(*_MINUTE_KEY)
        .agg(
            lit("discards").alias("signal"),
            F.sum("event_count").cast("double").alias("observed"),
            F.min(struct(-col("event_count"), "metric_name"))["metric_name"].alias(
                "top_metric"
            ),
        )
    )
    return pool.unionByName(memory).unionByName(discards, allowMissingColumns=True)


def _detect_feed_gaps(readings: DataFrame) -> DataFrame:
    """Find minutes where a node has data but a previously active feed has none. ``observed`` is the gap in minutes."""
    minute = period_number("minute_start", MINUTE)
    window = Window.partitionBy("node_id", "hour").orderBy("minute_start")
    active_signals = readings.groupBy(*_MINUTE_KEY).agg(
        collect_set("signal").alias("signals")
    )
    gap_minutes = {
        fault: (
            minute - F.max(when(array_contains("signals", signal), minute)).over(window)
        ).cast("double")
        for fault, signal in POLLED_FEEDS.items()
    }
    return (
        with_lookback(active_signals, "minute_start", MAX_SILENCE_MINUTES * MINUTE)
        .withColumns(gap_minutes)
        .filter(~col("is_copy"))
        .unpivot(_MINUTE_KEY, list(POLLED_FEEDS), "signal", "observed")
        .filter(col("observed").between(1, MAX_SILENCE_MINUTES))
    )


def _detect_anomalies(readings: DataFrame, min_score: float) -> DataFrame:
    signal = col("signal")
    observed = col("observed")
    baseline = col("normal")
    quartiles = percentile_approx(observed, [0.25, 0.5, 0.75])
    # A constant signal has zero IQR, so use Poisson noise and 5% of the median as lower bounds on the spread.
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR,
        sqrt(F.abs(quartiles[1]) + 1),
        quartiles[1] / 20,
    )
    baselines = (
        readings.filter(signal.isin(*SIGNALS))
        .groupBy("node_id", signal)
        .agg(quartiles[1].alias("normal"), spread.alias("spread"))
    )
    deviations = (
        when(
            signal == name,
            when(observed > baseline, causes.if_high).otherwise(causes.if_low),
        )
        for name, causes in SIGNALS.items()
    )
    faults = (when(signal == name, cause) for name, cause in FAULT_CAUSES.items())
    return (
        skew_join(readings, baselines, ["node_id", "signal"], "left")
        .withColumns(
            {
                "score": F.abs(observed - baseline) / col("spread"),
                "is_fault": signal.isin(*FAULT_CAUSES),
            }
        )
        .withColumn(
            "likely_cause",
            coalesce(*faults, when(col("score") >= min_score, coalesce(*deviations))),
        )
        .filter(col("likely_cause").isNotNull())
    )
