"""Analytics that combine the pool, trace and memory feeds per node and minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_list,
    conv,
    count_if,
    create_map,
    explode,
    first,
    inline,
    left,
    length,
    lit,
    posexplode,
    regr_count,
    rpad,
    struct,
    when,
)

from nodelens.functions.statistics import correlation
from nodelens.functions.times import MINUTE, period_number, period_start
from nodelens.operators.ordered import with_lookback
from nodelens.operators.traces import (
    summary_to_events,
    filter_valid_timestamps,
    count_events,
)
from nodelens.operators.transactions import has_pool_transactions

# Timeline columns to correlate with memory usage.
LOAD_MEASURES = ("mean_pending", "mean_type4", "pool_events")


def build_minute_timeline(
    snapshots: DataFrame, events: DataFrame, memory_series: DataFrame
) -> DataFrame:
    """Aggregate pool size, set-code load, discards and memory for each node and minute present in any feed.

    The feeds are unioned and aggregated once, rather than aggregated separately and joined.
    """

    def normalize_feed(
        df: DataFrame, feed: str, time_col: str, *value_cols: str
    ) -> DataFrame:
        minute = period_start(time_col, MINUTE).alias("minute_start")
        return df.select("node_id", minute, lit(feed).alias("feed"), *value_cols)

    def count_feed_rows(feed: str) -> Column:
        return count_if(col("feed") == feed)

    count_cols = [name for name in events.columns if name == "event_count"]
    valid_snapshots = snapshots.filter(
        col("snapshot_timestamp").isNotNull() & has_pool_transactions()
    )
    return (
        normalize_feed(
            valid_snapshots,
            "pool",
            "snapshot_timestamp",
            "pending_count",
            "queued_count",
            "type4_tx_count",
        )
        .unionByName(
            normalize_feed(
                filter_valid_timestamps(events), "trace", "event_time", *count_cols
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            normalize_feed(memory_series, "memory", "sampled_at", "alloc_bytes"),
            allowMissingColumns=True,
        )
        .groupBy("node_id", "minute_start")
        .agg(
            count_feed_rows("pool").alias("snapshots"),
            avg("pending_count").alias("mean_pending"),
            avg("queued_count").alias("mean_queued"),
            avg("type4_tx_count").alias("mean_type4"),
            count_events(events, col("feed") == "trace").alias("pool_events"),
            count_feed_rows("memory").alias("samples"),
            avg("alloc_bytes").alias("mean_alloc_bytes"),
        )
    )


def compute_discard_rates_by_load(
    snapshots: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute each discard reason's rate per set-code load band and its ratio to that reason's overall rate.

    Takes the stored ``snapshots`` and ``geth_metrics_summary`` tables and uses only node-minutes present in both.
    A minute's load is its maximum set-code count, and its band is that load rounded down to a power of two,
    or 0 for no load. The windows only process one row per band and metric.
    """
    load = F.max("type4_tx_count")
    events = col("events")
    band_minutes = col("band_minutes")
    band = conv(
        rpad(left(F.bin(load), lit(1)), length(F.bin(load)), lit("0")), 2, 10
    ).cast("bigint")
    load_bands = (
        snapshots.filter(has_pool_transactions())
        .groupBy(
            "node_id", period_start("snapshot_timestamp", MINUTE).alias("event_time")
        )
        .agg(band.alias("load_band"))
    )
    # Add a null-metric sentinel to each minute to count the minutes per band in the same pass.
    sentinel = struct(
        lit(None).cast("string").alias("metric_name"),
        lit(1).cast("bigint").alias("event_count"),
    )
    counts = array_append(collect_list(struct("metric_name", "event_count")), sentinel)
    minutes = F.sum(when(col("metric_name").isNull(), events))
    baseline_rate = F.sum(events).over(
        Window.partitionBy("metric_name")
    ) / minutes.over(Window.partitionBy())
    return (
        summary_to_events(summary, rules=())
        .groupBy("node_id", "event_time")
        .agg(counts.alias("counts"))
        .join(load_bands, ["node_id", "event_time"])
        .select("load_band", inline("counts"))
        .groupBy("load_band", "metric_name")
        .agg(F.sum("event_count").alias("events"))
        .withColumns(
            {
                "band_minutes": minutes.over(Window.partitionBy("load_band")),
                "usual_rate": baseline_rate,
            }
        )
        .filter(col("metric_name").isNotNull())
        .select(
            "load_band",
            "metric_name",
            band_minutes,
            events,
            (events / band_minutes).alias("events_per_minute"),
            (events / band_minutes / col("usual_rate")).alias("rate_ratio"),
        )
    )


def compute_memory_correlations(
    timeline: DataFrame, max_lag_minutes: int = 5
) -> DataFrame:
    """Compute the correlation between lagged load and memory usage per node, load measure and lag.

    The correlation is null if there are fewer than three pairs or either series is constant.
    """
    window = Window.partitionBy("node_id", "hour").orderBy("minute")
    load_map = create_map(
        *(
            item
            for name in LOAD_MEASURES
            for item in (lit(name), col(name).cast("double"))
        )
    )
    lagged_loads = [
        first("loads").over(window.rangeBetween(-lag, -lag))
        for lag in range(max_lag_minutes + 1)
    ]
    load = col("load")
    memory = col("mean_alloc_bytes")
    return (
        with_lookback(timeline, "minute_start", max_lag_minutes * MINUTE)
        .withColumns(
            {"minute": period_number("minute_start", MINUTE), "loads": load_map}
        )
        .withColumn("earlier", array(*lagged_loads))
        .filter(~col("is_copy"))
        .select(
            "node_id",
            "mean_alloc_bytes",
            posexplode("earlier").alias("lag_minutes", "loads"),
        )
        .withColumn("driver", explode(lit(list(LOAD_MEASURES))))
        .withColumn("load", col("loads")[col("driver")])
        .groupBy("node_id", "driver", "lag_minutes")
        .agg(
            regr_count(memory, load).alias("pairs"),
            correlation(load, memory).alias("correlation"),
        )
    )
