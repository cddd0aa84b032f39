"""Node memory usage over time. Every function takes the memory series, with one sample per node and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    try_subtract,
    unix_seconds,
    when,
)

from nodelens.functions.statistics import slope_over_time
from nodelens.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from nodelens.operators.ordered import with_lookback, with_previous, with_run_number
from nodelens.operators.transactions import SNAPSHOT_KEY


def compute_sample_deltas(series: DataFrame) -> DataFrame:
    """Compute allocation and garbage collection deltas between consecutive samples, and flag restarts."""
    previous = col("previous")
    elapsed = unix_seconds("sampled_at") - unix_seconds("previous.sampled_at")
    is_restart = coalesce(col("num_gc") < previous["num_gc"], lit(False))
    gc_cycles = when(~is_restart, try_subtract("num_gc", previous["num_gc"]))
    return with_previous(
        series, ["node_id"], ["sampled_at"], period_number("sampled_at", HOUR)
    ).select(
        "node_id",
        "sampled_at",
        "alloc_bytes",
        elapsed.alias("elapsed_seconds"),
        try_subtract("alloc_bytes", previous["alloc_bytes"]).alias("alloc_change"),
        is_restart.alias("restarted"),
        gc_cycles.alias("gc_cycles"),
        (gc_cycles.cast("double") * MINUTE / elapsed).alias("gc_per_minute"),
    )


def compute_hourly_profile(series: DataFrame) -> DataFrame:
    """Compute mean, p95 and peak allocation per node and hour.

    Timestamps have one-second precision, so each group collects and sorts at most 3,600 values.
    """
    p95_position = ceil(count("*") * 95 / 100).cast("int")
    return series.groupBy(
        "node_id", period_start("sampled_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("samples"),
        avg("alloc_bytes").alias("mean_alloc_bytes"),
        element_at(sort_array(collect_list("alloc_bytes")), p95_position).alias(
            "p95_alloc_bytes"
        ),
        F.max("alloc_bytes").alias("peak_alloc_bytes"),
        max_by("sampled_at", struct("alloc_bytes", -unix_seconds("sampled_at"))).alias(
            "peak_at"
        ),
        max_by("sys_bytes", "sampled_at").alias("last_sys_bytes"),
    )


def compute_growth_per_run(series: DataFrame) -> DataFrame:
    """Compute the least-squares allocation growth rate per node and run to help detect memory leaks.

    A decrease in the garbage collection counter indicates a restart and begins a new run.
    """

    def is_restart(previous: Column, current: Column) -> Column:
        return current["num_gc"] < previous["num_gc"]

    return (
        with_run_number(
            series,
            ["node_id"],
            ["sampled_at"],
            period_number("sampled_at", HOUR),
            is_restart,
        )
        .groupBy("node_id", col("run_no").cast("int").alias("run_no"))
        .agg(
            F.min("sampled_at").alias("first_sample"),
            F.max("sampled_at").alias("last_sample"),
            count("*").alias("samples"),
            F.max("sys_bytes").alias("peak_sys_bytes"),
            (slope_over_time(col("alloc_bytes"), col("sampled_at")) * HOUR).alias(
                "alloc_bytes_per_hour"
            ),
        )
    )


def join_memory_asof(
    summaries: DataFrame, series: DataFrame, max_age_seconds: int = 60
) -> DataFrame:
    """Left as-of join each pool snapshot to the node's latest memory sample, at most ``max_age_seconds`` old.

    The inputs are unioned and sorted by time within each node and hour, then samples are forward-filled.
    """
    snapshots = (
        summaries.filter(col("snapshot_timestamp").isNotNull())
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("pending_count").alias("pending_count"))
        .withColumns({"at": col("snapshot_timestamp"), "is_snapshot": lit(True)})
    )
    samples = series.select(
        "node_id",
        col("sampled_at").alias("at"),
        lit(False).alias("is_snapshot"),
        struct("sampled_at", "alloc_bytes", "sys_bytes").alias("sample"),
    )
    asof_window = Window.partitionBy("node_id", "hour").orderBy("at", "is_snapshot")
    return (
        with_lookback(
            snapshots.unionByName(samples, allowMissingColumns=True),
            "at",
            max_age_seconds,
        )
        .withColumn("sample", last("sample", ignorenulls=True).over(asof_window))
        .filter(col("is_snapshot") & ~col("is_copy"))
        .withColumn(
            "sample",
            when(
                seconds_between("sample.sampled_at", "at") <= max_age_seconds,
                col("sample"),
            ),
        )
        .select(*SNAPSHOT_KEY, "pending_count", "sample.*")
    )
