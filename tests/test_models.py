import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nodelens.models import queries
from nodelens.models.incidents import detect_incidents
from nodelens.models.lingering import predict_lingering
from nodelens.models.memory_cost import TARGET_COLUMN, FEATURE_COLUMNS, fit_memory_cost
from nodelens.models.segments import assign_segments
from nodelens.models.templates import mine_templates
from nodelens.sources.feeds import Feeds
from tests.compare import assert_same_rows, collect_rows, run_dependent_sql
from tests.samples import make_lines_df

NEW_YEAR_TIMESTAMP = "2026-01-01T00:00:00Z"


def test_memory_cost_matches_numpy_least_squares(spark, data_dir):
    statement = f"SELECT 1, {', '.join(FEATURE_COLUMNS)}, {TARGET_COLUMN} FROM node_minute_timeline"
    timeline_rows = run_dependent_sql("node_minute_timeline", statement, data_dir)
    train_data = np.array([row for row in timeline_rows if None not in row], float)
    coefficients, (rss,), *_ = np.linalg.lstsq(train_data[:, :-1], train_data[:, -1])
    model_rows = queries.memory_load_model(spark, data_dir).collect()
    assert [row.term for row in model_rows] == ["intercept", *FEATURE_COLUMNS]
    assert [row.coefficient for row in model_rows] == pytest.approx(
        coefficients, rel=1e-9
    )
    assert model_rows[0].train_rows == len(train_data)
    assert model_rows[0].r_squared == pytest.approx(
        1 - rss / len(train_data) / train_data[:, -1].var(), rel=1e-9
    )


@pytest.mark.parametrize(
    "rows, third_term, target",
    [
        (0, "id % 5", "id * id"),
        (4, "id % 2", "id * id"),
        (50, "id / 3 + id % 7", "id * id"),
        (50, "id % 5", "8"),
    ],
    ids=["no rows", "too few rows", "dependent terms", "constant target"],
)
def test_memory_cost_returns_nulls_for_degenerate_input(
    spark, rows, third_term, target
):
    timeline_df = (
        spark.range(rows)
        .selectExpr("id", "id % 7", third_term, "id % 3", target)
        .toDF(*FEATURE_COLUMNS, TARGET_COLUMN)
    )
    assert (
        collect_rows(
            fit_memory_cost(timeline_df), "coefficient", "train_rows", "r_squared"
        )
        == [(None, rows, None)] * 5
    )


def test_lingering_model_scores_every_transaction_after_cutoff(spark, feed_dir):
    statement = """SELECT node_id, tx_hash, observed_seconds > 60
                   FROM transaction_lifetimes WHERE year(first_seen) >= 2026"""
    predictions = collect_rows(queries.lingering_transaction_model(spark, feed_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        run_dependent_sql("transaction_lifetimes", statement, feed_dir),
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_lingering_model_meets_minimum_holdout_auc(spark, data_dir):
    predictions = collect_rows(
        queries.lingering_transaction_model(spark, data_dir), "lingered", "probability"
    )
    positives, negatives = (
        np.array([p for lingered, p in predictions if lingered is label])
        for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 100
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.75


def test_lingering_model_is_deterministic_and_does_not_leak_future_data(
    spark, data_dir
):
    transactions_df = Feeds(spark, data_dir).transactions
    first_seen_df = transactions_df.groupBy("node_id", "tx_hash").agg(
        F.min("snapshot_timestamp").alias("first_seen")
    )
    is_known_at_prediction = (col("first_seen") < lit(NEW_YEAR_TIMESTAMP)) | (
        col("first_seen") == col("snapshot_timestamp")
    )
    point_in_time_df = (
        transactions_df.join(first_seen_df, ["node_id", "tx_hash"])
        .filter(is_known_at_prediction)
        .repartition(5)
    )
    full_scores_df, point_in_time_scores_df = (
        predict_lingering(df, NEW_YEAR_TIMESTAMP).drop("lingered")
        for df in (transactions_df, point_in_time_df)
    )
    assert collect_rows(full_scores_df) == collect_rows(point_in_time_scores_df)


def test_lingering_model_predicts_one_half_without_training_rows(spark, awkward_dir):
    predictions_df = queries.lingering_transaction_model(
        spark, awkward_dir, train_before="2000-01-01T00:00:00Z"
    )
    assert set(collect_rows(predictions_df, "probability")) == {(0.5,)}


def test_sender_profiles_match_sql(spark, feed_dir):
    statement = """SELECT from_address, count(*), count(*) FILTER (tx_type = 4) / count(*),
                          avg(coalesce(gas, 0)), avg(calldata)
                   FROM distinct_transactions WHERE from_address IS NOT NULL GROUP BY ALL"""
    actual = collect_rows(queries.sender_segments(spark, feed_dir))
    assert_same_rows(
        [row[:-1] for row in actual],
        run_dependent_sql("distinct_transactions", statement, feed_dir),
    )
    assert {row[-1] for row in actual} <= set(range(5))


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    profiles = np.array(
        [row[1:] for row in collect_rows(queries.sender_segments(spark, data_dir))],
        float,
    )
    points, segments = np.column_stack(
        [profiles[:, 1], np.log1p(profiles[:, [0, 2, 3]])]
    ), profiles[:, 4].astype(int)
    points = (points - points.mean(0)) / points.std(0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(2).argmin(1)
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(1)
        return compute_squared_distances(labels).min(1).sum()

    assigned_distances = compute_squared_distances(segments)[
        np.arange(len(points)), segments
    ]
    assert (
        assigned_distances <= compute_squared_distances(segments).min(1)
    ).mean() >= 0.98
    assert assigned_distances.sum() <= 1.2 * min(map(compute_kmeans_inertia, range(50)))


@pytest.mark.parametrize("senders", [1, 7])
def test_identical_sender_profiles_share_a_segment(spark, senders):
    profiles_df = spark.range(senders).selectExpr(
        "1 txs", "0.1D set_code_share", "3D mean_gas", "0D mean_calldata_bytes"
    )
    assert collect_rows(assign_segments(profiles_df), "segment") == [(0,)] * senders


def test_template_mining_recovers_source_templates(spark):
    rng = random.Random(0)

    def make_random_word():
        return "".join(rng.choices("ghijklmnop", k=6))

    # Synthetic log messages.
    messages = [
        f"Peer {make_random_word()} left reason={make_random_word()} after {n}.5ms"
        for n in range(60)
    ]
    messages += [
        f'Discarding invalid transaction hash=0x{n:x} err="nonce too low"'
        for n in range(30)
    ]
    messages += [
        f'Discarding invalid transaction   hash=0x{n:x} err="nonce too high"'
        for n in range(2)
    ]
    lines = [
        *(f"TRACE[05-04|10:00:00.000] {message}" for message in messages),
        "panic: lost 3 EIP-7702 blocks",
        " ",
    ]
    assert collect_rows(
        mine_templates(make_lines_df(spark, lines)), "template", "lines", "pool_events"
    ) == [
        ('Discarding invalid transaction hash=<*> err="nonce too high"', 2, 2),
        ('Discarding invalid transaction hash=<*> err="nonce too low"', 30, 30),
        ("Peer <*> left reason=<*> after <*>", 60, 0),
        ("panic: lost <*> EIP-7702 blocks", 1, 0),
    ]


def test_templates_have_low_cardinality_and_cover_all_pool_events(spark, data_dir):
    templates = queries.trace_template_mining(spark, data_dir).collect()
    ((event_count,),) = run_dependent_sql(
        "stamped_lines", "SELECT count(kind) FROM stamped_lines", data_dir
    )
    assert sum(row.pool_events for row in templates) == event_count
    assert len(templates) < 0.03 * sum(row.lines for row in templates)


def test_detects_injected_incidents(spark):
    start = datetime(2025, 5, 4, tzinfo=timezone.utc)
    rng = random.Random(0)
    snapshots, events, samples = [], [], []
    for node_id, baseline_size in ((1, 100), (2, 900)):
        for minute in range(180):
            timestamps = [
                start + timedelta(minutes=minute, seconds=second) for second in (0, 30)
            ]
            injection_minute = minute if node_id == 1 else None
            pending = {59: 900, 60: 900, 61: 900, 150: 0}.get(
                injection_minute, baseline_size + rng.randrange(10)
            )
            gc_count = minute - 120 if node_id == 1 and minute >= 120 else minute
            snapshots += [
                (node_id, ts, pending, 0, 5)
                for ts in timestamps
                if injection_minute not in range(20, 25)
            ]
            if injection_minute not in range(173, 180):
                samples += [
                    (node_id, ts, 10**9 + rng.randrange(10**7), gc_count)
                    for ts in timestamps
                ]
            events += [(node_id, timestamps[0], "usual")] * rng.randint(3, 6)
            events += [(node_id, timestamps[0], "spam")] * 80 * (injection_minute == 90)
    count_columns = ["pending_count", "queued_count", "type4_tx_count"]
    incidents_df = detect_incidents(
        spark.createDataFrame(
            snapshots, ["node_id", "snapshot_timestamp", *count_columns]
        ),
        spark.createDataFrame(events, ["node_id", "event_time", "metric_name"]),
        spark.createDataFrame(
            samples, ["node_id", "sampled_at", "alloc_bytes", "num_gc"]
        ),
    )
    assert collect_rows(
        incidents_df,
        "node_id",
        "first_minute",
        "unusual_minutes",
        "likely_cause",
        "top_metric",
    ) == [
        (1, datetime(2025, 5, 4, 0, 20), 5, "pool_feed_silent", None),
        (1, datetime(2025, 5, 4, 0, 59), 3, "pool_surge", None),
        (1, datetime(2025, 5, 4, 1, 30), 1, "discard_burst", "spam"),
        (1, datetime(2025, 5, 4, 2, 0), 1, "restart", None),
        (1, datetime(2025, 5, 4, 2, 30), 1, "poll_failure", None),
        (1, datetime(2025, 5, 4, 2, 53), 7, "memory_feed_silent", None),
    ]


def test_incidents_do_not_overlap_within_a_node(spark, feed_dir, empty_dir):
    incidents = collect_rows(
        queries.node_incident_detection(spark, feed_dir),
        "node_id",
        "first_minute",
        "last_minute",
    )
    assert bool(incidents) == (feed_dir != empty_dir)
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(incidents, incidents[1:]))
