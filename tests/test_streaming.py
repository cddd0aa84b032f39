import os
from datetime import datetime, timezone
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nodelens.operators.captures import summarize_daily_logs, parse_pool_polls
from nodelens.operators.traces import pool_events
from nodelens.plans.mempool_load import load_dumps
from nodelens.plans.shred import read_issues
from nodelens.schemas import (
    GETH_METRICS,
    GETH_METRICS_SUMMARY,
    LINE_ISSUES,
    MEMPOOL_TABLES,
    MEMSTATS,
    SNAPSHOTS,
)
from nodelens.sources import runs
from nodelens.sources.logs import read_lines
from nodelens.sources.tables import read_table
from nodelens.storage import create_file
from nodelens.streaming import memory, mempool, sinks, traces
from nodelens.streaming.sources import stream_feed, stream_lines, stream_whole_files
from tests.compare import collect_rows
from tests.samples import DUMP_LINES, MEMORY_LOGS, MEMORY_SAMPLES, write_files


class StreamHarness:
    """Manage a stream's input, output and checkpoint directories. Each run restarts from the checkpoint."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.landing, self.target, self.checkpoint = (
            str(base_dir / name) for name in ("in", "out", "checkpoint")
        )

    def land(self, files):
        write_files(self.folder / "in", files)

    def land_rows(self, rows, schema):
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.landing}-rows")
        return stream_feed(self.spark, f"{self.landing}-rows", schema)

    def events(self):
        return pool_events(stream_lines(self.spark, f"{self.landing}/*"))

    def run(self, start_query, *streams, **options):
        start_query(
            *streams, self.target, self.checkpoint, **options
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the latest commit to simulate a crash after the batch was written, forcing a replay."""
        commit_file = max((self.folder / "checkpoint/commits").glob("[0-9]*"))
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        commit_file.unlink()

    def stored(self, table, *columns):
        return collect_rows(read_table(self.spark, self.target, table), *columns)

    def emitted(self, stream_df, mode):
        rows = []
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: rows.extend(collect_rows(batch_df))
        )
        sinks.start(writer, self.checkpoint, None).awaitTermination()
        return rows


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_discard_log_line(timestamp):
    return f"TRACE[{timestamp}] Discarding freshly underpriced transaction"


def make_utc_timestamp(day, *time_parts):
    return datetime(2025, 5, day, *time_parts, tzinfo=timezone.utc)


def test_mempool_tables_match_batch_job_after_replay(spark, site):
    for name in ("a.log", "b.log.gz"):
        site.land({name: DUMP_LINES})
        site.run(mempool.start_mempool_tables, stream_lines(spark, site.landing))
    site.forget_last_commit()
    site.run(mempool.start_mempool_tables, stream_lines(spark, site.landing))

    report = load_dumps(spark, site.landing, f"{site.target}-batch")
    for table in MEMPOOL_TABLES:
        assert site.stored(table) == collect_rows(
            read_table(spark, f"{site.target}-batch", table)
        )
    assert (
        site.stored(LINE_ISSUES) == collect_rows(read_issues(spark, report))
        and report.counts["issues"] == 8
    )


def test_pool_log_accepts_late_captures_and_is_idempotent_on_replay(spark, site):
    schema = "node_id bigint, captured_at timestamp, status_json string, content_json string, error_text string"
    for days in ((4, 5), (4,)):
        captures_df = site.land_rows(
            [
                (1, make_utc_timestamp(day), '{"pending": 3, "queued": 0}', "{}", None)
                for day in days
            ],
            schema,
        )
        site.run(mempool.start_pool_log, captures_df)
    site.forget_last_commit()
    site.run(mempool.start_pool_log, captures_df)
    totals_df = summarize_daily_logs(parse_pool_polls(read_lines(spark, site.target)))
    assert collect_rows(
        totals_df.selectExpr("day(log_date)", "records", "pending_total")
    ) == [(4, 2, 6), (5, 1, 3)]


def test_late_observation_updates_first_seen_and_preserves_status(site):
    schema = "tx_hash string, snapshot_timestamp timestamp, pool_status string, is_eip7702 boolean"
    batches = (
        [
            ("0x1", make_utc_timestamp(5), "queued", None),
            ("0x1", make_utc_timestamp(5), None, None),
            ("0x2", make_utc_timestamp(3), None, None),
        ],
        [
            ("0x1", make_utc_timestamp(4), "pending", True),
            (None, make_utc_timestamp(4), "pending", True),
        ],
    )
    for batch in batches:
        stream_df = site.land_rows(batch, schema).selectExpr(
            "*", "'0xa' from_address", "'0xb' to_address"
        )
        site.run(mempool.start_registry, stream_df)
    assert site.stored(mempool.REGISTRY) == [
        ("0x1", datetime(2025, 5, 4), datetime(2025, 5, 5), 3, "queued", True),
        ("0x2", datetime(2025, 5, 3), datetime(2025, 5, 3), 1, None, False),
    ]


def test_counts_accumulate_without_rewriting_earlier_batches(site):
    site.land(
        {
            "a/geth.log": [
                make_discard_log_line("05-04|10:00:00.000"),
                make_discard_log_line("02-30|10:00:00.000"),
            ]
        }
    )
    site.run(traces.start_trace_metrics, site.events())
    first_batch_files = sorted(site.folder.glob("out/geth_metrics/run=L0-0/*"))
    site.land({"b/geth.log": [make_discard_log_line("05-04|10:00:59.000")]})
    os.utime(site.folder / "in/b/geth.log", (10**9, 10**9))
    site.run(traces.start_trace_metrics, site.events())
    site.forget_last_commit()
    site.run(traces.start_trace_metrics, site.events())

    assert site.stored(GETH_METRICS, "timestamp", "count") == [
        ("2025-02-30 10:00", 1),
        ("2025-05-04 10:00", 2),
    ]
    assert first_batch_files and first_batch_files == sorted(
        site.folder.glob("out/geth_metrics/run=L0-0/*")
    )


def test_running_stream_ingests_new_files(site):
    site.land({"a/geth.log": ["no event in this file"]})
    query = traces.start_trace_metrics(
        site.events(), site.target, site.checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert site.stored(GETH_METRICS) == []
        write_files(
            site.folder / "b",
            {"geth.log": [make_discard_log_line("05-04|10:00:00.000")]},
        )
        os.link(site.folder / "b/geth.log", site.folder / "in/a/geth.log.1")
        # Wait twice: the first call may return after a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
        assert site.stored(GETH_METRICS, "count") == [(1,)]
    finally:
        query.stop()


@pytest.mark.parametrize("is_recorded", [False, True])
def test_recovers_from_failure_during_compaction(site, monkeypatch, is_recorded):
    def inject_failure(*args):
        if is_recorded:
            create_file(*args)
        raise OSError("made-up failure")

    monkeypatch.setattr(runs, "FAN_IN", 2)
    site.land({"a/geth.log": [make_discard_log_line("05-04|10:00:00.000")]})
    site.run(traces.start_trace_metrics, site.events())
    site.land({"b/geth.log": [make_discard_log_line("05-04|10:00:01.000")]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "create_file", inject_failure)
        site.run(traces.start_trace_metrics, site.events())
    assert site.stored(GETH_METRICS, "count") == [(1 + is_recorded,)]
    site.run(traces.start_trace_metrics, site.events())
    assert (
        site.stored(GETH_METRICS, "count")
        == site.stored(GETH_METRICS_SUMMARY, "total_count")
        == [(2,)]
    )
    assert collect_rows(
        site.spark.read.parquet(GETH_METRICS.path(site.target)), "count"
    ) == [(2,)]


def test_store_batch_bounds_write_amplification_and_file_count(
    spark, site, monkeypatch
):
    def count_rows_by_file():
        return {
            file: pq.read_metadata(file).num_rows
            for file in site.folder.glob("out/**/*.parquet")
        }

    read_runs_spy = Mock(wraps=sinks.read_runs)
    monkeypatch.setattr(sinks, "read_runs", read_runs_spy)
    batch_df = spark.sql(
        "VALUES (1, timestamp_seconds(0), 5, 0, 2, 'f', date '1970-01-01')"
    ).toDF(*SNAPSHOTS.columns)
    for batch_count in range(1, 31):
        before = count_rows_by_file()
        read_runs_spy.reset_mock()
        sinks.store_batch(batch_df, site.target, SNAPSHOTS, batch_count - 1)
        after, should_compact = count_rows_by_file(), batch_count % runs.FAN_IN == 0
        assert sum(after[file] for file in after.keys() - before.keys()) == (
            runs.FAN_IN if should_compact else 1
        )
        assert read_runs_spy.called == should_compact and len(after) <= 9
    assert site.stored(SNAPSHOTS, "type4_tx_count") == [(60,)] * 30
    with pytest.raises(RuntimeError, match="holds 30 batches"):
        sinks.store_batch(batch_df, site.target, SNAPSHOTS, 0)


def test_each_batch_adds_one_run_and_replaces_only_latest_runs():
    for batch_count in range(5000):
        before, (*retained_runs, new_run) = runs.get_active_runs(
            batch_count
        ), runs.get_active_runs(batch_count + 1)
        assert (
            retained_runs == before[: len(retained_runs)]
            and new_run not in before
            and len(before) <= 21 + batch_count // 512
        )


def test_late_event_merges_two_short_sessions_into_a_burst(spark, site):
    site.land(
        {
            "a/geth.log": [
                make_discard_log_line("05-04|23:59:50.000"),
                make_discard_log_line("05-05|00:00:10.000"),
            ]
            * 5
        }
    )
    site.run(traces.start_burst_tracking, site.events())
    assert traces.read_current_bursts(spark, site.target).isEmpty()
    site.land(
        {
            "b/geth.log": [
                make_discard_log_line("05-05|00:00:00.000"),
                make_discard_log_line("05-05|00:00:20.001"),
            ]
        }
    )
    site.run(traces.start_burst_tracking, site.events())
    assert collect_rows(traces.read_current_bursts(spark, site.target)) == [
        (
            0,
            "mempool_underpriced",
            datetime(2025, 5, 4, 23, 59, 50),
            datetime(2025, 5, 5, 0, 0, 10),
            11,
        )
    ]


def test_windowed_counts_update_open_windows_and_drop_events_behind_watermark(site):
    site.land(
        {
            "a/geth.log": [
                make_discard_log_line("05-04|10:00:00.000"),
                make_discard_log_line("05-04|12:00:00.000"),
            ]
        }
    )
    assert (
        len(site.emitted(traces.windowed_counts(site.events(), "10 minutes"), "update"))
        == 2
    )
    site.land(
        {
            "b/geth.log": [
                make_discard_log_line("05-04|10:00:01.000"),
                make_discard_log_line("05-04|12:00:01.000"),
            ]
        }
    )
    assert site.emitted(
        traces.windowed_counts(site.events(), "10 minutes"), "update"
    ) == [(0, "2025-05-04 12:00", "mempool", "mempool_underpriced", 2, "geth.log")]


@pytest.mark.parametrize("descending", [False, True])
def test_memory_samples_match_batch_load_regardless_of_arrival_order(
    spark, site, descending
):
    for name in sorted(MEMORY_LOGS, reverse=descending):
        site.land({name: MEMORY_LOGS[name]})
        site.run(
            memory.start_memory_samples,
            stream_whole_files(spark, site.landing, "memstats"),
        )
    assert site.stored(MEMSTATS) == [(0, *sample) for sample in MEMORY_SAMPLES]


def test_deduplicate_samples_emits_each_timestamp_once(spark, site):
    timestamps = []
    for name in MEMORY_LOGS:
        site.land({name: MEMORY_LOGS[name]})
        samples_df = memory.deduplicate_samples(
            stream_whole_files(spark, site.landing, "memstats"), "1 hour"
        )
        timestamps += [row[1] for row in site.emitted(samples_df, "append")]
    assert timestamps == [sample[0] for sample in MEMORY_SAMPLES]


@pytest.mark.parametrize("lateness", [None, "2 days"])
def test_readings_are_joined_once_regardless_of_arrival_order(spark, site, lateness):
    def make_record(timestamp, alloc_bytes):
        return (
            f'{timestamp.isoformat()} {{"Alloc": {alloc_bytes}, "Sys": 0, "NumGC": 0}}'
        )

    batches = (
        (
            [make_utc_timestamp(4, 9, 59, 55)],
            [make_record(make_utc_timestamp(5, 10), 1)],
        ),
        (
            [
                make_utc_timestamp(4, 9, 59, 55),
                make_utc_timestamp(5, 10, 0, 10),
                make_utc_timestamp(5, 10, 0, 11),
            ],
            [
                make_record(make_utc_timestamp(4, 10, 0, 5), 2),
                make_record(make_utc_timestamp(5, 10), 1),
            ],
        ),
    )
    matched_rows = []
    for batch_id, (poll_times, records) in enumerate(batches):
        summaries_df = site.land_rows(
            [(0, ts) for ts in poll_times],
            "node_id bigint, snapshot_timestamp timestamp",
        )
        site.land({f"memstats.{batch_id}": records})
        files_df = stream_whole_files(spark, site.landing, "memstats")
        if lateness:
            matched_rows += site.emitted(
                memory.match_readings(summaries_df, files_df, lateness), "append"
            )
        else:
            site.run(memory.start_matching, summaries_df, files_df)
            matched_rows = site.stored(memory.MATCHED_READINGS)
    assert matched_rows == [
        (0, datetime(2025, 5, 4, 9, 59, 55), datetime(2025, 5, 4, 10, 0, 5), 2),
        (0, datetime(2025, 5, 5, 10, 0, 10), datetime(2025, 5, 5, 10), 1),
    ]


def count_completed_tasks(spark, query):
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}]
)
def test_task_count_does_not_scale_with_files_directories_or_shuffle_partitions(
    spark, tmp_path, settings
):
    session, file_count = spark.newSession(), 200
    settings = {
        **settings,
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    harness = StreamHarness(session, tmp_path)
    harness.land(
        {
            f"{i}/geth.log": [make_discard_log_line("05-04|10:00:01.001")]
            for i in range(file_count)
        }
    )
    query = traces.start_trace_metrics(
        harness.events(), harness.target, harness.checkpoint
    )
    query.awaitTermination()
    assert harness.stored(GETH_METRICS_SUMMARY, "total_count") == [(file_count,)]
    assert (
        0
        < count_completed_tasks(spark, query)
        < 60 + spark.sparkContext.defaultParallelism * 4
    )
    assert {key: session.conf.get(key) for key in settings} == settings


def test_stream_tracks_regular_files_once_and_reads_files_with_misleading_extensions(
    spark, site
):
    lines = [make_discard_log_line("05-04|10:00:01.001")]
    regular_names = ["geth.bz2.log", "geth.log", "geth.log.gz"]
    misleading_names = [
        "geth.bz2",
        "geth.1:2 ü.ZsTd",
        "geth.100%.lz4",
        "geth.Gz",
        "other.bz2",
    ]
    for names in (regular_names[:2], misleading_names, regular_names[2:]):
        site.land(dict.fromkeys(names, lines))
        actual = site.emitted(
            stream_lines(spark, site.landing, "geth.").select("file_name", "line_text"),
            "append",
        )
        assert sorted(actual) == sorted(
            (name, *lines) for name in names if name.startswith("geth.")
        )
    source_log_text = "".join(
        log.read_text("utf-8")
        for log in (site.folder / "checkpoint/sources").glob("*/[0-9]*")
    )
    assert [source_log_text.count(f'/{name}"') for name in regular_names] == [1, 1, 1]
