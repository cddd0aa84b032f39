import json

import pytest

from nodelens import cli
from nodelens.schemas import (
    GETH_METRICS,
    GETH_METRICS_SUMMARY,
    MEMPOOL_TABLES,
    MEMSTATS,
)
from nodelens.sources.tables import read_table
from tests.compare import collect_rows
from tests.samples import DUMP_LINES, MEMORY_LOGS, TRACE_LOGS, write_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def dumps(tmp_path):
    return write_files(tmp_path / "dumps", {"2025-05-04.log": DUMP_LINES})


@pytest.fixture
def logs(tmp_path):
    return write_files(tmp_path / "logs", TRACE_LOGS | MEMORY_LOGS)


def test_refresh_is_idempotent_and_tables_are_queryable(run, dumps, logs, tmp_path):
    first_counts, second_counts = (
        json.loads(run("refresh", dumps, logs, tmp_path / "tables"))["counts"]
        for _ in range(2)
    )
    assert first_counts == second_counts
    assert [
        first_counts[name]
        for name in ("transactions", "geth_metrics_summary", "memstats")
    ] == [4, 5, 3]
    output = run(
        "sql",
        tmp_path / "tables",
        "SELECT tx_hash, authorization_count FROM transactions WHERE is_eip7702",
    )
    assert "0x01" in output and "0x03" in output and "0x02" not in output


def test_shred_and_convert(run, dumps, tmp_path):
    run("shred", dumps, tmp_path / "txs", tmp_path / "summaries", "--node", 8)
    run("convert", tmp_path / "txs", tmp_path / "summaries", tmp_path)
    assert "|8|4|" in run(
        "sql", tmp_path, "SELECT node_id n, count(*) c FROM snapshots GROUP BY 1"
    ).replace(" ", "")


def test_sql_raises_on_missing_directory(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("sql", tmp_path / "typo", "SELECT * FROM snapshots")


@pytest.mark.parametrize(
    "job, files, tables, rows",
    [
        ("mempool", {"dump": DUMP_LINES}, MEMPOOL_TABLES, [20, 10, 20]),
        ("traces", TRACE_LOGS, (GETH_METRICS, GETH_METRICS_SUMMARY), [18, 5]),
        ("memory", MEMORY_LOGS, (MEMSTATS,), [3]),
    ],
)
def test_streaming_and_batch_jobs_read_same_files(
    spark, run, tmp_path, job, files, tables, rows
):
    for path_template in ("{}", "{}:1", "{}.bz2", "old/{}", "copy=1/{}"):
        source_dir = write_files(
            tmp_path / "in",
            {path_template.format(name): lines for name, lines in files.items()},
        )
    run(job, source_dir, tmp_path / "batch")
    run(f"watch-{job}", source_dir, tmp_path / "stream", tmp_path / "checkpoint")
    batch_rows, stream_rows = (
        [collect_rows(read_table(spark, f"{tmp_path}/{mode}", t)) for t in tables]
        for mode in ("batch", "stream")
    )
    assert batch_rows == stream_rows and list(map(len, stream_rows)) == rows
    output = run(
        "sql", tmp_path / "stream", f"SELECT count(*) n FROM {tables[-1].name}"
    )
    assert f"|{rows[-1]}|" in output.replace(" ", "")


def test_report_requires_only_its_input_tables(run, logs, tmp_path):
    run("traces", logs, tmp_path / "tables")
    assert "invalidation_nonce_low" in run(
        "report", "top_invalidation_reasons", tmp_path / "tables"
    )
    with pytest.raises(FileNotFoundError, match="transactions"):
        run("report", "pool_churn", tmp_path / "tables")


def test_named_query_writes_parquet_output(spark, run, data_dir, tmp_path):
    run("query", "reason_rule_coverage", data_dir, "--output", tmp_path / "coverage")
    assert spark.read.parquet(str(tmp_path / "coverage")).count() == 20


@pytest.mark.parametrize(
    "command, feed",
    [("log-pool", "pool_captures"), ("log-memory", "memstats_responses")],
)
def test_every_capture_is_logged(spark, run, data_dir, tmp_path, command, feed):
    captures_path = f"{data_dir}/{feed}.parquet"
    (logged_count,) = json.loads(run(command, captures_path, tmp_path / "log"))[
        "counts"
    ].values()
    assert (
        logged_count
        == spark.read.parquet(captures_path).count()
        == spark.read.text(str(tmp_path / "log")).count()
    )
