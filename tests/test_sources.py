import gzip
import re

import pytest

from nodelens.operators.memory import (
    RECORD_START_PATTERN,
    TIMESTAMP_DELIMITER,
    build_memory_samples,
)
from nodelens.operators.traces import pool_events
from nodelens.rules import DEFAULT_RULES, rules_from_table
from nodelens.schemas import TRANSACTIONS
from nodelens.session import get_target_parallelism, setting
from nodelens.sources.feeds import Feeds
from nodelens.sources.logs import LogFolders, read_lines, with_line_numbers
from nodelens.sources.shredded import (
    read_shredded_summaries,
    read_shredded_transactions,
)
from nodelens.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_lines_df, write_files

# Synthetic files; the invalid and unusual bytes are intentional.
SPOOL_FILES = {
    "geth ü+%20[1].log": b"o\xffne\r\n\ntwo\rthree\xe2\x80\xa8 ",
    "geth.log.gz": b"packed\xef\xbf\xbd\n",
    "geth.lock": b"",
    "Geth.log": b"other case",
    "geth-old/geth.log": b"nested",
    "copy=1/geth.log": b"nested like a partition",
}


def test_reads_lines_from_top_level_files_only(spark, tmp_path):
    logs = LogFolders(
        spark, write_files(tmp_path / "my logs", SPOOL_FILES), "geth", node_id=9
    )
    assert logs.file_count == 3
    uncompressed_rows = [
        (9, "geth ü+%20[1].log", line) for line in ("one", "", "two", "three\u2028 ")
    ]
    actual = collect_rows(logs.lines(), "node_id", "file_name", "line_text")
    assert_same_rows(actual, [*uncompressed_rows, (9, "geth.log.gz", "packed\ufffd")])


def test_reads_any_file_name_and_decompresses_only_gz(spark, tmp_path):
    names = [
        "geth-2025-05-04T10:00:00.log",
        "geth:1.gz",
        "geth.bz2",
        "geth.zst",
        "geth.GZIP",
        "geth.GZ",
        "geth.lz4",
    ]
    logs = LogFolders(
        spark,
        write_files(tmp_path, dict.fromkeys(names, b"\xc3\xbc\xff\r\n\nend\r")),
        "geth",
    )
    expected = [(name, line) for name in names for line in ("ü", "", "end")]
    assert_same_rows(collect_rows(logs.lines(), "file_name", "line_text"), expected)
    assert_same_rows(
        collect_rows(logs.whole_files()), [(0, name, "ü\r\n\nend\r") for name in names]
    )


def test_directories_at_different_depths_exclude_nested_files(spark, tmp_path):
    write_files(
        tmp_path, dict.fromkeys(("a/geth.1", "a/old/geth.2", "b/logs/geth.3"), ["line"])
    )
    logs = LogFolders(spark, [f"{tmp_path}/a/", f"file://{tmp_path}/b/*"], "geth")
    assert (logs.file_count, collect_rows(logs.lines(), "file_name")) == (
        2,
        [("geth.1",), ("geth.3",)],
    )


def test_whole_files_preserves_line_endings(spark, tmp_path):
    assert collect_rows(
        LogFolders(spark, write_files(tmp_path, SPOOL_FILES), "geth").whole_files()
    ) == [
        (0, "geth ü+%20[1].log", "one\r\n\ntwo\rthree\u2028 "),
        (0, "geth.log.gz", "packed\ufffd\n"),
    ]


def test_mirrored_file_paths_are_relative_to_node_partition(spark, tmp_path):
    mirror_dir = write_files(
        tmp_path / "2001-01-01",
        {f"node_id={n}/logs/geth.log": ["line"] for n in (-1, 2**40)},
    )
    lines_df = LogFolders(spark, f"{mirror_dir}/node_id=*/logs", "geth").lines()
    assert collect_rows(lines_df, "node_id", "file_path") == [
        (-1, "/logs/geth.log"),
        (2**40, "/logs/geth.log"),
    ]


def test_missing_directory_raises_and_empty_directory_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LogFolders(spark, [str(tmp_path), str(tmp_path / "missing")], "geth")
    logs = LogFolders(spark, str(tmp_path), "geth")
    assert (logs.file_count, logs.lines().count(), logs.whole_files().count()) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize("read", [LogFolders.lines, LogFolders.whole_files])
def test_truncated_gzip_file_raises(spark, tmp_path, read):
    # Synthetic gzip file, intentionally truncated.
    (tmp_path / "geth.log.gz").write_bytes(gzip.compress(bytes(range(256)) * 9)[:-40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read(LogFolders(spark, str(tmp_path), "geth")).collect()


def test_large_gzip_files_are_repartitioned_without_data_loss(spark, tmp_path):
    files = {
        "large.gz": [str(n // 2) for n in range(400)],
        "small.gz": ["x"],
        "deep/plain": ["y" * 500],
    }
    lines_df = read_lines(spark, write_files(tmp_path, files), large_file_bytes=100)
    expected = [
        (f"{tmp_path}/{name}", line)
        for name, content in files.items()
        for line in content
    ]
    assert_same_rows(collect_rows(lines_df, "file_path", "line_text"), expected)
    file_partitions_df = lines_df.selectExpr(
        "file_name", "spark_partition_id()"
    ).distinct()
    assert file_partitions_df.filter(
        "file_name = 'large.gz'"
    ).count() == get_target_parallelism(spark)


def test_line_numbers_are_consecutive_across_splits_and_chunks(spark, tmp_path):
    files = dict.fromkeys(
        ("plain", "packed.gz"), [str(line_no) for line_no in range(1, 3001)]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines_df = with_line_numbers(
            read_lines(spark, write_files(tmp_path, files), large_file_bytes=1000)
        )
        assert_same_rows(
            collect_rows(lines_df, "line_no", "line_text"),
            [(int(text), text) for text in files["plain"]] * 2,
        )


@pytest.mark.parametrize(
    "name, line_end",
    [("memstats.log", "\n "), ("memstats.log", ""), ("memstats.log.gz", "\n")],
)
def test_chunked_and_whole_file_reads_produce_same_samples(
    spark, tmp_path, name, line_end
):
    def make_record(index):
        """Build a synthetic record. Some intentionally have no separator, trailing junk, invalid bytes or a long key."""
        minute, second = divmod(index % 3500, 60)
        suffix = {
            0: "\r\n",
            1: "",
            2: "\nstray line\n",
            3: "2025-05-04T11:00:00+00:",
        }.get(index % 9, "\n")
        padding = "T" * 3000 if index == 1003 else ""
        body = f'{{\n"Alloc": {-index},\n"Sys": 1, "NumGC": 2, "{padding}": 0}}'
        text = f"2025-05-04T10:{minute:02}:{second:02}+00:00 {body}"
        return (
            re.sub("\r?\n", line_end, text + suffix)
            .encode()
            .replace(b"T10:1", b"\xffT1\xc30:1")
        )

    files = {
        name: b"".join([b"junk T", *map(make_record, range(4000))]),
        "memstats.0": make_record(4500),
    }
    logs = LogFolders(spark, write_files(tmp_path, files), "memstats")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        chunks_df = logs.parts(RECORD_START_PATTERN, TIMESTAMP_DELIMITER)
        assert (
            max(len(text) for (text,) in collect_rows(chunks_df, "file_text"))
            <= len(files[name]) / 4
        )
        samples = collect_rows(build_memory_samples(chunks_df))
    assert len(samples) > 2000 and samples == collect_rows(
        build_memory_samples(logs.whole_files())
    )


def test_reads_shredded_transactions_with_fixed_schema(spark, tmp_path):
    # Synthetic lines; the last is intentionally truncated.
    lines = [
        '{"hash": "0x1", "new": 1, "accessList": [{"a": 1}], "authorizationList": [{"chainId": "0x5"}]}',
        '{"hash": "0x2", "Gas": "0x1", "accessList": "none", "_pool_status": "queued"}',
        "",
        '{"hash": "0x3", "gas',
    ]
    df = read_shredded_transactions(
        spark, write_files(tmp_path, {"snapshot_date=2025-5-4/part.jsonl.gz": lines})
    )
    columns = [
        "folder_date",
        "tx_hash",
        "gas",
        "access_list",
        "authorization_list.chain_id",
        "pool_status",
    ]
    assert collect_rows(df, *columns) == [
        ("2025-5-4", "0x1", None, ['{"a":1}'], ["0x5"], None),
        ("2025-5-4", "0x2", None, None, None, "queued"),
        ("2025-5-4", None, None, None, None, None),
    ]


def test_empty_summary_count_is_parsed_as_null(spark, tmp_path):
    line = '{"snapshot_timestamp": "t", "pending_count": "", "queued_count": 4, "original_source_file": "f"}'
    summaries_df = read_shredded_summaries(
        spark, write_files(tmp_path, {"part.jsonl": [line]})
    )
    assert collect_rows(summaries_df) == [(0, None, "t", None, 4, "f")]


def test_missing_table_returns_empty_dataframe_with_schema(spark, tmp_path):
    df = read_table(spark, str(tmp_path), TRANSACTIONS)
    assert df.columns == list(TRANSACTIONS.columns) and df.isEmpty()


def test_default_rules_match_feed_rules(spark, data_dir):
    assert Feeds(spark, data_dir).rules == DEFAULT_RULES


def test_supports_large_rule_tables(spark):
    rules_df = spark.range(1001).selectExpr(
        "id rule_no", "'<' || id || '>' needle", "'reason_' || id metric_name"
    )
    lines_df = make_lines_df(
        spark, ["TRACE[05-04|10:00:00.000] Discarding invalid transaction <1000>"]
    )
    assert collect_rows(
        pool_events(lines_df, rules_from_table(rules_df)), "metric_name"
    ) == [("reason_1000",)]
