import gzip
import json
from datetime import date, datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import udf

from nodelens.audits.dumps import (
    audit_payloads,
    find_rejected_lines,
    flag_oversized_lines,
)
from nodelens.operators.dump_lines import SizeLimits
from nodelens.operators.dumps import (
    header_of,
    extract_line_issues,
    parse_lines,
    extract_transaction_json,
)
from nodelens.plans.capture_logs import append_pool_captures
from nodelens.plans.convert import convert_shredded
from nodelens.plans.inspection import count_partition_rows
from nodelens.plans.mempool_load import load_dump_lines, load_dumps
from nodelens.plans.shred import read_issues, shred_dumps, shred_lines
from nodelens.schemas import AUTHORIZATIONS, MEMPOOL_TABLES, SNAPSHOTS, TRANSACTIONS
from nodelens.sources.logs import read_lines
from nodelens.sources.shredded import (
    read_shredded_summaries,
    read_shredded_transactions,
)
from nodelens.sources.tables import read_table
from tests.compare import collect_rows
from tests.samples import (
    DUMP_LINES,
    FIRST_POOL_SNAPSHOT,
    dump_line,
    make_lines_df,
    write_files,
)

SET_CODE_TX = {"hash": "0x1", "type": "0x4", "authorizationList": [{"address": "0xd"}]}


def shred_then_convert(spark, dumps, base):
    shred_report = shred_dumps(spark, dumps, f"{base}-txs", f"{base}-summaries")
    return shred_report | convert_shredded(
        spark, f"{base}-txs/snapshot_date=2025-05-04", f"{base}-summaries", base
    )


@pytest.mark.parametrize("job", [load_dumps, shred_then_convert])
def test_loads_dump_file_into_mempool_tables(spark, tmp_path, job):
    base_path = str(tmp_path / "tables")
    report = job(
        spark,
        write_files(tmp_path / "dumps", {"2025-05-04.log.gz": DUMP_LINES}),
        base_path,
    )

    transactions_df = read_table(spark, base_path, TRANSACTIONS)
    decoded_columns = [
        "tx_type",
        "is_eip7702",
        "gas_limit",
        "nonce",
        "input_data_size_bytes",
        "authorization_count",
    ]
    assert collect_rows(
        transactions_df, "tx_hash", "pool_status", *decoded_columns, "snapshot_date"
    ) == [
        ("0x01", "pending", 4, True, 21000, 1, 4, 2, date(2025, 5, 4)),
        ("0x02", "pending", 2, False, None, 2, 0, 0, date(2025, 5, 4)),
        ("0x03", "queued", 4, True, None, 9, 1, 0, date(2025, 5, 4)),
        ("0x04", "pending", None, None, None, None, 0, 0, date(2025, 5, 5)),
    ]
    first_tx_df = transactions_df.filter("tx_hash = '0x01'")
    assert collect_rows(
        first_tx_df, "raw_authorization_list.chainId", "original_source_file"
    ) == [(["0x1", "0x0"], f"{tmp_path}/dumps/2025-05-04.log.gz")]
    assert collect_rows(
        read_table(spark, base_path, AUTHORIZATIONS).drop(
            "node_id", "snapshot_timestamp", "snapshot_date"
        )
    ) == [
        ("0x01", 0, 1, "0xd1", 2),
        ("0x01", 1, 0, "0xd2", None),
    ]
    assert collect_rows(
        read_table(spark, base_path, SNAPSHOTS).drop(
            "node_id", "original_source_file", "snapshot_date"
        )
    ) == [
        (datetime(2025, 5, 4, 10, 0, 0, 250000), 2, 1, 2),
        (datetime(2025, 5, 4, 10, 0, 10), 0, 0, 0),
        (datetime(2025, 5, 4, 10, 0, 30), 12, 0, 0),
        (datetime(2025, 5, 5, 0, 0, 1), 3, 0, 0),
    ]
    assert report.counts == dict(
        dump_files=1,
        issues=4,
        snapshots=4,
        transactions=4,
        type4_transactions=2,
        authorizations=2,
    )
    assert collect_rows(
        read_issues(spark, report),
        "line_no",
        "problem",
        "payload_type",
        "excerpt",
        "parser_error",
    ) == [
        (3, "no_payload", None, DUMP_LINES[2], None),
        (
            4,
            "malformed",
            None,
            DUMP_LINES[3],
            "incomplete or misnested value at character 54",
        ),
        (5, "payload_malformed", "string", "{broken", "unexpected `b` at character 2"),
        (6, "malformed", None, DUMP_LINES[5], "unexpected `t` at character 43"),
    ]
    assert list(
        tmp_path.glob("tables/transactions/snapshot_date=2025-05-05/*.snappy.parquet")
    )


def test_shredding_writes_json_lines_with_all_fields(spark, tmp_path):
    dump_path = (
        write_files(tmp_path, {"2025-05-04.log": DUMP_LINES[:1]}) + "/2025-05-04.log"
    )
    shred_dumps(spark, dump_path, f"{tmp_path}/txs", f"{tmp_path}/summaries", node_id=3)
    (part_file,) = tmp_path.glob(
        "txs/snapshot_date=2025-05-04/node_id=3/source_key=2025-05-04_log-*/part-*.gz"
    )
    lineage = {
        "_snapshot_timestamp": "2025-05-04T10:00:00.250000+00:00",
        "_original_source_file": dump_path,
    }
    records = [
        json.loads(line)
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]
    assert {
        **FIRST_POOL_SNAPSHOT["pending"]["0xA"]["1"],
        **lineage,
        "_pool_status": "pending",
    } in records


def test_shred_rerun_overwrites_output_for_given_files_only(spark, tmp_path):
    output_paths = f"{tmp_path}/txs", f"{tmp_path}/summaries"
    file_names = ("grows.log", "emptied.log", "zero.log", "twin/grows.log", "grows_log")
    dump_dir = write_files(
        tmp_path / "dumps",
        {name: [dump_line("old", {"hash": name})] for name in file_names},
    )
    shred_dumps(spark, dump_dir, *output_paths)
    updated_files = {
        "grows.log": [dump_line("new", {"hash": "a"}, {"hash": "b"})],
        "emptied.log": ["junk"],
        "zero.log": [],
    }
    write_files(tmp_path / "dumps", updated_files)
    shred_dumps(spark, [f"{dump_dir}/{name}" for name in updated_files], *output_paths)

    hashes = collect_rows(read_shredded_transactions(spark, output_paths[0]), "tx_hash")
    assert hashes == [("a",), ("b",), ("grows_log",), ("twin/grows.log",)]
    assert collect_rows(
        read_shredded_summaries(spark, output_paths[1]), "snapshot_timestamp"
    ) == [("new",), ("old",), ("old",)]


def test_load_overwrites_only_affected_date_partitions(spark, tmp_path):
    def load_snapshots(*snapshots):
        lines = [
            dump_line(timestamp, *[SET_CODE_TX] * tx_count)
            for timestamp, tx_count in snapshots
        ]
        load_dump_lines(make_lines_df(spark, lines), str(tmp_path))

    load_snapshots(
        ("2025-05-01T00:00:00Z", 1), ("2025-05-02T00:00:00Z", 5), ("no time", 4)
    )
    load_snapshots(("2025-05-02T09:00:00Z", 2))
    files_before = sorted(tmp_path.rglob("*"))
    load_snapshots()

    assert sorted(tmp_path.rglob("*")) == files_before
    expected_counts = {"2025-05-01": 1, "2025-05-02": 2, "none": 4}
    assert collect_rows(count_partition_rows(spark, str(tmp_path))) == [
        (table, 0, day, 1 if table == "snapshots" else count)
        for table in ("authorizations", "snapshots", "transactions")
        for day, count in expected_counts.items()
    ]


def test_rerun_with_fewer_records_removes_stale_rows(spark, tmp_path):
    timestamps = ("2025-05-01T00:00:00Z", "2025-05-02T00:00:00Z", "no time")
    load_dump_lines(
        make_lines_df(
            spark, [dump_line(timestamp, SET_CODE_TX) for timestamp in timestamps]
        ),
        str(tmp_path),
    )
    load_dump_lines(
        make_lines_df(
            spark, [dump_line(timestamps[1], {"type": "0x2"}), dump_line(timestamps[2])]
        ),
        str(tmp_path),
    )
    partition_counts_df = count_partition_rows(spark, str(tmp_path)).filter(
        "table_name != 'snapshots'"
    )
    assert collect_rows(partition_counts_df, "table_name", "day_text") == [
        ("authorizations", "2025-05-01"),
        ("transactions", "2025-05-01"),
        ("transactions", "2025-05-02"),
    ]


def test_incremental_loads_by_day_and_node_match_full_load(spark, tmp_path):
    may_4 = "2025-05-04T10:00:00Z"
    may_5 = "2025-05-05T10:00:00Z"
    dump_dir = tmp_path / "dumps"
    batches = (
        {
            "node_id=1/4.log": [dump_line(may_4, SET_CODE_TX, {})],
            "node_id=1/6.log": [dump_line("no time", SET_CODE_TX)],
        },
        {
            "node_id=1/5.log": [
                dump_line(may_5, SET_CODE_TX),
                dump_line(may_4, SET_CODE_TX),
            ]
        },
        {"node_id=2/4.log": [dump_line(may_4, SET_CODE_TX)]},
        {
            "node_id=1/4.log": [
                dump_line(may_4, SET_CODE_TX, SET_CODE_TX),
                dump_line(may_5),
            ],
            "node_id=1/6.log": [],
        },
    )
    for files in batches:
        write_files(dump_dir, files)
        load_dumps(spark, [f"{dump_dir}/{name}" for name in files], f"{tmp_path}/apart")
    load_dump_lines(read_lines(spark, str(dump_dir)), f"{tmp_path}/once")
    for table in MEMPOOL_TABLES:
        incremental_rows, full_rows = (
            collect_rows(read_table(spark, f"{tmp_path}/{subdir}", table))
            for subdir in ("apart", "once")
        )
        assert incremental_rows == full_rows and len(full_rows) == 5


def test_shredding_reads_each_line_once_and_leaves_no_extra_partitions(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counted_line_text = udf(lambda text: read_count.add(1) or text)("line_text")
    lines_df = make_lines_df(spark, DUMP_LINES).withColumn(
        "line_text", counted_line_text
    )
    shred_lines(lines_df, f"{tmp_path}/txs", f"{tmp_path}/summaries")
    assert read_count.value == len(DUMP_LINES)
    assert [partition_dir.name for partition_dir in tmp_path.glob("txs/*=*")] == [
        "snapshot_date=unknown_date"
    ]


def test_shredding_preserves_deeply_nested_transaction_in_encoded_payload(spark):
    bodies = ['{"deep":' + "[" * depth + "]" * depth + "}" for depth in (600, 1100)]
    pools = [
        '{"pending":{"0xa":{"1":' + body + "}" + invalid_entry + "}}"
        for body in bodies
        for invalid_entry in ("", ',"0xb":7')
    ]
    lines_df = make_lines_df(
        spark,
        [json.dumps({"snapshot": pool}) for pool in [*pools, pools[-1] + " junk"]],
    )
    assert collect_rows(extract_transaction_json(lines_df), "line_no", "body") == [
        (n + 1, bodies[n // 2]) for n in range(4)
    ]
    payload_forms = [
        form
        for _, form in collect_rows(audit_payloads(lines_df), "line_no", "payload_form")
    ]
    assert payload_forms == [*["encoded"] * 4, "bad_string"]


def test_valid_json_edge_cases_are_not_rejected(spark):
    nested_array = "[" * 1100 + "]" * 1100
    pool = '{"pending":{"0xa":{"1":{}}}}'
    lines = [
        '{"snapshot":[{"a":1,"a":2}]}',
        '{"pending_count":{"a":1,"a":2},"queued_count":3,"snapshot":' + pool + "}",
        '{"deep":' + nested_array + ',"snapshot":' + pool + "}",
        '{"snapshot":' + pool.replace("{}", '{"deep":' + nested_array + "}") + "}",
        '{"snapshot":"[1]"}',
    ]
    lines_df = make_lines_df(spark, lines)
    assert find_rejected_lines(lines_df).isEmpty()
    audit_df = audit_payloads(lines_df).join(flag_oversized_lines(lines_df), "line_no")
    assert collect_rows(audit_df, "line_no", "payload_form", "payload_chars") == [
        (1, "other", None),
        *((line_no, "object", None) for line_no in (2, 3, 4)),
        (5, "bad_string", 3),
    ]
    assert collect_rows(extract_transaction_json(lines_df), "line_no") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_rows(
        parse_lines(lines_df.filter("line_no = 2"), header_of),
        "pending_count",
        "queued_count",
    ) == [(0, 3)]


def test_shredding_preserves_numeric_literals(spark):
    body = '{"a":0.12345678901234567890123,"b":[1e400,-1.50,7],"c":"x\\":1.5,"}'
    pool = '{"pending":{"0xa":{"1":' + body + ',"2":2.5}}}'
    lines_df = make_lines_df(
        spark, ['{"snapshot":' + payload + "}" for payload in (pool, json.dumps(pool))]
    )
    assert collect_rows(extract_transaction_json(lines_df), "body") == [(body,)] * 2


def test_deduplicates_sender_and_nonce_keys(spark):
    pool = '{"0xa": {"1": {"hash": "first"}, "1": {"hash": "second"}}, "0xa": {"2": {}}, "0xb": {"1": {}}}'
    lines_df = make_lines_df(spark, ['{"snapshot": {"pending": ' + pool + "}}"])
    assert collect_rows(extract_transaction_json(lines_df), "body") == [
        ('{"hash":"first"}',),
        ("{}",),
    ]


def test_write_failure_fails_job(spark, tmp_path):
    (tmp_path / "snapshots").write_text("a file where the table's folder should be")
    with pytest.raises(Py4JJavaError):
        load_dump_lines(make_lines_df(spark, DUMP_LINES), str(tmp_path))


def test_size_limits_skip_only_encoded_payloads(spark):
    object_record = json.loads(
        dump_line("t", {"hash": "0x1", "input": "0x" + "ab" * 100})
    )
    encoded_record = {
        **object_record,
        "snapshot": json.dumps(object_record["snapshot"]),
    }
    lines_df = make_lines_df(spark, map(json.dumps, (object_record, encoded_record)))

    def parse_with_limits(limits):
        parsed_df = parse_lines(
            lines_df,
            lambda line: header_of(line) | {"txs": line.transactions},
            limits=limits,
        )
        return collect_rows(
            parsed_df.selectExpr(
                "line_no", "pending_count", "size(txs)", "issues.problem"
            )
        )

    assert parse_with_limits(SizeLimits(100, len(encoded_record["snapshot"]) - 1)) == [
        (1, 1, 1, ["large_line"]),
        (2, 1, 0, ["payload_too_large", "large_line"]),
    ]
    assert parse_with_limits(SizeLimits(1000, len(encoded_record["snapshot"]))) == [
        (1, 1, 1, []),
        (2, 1, 1, []),
    ]


def test_issue_excerpt_is_truncated_to_line_prefix(spark):
    issues_df = extract_line_issues(
        parse_lines(make_lines_df(spark, [" " + "ü" * 300]), header_of)
    )
    assert collect_rows(issues_df, "problem", "line_chars", "excerpt") == [
        ("malformed", 300, "ü" * 200)
    ]


def test_loads_encoded_payload_exceeding_default_parser_limit(spark, tmp_path):
    pool = {
        "pending": {
            "0xa": {
                n: {"hash": hex(n), "input": "0x" + "ab" * 5000} for n in range(2100)
            }
        }
    }
    line = json.dumps(
        {"timestamp": "2025-05-04T10:00:00Z", "snapshot": json.dumps(pool)}
    )
    assert len(line) > 20_000_000
    report = load_dumps(
        spark,
        write_files(tmp_path / "dumps", {"big.log": [line]}),
        str(tmp_path / "tables"),
    )
    assert (report.counts["transactions"], report.issues_path) == (2100, None)


def test_appended_pool_captures_can_be_shredded(spark, tmp_path):
    schema = "node_id bigint, captured_at timestamp, status_json string, content_json string, error_text string"
    captured_at = datetime(2025, 5, 4, 23, 59, 59, tzinfo=timezone.utc)
    status = '{"pending": "0x10", "queued": "1"}'
    for content, error in (
        (json.dumps(FIRST_POOL_SNAPSHOT, indent=2), None),
        (None, "no\nreply"),
    ):
        captures_df = spark.createDataFrame(
            [(5, captured_at, status, content, error)], schema
        )
        append_pool_captures(captures_df, f"{tmp_path}/log")
    report = shred_dumps(
        spark, f"{tmp_path}/log", f"{tmp_path}/txs", f"{tmp_path}/summaries"
    )

    assert report.counts["transactions"] == 3
    assert collect_rows(
        read_shredded_summaries(spark, f"{tmp_path}/summaries").drop(
            "original_source_file"
        )
    ) == [
        (5, "2025-05-04", "2025-05-04T23:59:59+00:00", 0, 0),
        (5, "2025-05-04", "2025-05-04T23:59:59+00:00", 16, 1),
    ]
