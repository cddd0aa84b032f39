"""Tests for WARC reading and writing. All archives are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql.functions import coalesce, col, md5

from nodelens.llm.warc_captures import (
    assemble_captures,
    extract_header_field,
    resolve_revisits,
)
from nodelens.llm.warc_files import read_records, write_archives
from nodelens.llm.warc_format import MAGIC, parse_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, with_conflicting_columns

FETCH_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "payload": pa.binary(),
        "metadata": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "request_head": pa.string(),
        "response_head": pa.string(),
    }
)


def make_warc_record(record_type, record_id, *concurrent_to, block=b"", more=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: {related_id}\r\n" for related_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_round_trip_preserves_payloads(spark, tmp_path):
    nested_warc = (
        b"\r\n\r\n"
        + make_warc_record("response", "<inner>", block=b"WARC/1.")
        + b"WWARC/1WARC/1."
    )
    payloads = [
        b"same",
        None,
        b"",
        nested_warc,
        random.Random(0).randbytes(9000),
        b"\0" * 2**24,
        b"same",
        b"same",
        b"same",
    ]
    fetch_ids = [5, 1, 2, 3, 4, 6, 7, None, 0]
    url = "http://é.example/a b\r\nWARC/1."
    fetched_at = datetime(2025, 5, 4, 23, 59, tzinfo=timezone.utc)
    rows = [
        (n, p, f"no: {n}", url, fetched_at, "GET / HTTP/1.1", "HTTP/1.1 200 OK")
        for n, p in zip(fetch_ids, payloads)
    ]
    rows = [*rows, rows[0], (8, b"bare", "no: 8")]
    write_archives(
        with_conflicting_columns(create_df(spark, rows, FETCH_SCHEMA)),
        f"{tmp_path}/a",
        1,
        fetches_per_file=2,
    )

    members = [
        m
        for file in tmp_path.glob("a/*.warc.gz")
        for m in iter_gzip_members(file.read_bytes())
        if m
    ]
    assert len(members) == 32 and all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, f"{tmp_path}/a"))
    )
    fetch_no, original_fetch_no = (
        extract_header_field(col(name), "No")
        for name in ("metadata.head", "original.metadata.head")
    )
    response = coalesce("original.response", "response")
    actual = collect_rows(
        captures_df,
        fetch_no,
        original_fetch_no,
        md5(response.payload),
        response.payload_digest,
        "response.problem",
    )

    def build_expected_row(fetch_id, payload):
        digests = (
            hashlib.md5(payload).hexdigest(),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        return (
            str(fetch_id),
            "0" if payload == b"same" and fetch_id != 0 else None,
            *digests,
            None,
        )

    assert_same_rows(
        actual,
        [
            *(build_expected_row(n, p or b"") for n, p in zip(fetch_ids, payloads)),
            build_expected_row(8, b"bare"),
        ],
    )
    assert set(
        collect_rows(
            captures_df, "response.target_uri", "response.date", "request.head"
        )
    ) == {
        (
            "http://%C3%A9.example/a%20b%0D%0AWARC/1.",
            "2025-05-04T23:59:00Z",
            "GET / HTTP/1.1",
        ),
        ("about:blank", "1970-01-01T00:00:00Z", None),
    }


def test_joins_records_on_concurrent_to_in_either_direction(spark, tmp_path):
    gzip_records = [
        make_warc_record("warcinfo", "<i>"),
        make_warc_record("response", "<a>"),
        make_warc_record("response", "<b>", "<b-request>"),
    ]
    gzip_records += [
        make_warc_record("metadata", f"<a-note{n}>", "<a-request>") for n in range(30)
    ]
    plain_records = [
        make_warc_record("request", "<a-request>", "<a>"),
        make_warc_record("request", "<b-request>"),
        make_warc_record("resource", "<c>"),
    ]
    plain_records += [
        make_warc_record("metadata", "<b-note>", "<gone>", "<b>", "<b-request>"),
        make_warc_record("request", "<lost>", "<gone>"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "two.warc").write_bytes(b"".join([*plain_records, b"junk"]))
    captures_df = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)))
    )
    record_id_columns = [
        f"{role}.record_id" for role in ("response", "request", "metadata")
    ]
    assert collect_rows(captures_df, "capture_id", *record_id_columns, "n_records") == [
        ("<a>", "<a>", "<a-request>", "<a-note0>", 32),
        ("<b>", "<b>", "<b-request>", "<b-note>", 3),
        ("<c>", "<c>", None, None, 1),
        ("<lost>", None, "<lost>", None, 1),
    ]


def test_corrupt_record_does_not_affect_other_records():
    chunks = [
        b"junk",
        make_warc_record(
            "response", "<a>", more="WARC-Target-URI: folded\r\n  value\r\n"
        ),
        b"WARC/1.0\r\nWARC-Type: response\r\n\r\nno length\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: resp\n",
        make_warc_record(
            "response",
            "<b>",
            block=b"altered",
            more=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n",
        ),
        make_warc_record("response", "<c>", block=b"cut short")[:-7],
    ]
    records = list(parse_records(b"".join(chunks).split(MAGIC)))
    assert [(record.get("record_id"), record["problem"]) for record in records] == [
        (None, "malformed"),
        ("<a>", None),
        (None, "malformed"),
        (None, "malformed"),
        ("<b>", "wrong_digest"),
        ("<c>", "truncated"),
    ]
    assert records[1]["target_uri"] == "folded value"


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(create_df(spark, [], FETCH_SCHEMA), f"{tmp_path}/a")
    assert (
        collect_rows(
            resolve_revisits(assemble_captures(read_records(spark, f"{tmp_path}/a"))),
            "capture_id",
        )
        == []
    )
