"""Tests for secret detection and masking. All credentials in this module are fake."""

import hashlib
import re

import pytest

from nodelens.llm.queries import secret_report
from nodelens.llm.secret_patterns import BASE_PATTERNS, looks_generated
from nodelens.llm.secret_scan import SecretScan
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

SECRET_SCAN = SecretScan(owner_column="source", repository_column="doc_id")
ACCESS_KEY = "AKIA" + "QWERTYUIOP123456"
HEX_KEY = "0123456789abcdef" * 2
COPIED_TOKEN = "ghp_" + "madeUpManual01234"
OWN_TOKEN = "ghp_" + "madeUpPrivate5678"
SECRET_TYPES = ("assign", "access", "hex")


def reference_base_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_regex, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(SECRET_TYPES[kind], start, end) for start, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    "text",
    [
        f"😀 Token = '{HEX_KEY}' é APIKEY:{ACCESS_KEY}",
        "token: token: swallowed, passwd=short secret=token=abc",
        f"to\u212aen=kelvin1 pa\u017f\u017fword=longs12 {ACCESS_KEY[:-1]} {HEX_KEY[:23]} {HEX_KEY.upper()}",
        f'x{ACCESS_KEY}{ACCESS_KEY}g{HEX_KEY}g "api_key"  :  "a.b-c/d"',
    ],
)
def test_base_patterns_match_reference(text):
    actual = [
        (pattern.kind, *span)
        for pattern in BASE_PATTERNS
        for span in pattern.spans(text)
    ]
    assert sorted(actual) == sorted(reference_base_spans(text))


def test_looks_generated_rejects_placeholders():
    values = (HEX_KEY, ACCESS_KEY, "aaaaaaaabbbbbbbb", "YOUR_API_KEY_12345", "hunter")
    assert list(map(looks_generated, values)) == [True, True, False, False, False]


def test_counts_distinct_owners_and_repositories(spark):
    repo_owner_pairs = [(n, f"owner{n % 3}") for n in range(5)] + [
        (0, "owner0"),
        (9, None),
        (None, None),
    ]
    texts = (
        [f"{COPIED_TOKEN} {COPIED_TOKEN}"] * len(repo_owner_pairs)
        + [OWN_TOKEN] * 9
        + ["password=changeme"]
    )
    ids, sources = zip(*repo_owner_pairs, *((n, "one owner") for n in range(20, 30)))
    findings_df = SECRET_SCAN.findings(create_documents_df(spark, texts, ids, sources))
    expected = [(4, 7, "example")] * 16 + [(1, 9, "live")] * 9 + [(1, 1, "weak")]
    assert_same_rows(
        collect_rows(findings_df, "owners", "repositories", "verdict"), expected
    )


def test_masking_preserves_rows_and_non_secret_text(spark):
    long_text = generate_text(0, 100_000)
    example_text = f"use {COPIED_TOKEN} with token={HEX_KEY[::-1]}"
    key_body = "\n".join(["MadeUp0Key1Body2/" * 4] * 2)
    cases = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        *[(example_text, f"use {COPIED_TOKEN} with token=<EXAMPLE>")] * 6,
        (
            f"é {OWN_TOKEN}, secret={ACCESS_KEY}-{HEX_KEY}.x end",
            "é <SECRET>, secret=<SECRET> end",
        ),
        (
            "see https://me:m4deUpPa55w@host/ or passwd: changeme",
            "see https://me:<SECRET>@host/ or passwd: <SECRET>",
        ),
        (
            f"PRIVATE KEY-----\n{key_body}\n-----END",
            "PRIVATE KEY-----\n<SECRET>\n-----END",
        ),
        (f"{long_text} {HEX_KEY}", f"{long_text} <SECRET>"),
    ]
    texts, expected_texts = zip(*cases)
    owners = [f"owner{n % 4}" for n in range(len(texts))]
    docs_df = create_documents_df(
        spark, texts, [*range(len(texts) - 3), None, None, 0], owners
    )
    docs_df = with_conflicting_columns(docs_df.union(docs_df))
    masked_df = SECRET_SCAN.masked(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(masked_df, "text", "spans"),
        [(text, "mine") for text in expected_texts * 2],
    )


def test_returns_spans_for_every_row(spark):
    docs_df = create_documents_df(
        spark,
        [None, "", f"token={HEX_KEY}", f"token={HEX_KEY}", "other text"],
        [1, 2, None, None, None],
    )
    starts = {"assign": 0, "hex": 6, "live": 6}
    spans = [
        {"kind": kind, "start": start, "end": 38, "verdict": "live"}
        for kind, start in starts.items()
    ]
    expected = [(1, []), (2, []), (None, spans), (None, spans), (None, [])]
    assert_same_rows(
        collect_rows(SECRET_SCAN.spans(with_conflicting_columns(docs_df))), expected
    )
    assert collect_rows(SECRET_SCAN.spans(create_documents_df(spark, []))) == []


def test_reports_full_assignment_span_but_masks_only_value(spark, tmp_path):
    texts = [f"😀 Token = '{ACCESS_KEY}' passwd=short", f"{HEX_KEY}api_key: changeme"]
    docs_df = create_documents_df(spark, texts, [1, 2])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    doc1_spans = "assign:2:31,access:11:31"
    doc2_spans = "hex:0:33,assign:32:49"
    expected = [
        (
            1,
            1,
            1,
            0,
            hashlib.sha256(doc1_spans.encode()).hexdigest(),
            f"{doc1_spans},live:11:31",
        ),
        (
            2,
            1,
            0,
            1,
            hashlib.sha256(doc2_spans.encode()).hexdigest(),
            "hex:0:33,live:0:33,assign:32:49",
        ),
    ]
    report_df = secret_report(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(
            report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        ),
        expected,
    )
    expected_masked = [
        ("😀 Token = '<SECRET>' passwd=short",),
        ("<SECRET>pi_key: <SECRET>",),
    ]
    assert_same_rows(collect_rows(SECRET_SCAN.masked(docs_df), "text"), expected_masked)


def test_query_reports_all_base_spans(spark, data_dir):
    report = {row.doc_id: row for row in secret_report(spark, data_dir).collect()}
    for doc in read_table_rows(data_dir, "documents"):
        row, spans = report[doc["doc_id"]], reference_base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in SECRET_TYPES] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_TYPES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(SECRET_TYPES)
        ] == serialized_spans
    assert sum(row.n_live for row in report.values()) > 0
