import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, parse_json, struct

from nodelens.functions import (
    json_values,
    paths,
    quantities,
    text,
    times,
    wide_integers,
)
from tests.compare import collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    ).coalesce(1)
    return [
        result
        for _, result in collect_rows(df.select("position", column_fn(col("value"))))
    ]


def with_json_input(column_fn):
    return lambda value: column_fn(parse_json(value))


EXAMPLES = {
    "hex_to_long": (
        quantities.hex_to_long,
        {
            "0x0": 0,
            "0x5208": 21000,
            "0xFF": 255,
            "0x7fffffffffffffff": 2**63 - 1,
            "0x" + "0" * 90 + "1": 1,
        }
        | dict.fromkeys(
            [
                None,
                "",
                "0x",
                "12",
                "0X1f",
                "0x1g",
                "0x-1",
                "0x1\n",
                " 0x1",
                hex(2**63),
                hex(2**64),
            ]
        ),
    ),
    "hex_to_int": (
        quantities.hex_to_int,
        {
            "0x4": 4,
            "0x04": 4,
            "0xa": 10,
            "0x7fffffff": 2**31 - 1,
            "0x80000000": None,
            "0x100000004": None,
            "0x:": None,
        },
    ),
    "calldata_size": (
        quantities.calldata_size,
        {
            None: 0,
            "": 0,
            "0x": 0,
            "0xa": 0,
            "0xabc": 1,
            "abcd": 1,
            "0xdeadbeef": 4,
            "ääää": 1,
        },
    ),
    "to_integer": (
        with_json_input(json_values.to_integer),
        {
            "12": 12,
            '"12"': 12,
            '"-7"': -7,
            "3.9": 3,
            "-3.9": -3,
            "1e3": 1000,
            "true": 1,
            "false": 0,
        }
        | dict.fromkeys(
            [
                None,
                "null",
                '"3.9"',
                '"true"',
                '" 1"',
                '"0x10"',
                "[1]",
                "{}",
                str(2**63),
                "1e30",
            ]
        ),
    ),
    "to_count": (
        with_json_input(json_values.to_count),
        {
            '"0x10"': 16,
            '"10"': 10,
            "10.5": 10,
            '"ten"': None,
            "true": None,
            '"0X10"': None,
            "null": None,
        },
    ),
    "folder_date": (
        paths.folder_date,
        dict.fromkeys(
            [
                "2025-05-04",
                "2025-05-04.log",
                "2025-05-04.log.gz",
                "2025-05-04.log.1.gz",
            ],
            "2025-05-04",
        )
        | {"2025-5-4.log": "2025-5-4"}
        | dict.fromkeys(
            ["2025-02-30.log", "2025-05-04.a.b.c", "small-test.log", "0000-01-01.log"],
            "unknown_date",
        ),
    ),
    "source_key": (
        paths.source_key,
        {"2025-05-04.log.gz": "2025-05-04_log_gz", "prüfung 1😀": "prüfung_1_"},
    ),
    "year_from_path": (
        paths.year_from_path,
        {"/l/2023-01-01/geth-2024-05-04.log": "2023", "/l/geth.log": "2025"},
    ),
    "uri_to_path": (
        paths.uri_to_path,
        {
            "file:/a%20b+c%25": "/a b+c%",
            "file:///a": "/a",
            "s3a://bucket/a+b": "s3a://bucket/a+b",
        },
    ),
    "parse_instant": (
        times.parse_instant,
        {
            "2025-05-04T10:00:00.25+00:00": datetime(2025, 5, 4, 10, 0, 0, 250000),
            "2025-05-04T10:00:00.000001+00:00": datetime(2025, 5, 4, 10, 0, 0, 1),
            "2025-05-04T10:00:00Z": datetime(2025, 5, 4, 10),
            "2025-05-04T01:00:00+05:30": datetime(2025, 5, 3, 19, 30),
        }
        | dict.fromkeys(
            [None, "now", "2025-05-04", "2025-05-04T10:00:00", "2025-02-30T10:00:00Z"]
        )
        | dict.fromkeys(
            [
                "2025-05-04T24:00:00Z",
                "2025-05-04 10:00:00Z",
                "2025-05-04T10:00:00.1234567Z",
            ]
        ),
    ),
    "utc_date": (
        lambda value: times.utc_date(times.parse_instant(value)),
        {
            "2025-05-04T23:59:59.999999Z": date(2025, 5, 4),
            "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        },
    ),
    "format_instant": (
        lambda value: times.format_instant(times.parse_instant(value)),
        {
            "2025-05-04T12:00:00+02:00": "2025-05-04T10:00:00+00:00",
            "2025-05-04T10:00:00.025Z": "2025-05-04T10:00:00.025000+00:00",
            "2100-01-01T00:00:00Z": "2100-01-01T00:00:00+00:00",
        },
    ),
    "strip": (
        text.strip,
        {
            " \t\va b\r\n\f": "a b",
            "\u00a0a\u2028": "\u00a0a\u2028",
            "a ": "a",
            "": "",
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_functions_return_expected_values(spark, name):
    column_fn, expected = EXAMPLES[name]
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


@few_examples
@given(st.lists(st.integers(0, 2**64), min_size=30))
def test_hex_decoding_round_trips(spark, numbers):
    decoded = evaluate(spark, quantities.hex_to_long, map(hex, numbers))
    assert decoded == [number if number < 2**63 else None for number in numbers]


@few_examples
@given(st.lists(st.integers(0, 2**256 - 1) | st.just(2**256 - 1), min_size=1))
def test_uint256_sums_are_exact(spark, numbers):
    df = spark.createDataFrame([(hex(number),) for number in numbers], "value string")
    limbs = wide_integers.split_into_limbs(
        wide_integers.normalize_uint256_hex(col("value"))
    )
    sums_df = df.agg(
        *(F.sum(limb).alias(f"limb_{index}") for index, limb in enumerate(limbs))
    )
    total = wide_integers.limbs_to_decimal_string(
        [sums_df[name] for name in sums_df.columns]
    )
    assert sums_df.select(total).first()[0] == str(sum(numbers))


def test_uint256_sums_do_not_overflow_for_trillions_of_rows(spark):
    limb = lit(str((2**32 - 1) * 10**14)).cast("decimal(24, 0)")
    total = (
        spark.range(1)
        .select(wide_integers.limbs_to_decimal_string([limb] * wide_integers.LIMBS))
        .first()[0]
    )
    assert total == str((2**256 - 1) * 10**14)


def test_drops_only_invalid_utf8_bytes(spark):
    # Synthetic byte strings; most are intentionally invalid UTF-8.
    fragments = [
        b"a",
        b"b",
        b"\x1a",
        b"\xff",
        b"\xc3",
        b"\xe2\x82",
        b"\x80",
        b"\xed\xa0\x80",
    ]
    fragments += map(str.encode, "ü\ufffd😀")
    rng = random.Random(0)
    samples = [b"".join(rng.choices(fragments, k=8)) for _ in range(500)]
    cleaned = evaluate(
        spark,
        lambda value: text.drop_invalid_utf8(value.cast("string")),
        samples,
        "binary",
    )
    assert cleaned == [sample.decode(errors="ignore") for sample in samples]


def test_strict_json_validation_matches_stdlib(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def validate_with_stdlib(candidate):
        try:
            return {
                "json": True,
                "object": isinstance(
                    json.loads(candidate, parse_constant=reject_constant), dict
                ),
            }
        except ValueError:
            return {"json": False, "object": False}

    # Fuzz the validators with random mutations of a synthetic document.
    document = '{"a": [1, -2.5e3, null, {"b": "x\\"y"}], "c": true, "_unused": {}}'
    rng = random.Random(0)
    candidates = [
        "",
        "null",
        "1 2",
        "NaN",
        "{'a': 1}",
        '{"a":1,}',
        "{}]",
        '{}],"x":[1',
        "{}]}} x",
        "{},{}",
        " {} ",
    ]
    for _ in range(3000):
        start = rng.randrange(len(document) + 1)
        replacement = "".join(rng.choices('{}[],:"\\ \t0e', k=rng.randrange(3)))
        candidates.append(
            document[:start]
            + replacement
            + document[start + rng.choice((0, 1, 2, 99)) :]
        )

    def validate_with_spark(value):
        return struct(
            json_values.is_json(value).alias("json"),
            json_values.is_json_object(value).alias("object"),
        )

    assert dict(zip(candidates, evaluate(spark, validate_with_spark, candidates))) == {
        c: validate_with_stdlib(c) for c in candidates
    }


def test_nested_objects_distinguishes_strings_from_objects(spark):
    inner = {"a": "{x", "b": "\u0000", "c": "\\", "d": [":", "{"], "e": 'say:"{"'}
    document = (
        json.dumps({"object": inner, "string": json.dumps(inner), "number": 1})[:-1]
        + r', "escaped": "\u007b}"}'
    )
    fields = dict(evaluate(spark, json_values.nested_objects, [document])[0])
    assert json.loads(fields.pop("object")) == inner
    assert fields == {"string": None, "number": None, "escaped": None}
