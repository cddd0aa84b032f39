"""Parse memory logs into a time series.

Each log record is a timestamp such as ``2025-05-04T10:00:00+00:00`` followed by a JSON object that
may span multiple lines. Input rows have the columns ``node_id, file_name, file_text``. A large log
may be split across several rows, ordered by an additional ``part_no`` column.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_variant_null,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    when,
    zip_with,
)

from nodelens.functions.json_values import parse_strict, build_struct_ddl, to_integer
from nodelens.functions.text import strip
from nodelens.functions.times import parse_instant
from nodelens.operators.columns import filter_not_null, with_column_once
from nodelens.operators.keyed import first_per_key
from nodelens.schemas import MEMSTATS

MEMORY_FILE_PREFIX = "memstats"

# Samples are keyed by the raw timestamp string, so one instant with two UTC offsets yields two samples.
SAMPLE_KEY = ["node_id", "timestamp"]
RECORD_ORDER = ["source_file", "part_no", "record_no"]

# Required JSON fields, mapped to their output column names.
_REQUIRED_FIELDS = {"Alloc": "alloc_bytes", "Sys": "sys_bytes", "NumGC": "num_gc"}

RECORD_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}"
# A record starts at a timestamp whose year cannot overlap the previous one. Every timestamp contains the delimiter.
RECORD_START_PATTERN = rf"(?={RECORD_TIMESTAMP_PATTERN})(?<![+-]\d\d:\d?)"
TIMESTAMP_DELIMITER = "T"


def split_records(files: DataFrame) -> DataFrame:
    """Split memory logs at each timestamp into ``source_file, part_no, record_no, timestamp, body``.

    Records are numbered from 1. Text before the first timestamp is dropped, as are files whose
    names do not start with ``MEMORY_FILE_PREFIX``.
    """
    text = col("file_text")
    part_no = col("part_no") if "part_no" in files.columns else lit(0)
    timestamps = regexp_extract_all(text, lit(RECORD_TIMESTAMP_PATTERN), 0)
    bodies = F.filter(split(text, RECORD_TIMESTAMP_PATTERN), lambda _, index: index > 0)
    records = zip_with(
        timestamps,
        bodies,
        lambda ts, body: struct(ts.alias("stamp"), body.alias("body")),
    )
    return (
        files.filter(col("file_name").startswith(MEMORY_FILE_PREFIX))
        .select(
            "node_id",
            "file_name",
            part_no.alias("part_no"),
            posexplode(records).alias("index", "record"),
        )
        .select(
            "node_id",
            col("file_name").alias("source_file"),
            "part_no",
            (col("index") + 1).alias("record_no"),
            col("record.stamp").alias("timestamp"),
            strip(col("record.body")).alias("body"),
        )
    )


def parse_memory_fields(records: DataFrame) -> DataFrame:
    """Add ``alloc_bytes``, ``sys_bytes``, ``num_gc`` and ``defect``, which is null for a valid record."""
    schema = build_struct_ddl(dict.fromkeys(_REQUIRED_FIELDS, "variant"))
    parsed = col("_parsed")
    metrics = col("_figures")
    integers = struct(
        *(
            to_integer(parsed[name]).alias(column)
            for name, column in _REQUIRED_FIELDS.items()
        )
    )
    missing_checks = (
        parsed[name].isNull() | is_variant_null(parsed[name])
        for name in _REQUIRED_FIELDS
    )
    non_numeric_checks = (
        metrics[column].isNull() for column in _REQUIRED_FIELDS.values()
    )
    defect = (
        when(col("body") == "", "empty")
        .when(parsed.isNull(), "not_object")
        .when(reduce(operator.or_, missing_checks), "incomplete")
        .when(reduce(operator.or_, non_numeric_checks), "not_numeric")
    )
    df = with_column_once(
        with_column_once(records, "_parsed", parse_strict(col("body"), schema)),
        "_figures",
        integers,
    )
    return df.select(*records.columns, "_figures.*", defect.alias("defect"))


def extract_valid_records(files: DataFrame) -> DataFrame:
    """Return the records that have all three required metrics, without deduplicating timestamps."""
    return (
        parse_memory_fields(split_records(files))
        .filter(col("defect").isNull())
        .drop("body", "defect")
    )


def build_memory_samples(files: DataFrame) -> DataFrame:
    """Build ``memstats`` from the first valid record per node and timestamp, ordered by file name and position."""
    return first_per_key(extract_valid_records(files), SAMPLE_KEY, RECORD_ORDER).select(
        *MEMSTATS.columns
    )


def with_sample_time(df: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``sampled_at`` and drop records or samples with invalid timestamps."""
    return filter_not_null(
        df.withColumn("sampled_at", parse_instant(col("timestamp"))), "sampled_at"
    )


def memory_series(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by node and ``sampled_at``, keeping the one whose raw timestamp sorts first.

    Accepts the ``memstats`` table or its underlying valid records. Passing the records saves a shuffle.
    """
    order = ["timestamp", *(name for name in RECORD_ORDER if name in samples.columns)]
    series = first_per_key(with_sample_time(samples), ["sampled_at", "node_id"], order)
    return series.select("node_id", "sampled_at", *_REQUIRED_FIELDS.values())
