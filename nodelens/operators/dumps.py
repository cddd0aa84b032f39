"""Extract snapshot summaries, shredded transactions and issues from dump lines.

Input rows have the columns ``node_id, file_path, line_no, line_text``. Each line is processed
independently, so these transformations need no shuffle and support both batch and streaming input.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    posexplode_outer,
    struct,
    substr,
    when,
)

from nodelens.functions.json_values import to_json_with_nulls
from nodelens.operators.dump_lines import (
    DEFAULT_LIMITS,
    JSON_TEXT,
    PARSED_FIELDS,
    PRESENCE_ONLY,
    ParseMode,
    DumpLine,
    SizeLimits,
    parse_line,
)
from nodelens.operators.transactions import DECODED_FIELDS, field_columns
from nodelens.schemas import LINEAGE_FIELDS

LINE_KEY = ("node_id", "file_path", "line_no")

_HEADER_FIELDS = (
    "is_record",
    "snapshot_timestamp",
    "pending_count",
    "queued_count",
    "issues",
)


def parse_lines(
    lines: DataFrame,
    get_columns: Callable[[DumpLine], Mapping[str, Column]],
    mode: ParseMode = PRESENCE_ONLY,
    limits: SizeLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replace ``line_text`` with the columns that ``get_columns`` derives from each parsed line."""

    def to_struct(line: DumpLine) -> Column:
        return struct(*(value.alias(name) for name, value in get_columns(line).items()))

    parsed = parse_line(col("line_text"), to_struct, mode, limits)
    return lines.select("*", inline(array(parsed))).drop("line_text")


def header_of(line: DumpLine) -> dict[str, Column]:
    """Return the header columns used for snapshot summaries and line issues. They stay small for any line length."""
    return {name: getattr(line, name) for name in _HEADER_FIELDS}


def header_columns(lines: DataFrame) -> list[str]:
    """Return the names of the available line location columns and the :func:`header_of` columns."""
    return [
        *(name for name in (*LINE_KEY, "line_position") if name in lines.columns),
        *_HEADER_FIELDS,
    ]


def extract_snapshot_summaries(headers: DataFrame) -> DataFrame:
    """Return one summary per record, regardless of its payload. Both counts are 0 for a failed poll."""
    return headers.filter("is_record").withColumnRenamed(
        "file_path", "original_source_file"
    )


def extract_line_issues(headers: DataFrame) -> DataFrame:
    """Return one row per line and issue; see ``DumpLine.issues``."""
    return headers.select(*LINE_KEY, inline("issues"))


def extract_transaction_json(
    lines: DataFrame, limits: SizeLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per transaction, with its JSON text as ``body``, its lineage, and the line's other columns."""

    def get_columns(line: DumpLine) -> dict[str, Column]:
        return {
            "snapshot_timestamp": line.snapshot_timestamp,
            "transactions": line.transactions,
        }

    records = parse_lines(lines, get_columns, JSON_TEXT, limits).withColumnRenamed(
        "file_path", "original_source_file"
    )
    return records.select("*", inline("transactions")).drop("transactions")


def append_json_lineage(body: Column) -> Column:
    """Append the lineage columns directly to a transaction's JSON text, preserving unknown fields."""
    lineage = to_json_with_nulls(
        {name: col(column) for name, column in LINEAGE_FIELDS.items()}
    )
    merged_json = concat(
        left(body, length(body) - 1), lit(","), substr(lineage, lit(2))
    )
    return when(body.contains(":"), merged_json).otherwise(lineage)


def shred_with_headers(
    lines: DataFrame, limits: SizeLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return shredded transactions and line headers together, so jobs that need both parse only once.

    The first row for each line holds its location and header fields in ``header``. A line without
    transactions still produces that row, with a null ``pool_status``.
    """
    records = parse_lines(
        lines,
        lambda line: header_of(line) | {"transactions": line.transactions},
        PARSED_FIELDS,
        limits,
    )
    is_first_row = coalesce("entry_no", lit(0)) == 0
    return records.select(
        "*", posexplode_outer("transactions").alias("entry_no", "entry")
    ).select(
        "node_id",
        *field_columns(col("entry.body"), DECODED_FIELDS),
        "snapshot_timestamp",
        col("file_path").alias("original_source_file"),
        "entry.pool_status",
        when(is_first_row, struct(*header_columns(lines))).alias("header"),
    )
