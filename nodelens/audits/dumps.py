"""Audits of raw dump lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    substring,
    when,
)

from nodelens.functions.json_values import parse_partial
from nodelens.functions.paths import base_name, folder_date, source_key
from nodelens.functions.times import parse_instant, utc_date
from nodelens.operators.dump_lines import (
    DEFAULT_LIMITS,
    EXCERPT_CHARS,
    DumpLine,
    SizeLimits,
)
from nodelens.operators.dumps import LINE_KEY, parse_lines, extract_transaction_json
from nodelens.operators.transactions import is_set_code
from nodelens.schemas import POOL_STATUSES, TRANSACTION_FIELDS
from nodelens.storage import checkpoint_df


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not JSON objects or that record a failed poll, with a leading excerpt of each."""

    def build_columns(line: DumpLine) -> dict[str, Column]:
        reason = coalesce(
            line.rejection, when(line.error.isNotNull(), "collector_error")
        )
        return {
            "reason": reason,
            "line_chars": line.line_chars,
            "line_start": substring(line.text, 1, EXCERPT_CHARS),
        }

    return parse_lines(lines.select(*LINE_KEY, "line_text"), build_columns).filter(
        col("reason").isNotNull()
    )


def flag_oversized_lines(
    lines: DataFrame,
    divisors: Sequence[int] = (1,),
    limits: SizeLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Flag whether each non-blank line and its encoded payload exceed the size limits divided by each divisor.

    Pass multiple divisors to evaluate stricter limits in a single pass.
    """
    divisor = col("divisor")
    line_sizes = parse_lines(
        lines,
        lambda line: {
            "line_chars": line.line_chars,
            "payload_chars": line.payload_chars,
        },
    )
    line_sizes = line_sizes.filter(col("line_chars") > 0)
    return line_sizes.withColumn("divisor", explode(lit(list(divisors)))).select(
        *LINE_KEY,
        "divisor",
        "line_chars",
        (col("line_chars") * divisor > limits.line_warning).alias("large_line"),
        "payload_chars",
        coalesce(
            col("payload_chars") * divisor > limits.encoded_payload, lit(False)
        ).alias("payload_skipped"),
    )


def audit_payloads(lines: DataFrame) -> DataFrame:
    """Report each record's payload format, transaction counts, and number of skipped entries and pools."""

    def count_elements(values: Column) -> Column:
        return coalesce(array_size(values), lit(0)).cast("bigint")

    def count_nulls(values: Column) -> Column:
        return count_elements(F.filter(values, lambda value: value.isNull()))

    def build_columns(line: DumpLine) -> dict[str, Column]:
        # Senders and entries that are not JSON objects are parsed as null.
        skipped = (
            count_nulls(line.senders(status)) + count_nulls(line.entries(status))
            for status in POOL_STATUSES
        )
        return {
            "is_record": line.is_record,
            "payload_form": line.payload_form,
            **{
                f"{status}_txs": count_elements(array_compact(line.entries(status)))
                for status in POOL_STATUSES
            },
            "skipped_entries": sum(skipped),
            "other_pools": count_elements(
                array_except(map_keys(line.pools), lit(list(POOL_STATUSES)))
            ),
        }

    return (
        parse_lines(lines.select(*LINE_KEY, "line_text"), build_columns)
        .filter("is_record")
        .drop("is_record")
    )


def audit_file_routing(lines: DataFrame) -> DataFrame:
    """Report each file's date folder, output key, and number of records dated on a different day."""
    day = col("day")
    file_name = base_name("file_path")
    file_date = folder_date(file_name).try_cast("date")
    dated_lines = parse_lines(
        lines, lambda line: {"day": utc_date(parse_instant(line.snapshot_timestamp))}
    )
    daily_counts = dated_lines.groupBy("node_id", "file_path", day).count()

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return daily_counts.groupBy("node_id", "file_path").agg(
        folder_date(file_name).alias("folder_date"),
        source_key(file_name).alias("source_key"),
        F.sum("count").alias("line_count"),
        count_lines_if(day.isNotNull()).alias("timed_lines"),
        when(file_date.isNotNull(), count_lines_if(day != file_date)).alias(
            "misfiled_lines"
        ),
    )


def count_raw_fields(lines: DataFrame) -> DataFrame:
    """Count the raw transactions that contain each JSON field and flag whether the field is in the fixed schema."""
    fields = col("members")
    field_name = col("member_name")
    parsed_txs = extract_transaction_json(lines).select(
        parse_partial(col("body"), "map<string, string>").alias("members")
    )
    # Add a null sentinel to each object's field names to get the total count without parsing twice.
    field_names = array_append(
        array_distinct(map_keys(fields)), lit(None).cast("string")
    )
    counts = checkpoint_df(
        parsed_txs.withColumn("set_code", is_set_code(fields["type"]))
        .withColumn("member_name", explode(field_names))
        .groupBy(field_name)
        .agg(
            count("*").alias("object_count"),
            count_if(fields[field_name].isNull()).alias("null_count"),
            count_if("set_code").alias("set_code_count"),
        )
    )
    total_count = counts.filter(field_name.isNull()).select("object_count").scalar()
    return counts.filter(field_name.isNotNull()).select(
        field_name,
        field_name.isin(*TRANSACTION_FIELDS).alias("is_known"),
        "object_count",
        "null_count",
        "set_code_count",
        (col("object_count") / total_count).alias("coverage"),
    )
