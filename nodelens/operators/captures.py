"""Format captured poll responses as pool and memory log lines, and parse those logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    map_keys,
    replace,
    to_json,
    try_sum,
    when,
)

from nodelens.functions.json_values import (
    is_json_object,
    is_string,
    parse_partial,
    parse_strict,
    build_struct_ddl,
    to_count,
    to_json_with_nulls,
)
from nodelens.functions.paths import extract_partition_value
from nodelens.functions.text import strip
from nodelens.functions.times import (
    format_instant,
    parse_instant,
    period_start,
    utc_date,
)
from nodelens.operators.dump_lines import DumpLine
from nodelens.operators.dumps import parse_lines
from nodelens.operators.memory import split_records
from nodelens.schemas import POOL_STATUSES

# Maps each logged memstats field to its column name.
_MEMSTATS_FIELDS = {
    "Alloc": "alloc_bytes",
    "HeapAlloc": "heap_alloc_bytes",
    "Sys": "sys_bytes",
    "NumGC": "num_gc",
}


def format_pool_log_lines(captures: DataFrame) -> DataFrame:
    """Format each pool poll as one dump line, returning ``node_id, log_date, line_text``.

    Expects the columns ``node_id, captured_at, status_json, content_json, error_text``. Failed polls
    and polls with unparseable responses are logged as error records.
    """
    content = col("content")
    pending = col("pending")
    queued = col("queued")
    status = parse_strict(
        strip(col("status_json")),
        build_struct_ddl(dict.fromkeys(POOL_STATUSES, "variant")),
    )
    df = captures.withColumns(
        {
            "stamp": format_instant("captured_at"),
            "status": status,
            "content": strip(col("content_json")),
        }
    ).withColumns({name: to_count(col("status")[name]) for name in POOL_STATUSES})
    error = coalesce(
        "error_text",
        when(pending.isNull() | queued.isNull(), "unreadable pool status"),
        when(~is_json_object(content), "unreadable pool content"),
    )
    # Valid JSON only has line breaks between tokens, so they are safe to remove.
    single_line_content = replace(replace(content, lit("\n")), lit("\r"))
    success_record = _build_json_object(
        {
            "timestamp": format_string('"%s"', "stamp"),
            "pending_count": pending,
            "queued_count": queued,
            "snapshot": single_line_content,
        }
    )
    error_record = to_json_with_nulls(
        {"timestamp": col("stamp"), "error": col("error")}
    )
    return df.withColumn("error", error).select(
        "node_id",
        utc_date("captured_at").alias("log_date"),
        when(col("error").isNull(), success_record)
        .otherwise(error_record)
        .alias("line_text"),
    )


def parse_pool_polls(lines: DataFrame) -> DataFrame:
    """Parse daily pool log lines into per-poll summaries, excluding the transactions."""

    def extract_poll_columns(line: DumpLine) -> dict[str, Column]:
        succeeded = line.error.isNull()
        return {
            "stamp": line.snapshot_timestamp,
            "failed": ~succeeded,
            "pending_count": when(succeeded, line.pending_count),
            "queued_count": when(succeeded, line.queued_count),
            "pending_senders": array_size(
                array_distinct(map_keys(line.pools["pending"]))
            ),
            "logged_error": line.error,
        }

    log_date = extract_partition_value(col("file_path"), "log_date").try_cast("date")
    return parse_lines(
        lines.select("node_id", log_date.alias("log_date"), "line_text"),
        extract_poll_columns,
    )


def summarize_daily_logs(polls: DataFrame) -> DataFrame:
    """Aggregate record counts, the pending total and the latest poll time per node and day."""
    return polls.groupBy("node_id", "log_date").agg(
        count("*").alias("records"),
        count_if("failed").alias("failed_records"),
        try_sum(coalesce("pending_count", lit(0))).alias("pending_total"),
        F.max(parse_instant(col("stamp"))).alias("last_capture"),
    )


def format_memory_log_lines(responses: DataFrame) -> DataFrame:
    """Format each response as one memory log record, returning ``node_id, line_text``.

    Expects the columns ``node_id, captured_at, body_text``. The four memstats fields are copied verbatim,
    or written as null if missing. If a response is not a JSON object, only its timestamp is logged.
    """
    body = col("body")

    def parse_result(field_type: str) -> Column:
        return parse_partial(
            body, build_struct_ddl({"result": _memstats_schema(field_type)})
        )["result"]

    df = responses.withColumn("body", strip(col("body_text")))
    df = df.withColumns(
        {"texts": parse_result("string"), "values": parse_result("variant")}
    )
    memstats = _build_json_object(
        {
            name: coalesce(_extract_raw_field(name), lit("null"))
            for name in _MEMSTATS_FIELDS
        }
    )
    timestamp = format_instant(period_start("captured_at", 1))
    record = concat(
        timestamp, lit(" "), when(is_json_object(body), memstats).otherwise("")
    )
    return df.select("node_id", record.alias("line_text"))


def parse_memory_polls(files: DataFrame) -> DataFrame:
    """Parse memory logs into one row per poll. Memstats values that are not JSON integers become null."""
    body = col("body")
    df = split_records(files).withColumns(
        {
            "texts": parse_strict(body, _memstats_schema("string")),
            "values": parse_partial(body, _memstats_schema("variant")),
        }
    )
    return df.select(
        "node_id",
        col("timestamp").alias("stamp"),
        col("texts").isNotNull().alias("has_json"),
        *(
            _extract_raw_field(name).try_cast("bigint").alias(column)
            for name, column in _MEMSTATS_FIELDS.items()
        ),
    )


def _memstats_schema(field_type: str) -> str:
    return build_struct_ddl(dict.fromkeys(_MEMSTATS_FIELDS, field_type))


def _extract_raw_field(name: str) -> Column:
    """Return a field's raw JSON text.

    Both parsed forms are needed: string parsing drops quotes, and variant parsing turns 5.0 into 5.
    """
    value = col("values")[name]
    return when(is_string(value), to_json(value)).otherwise(col("texts")[name])


def _build_json_object(fields: dict[str, Column]) -> Column:
    """Build a JSON object string from values that are already JSON-encoded."""
    pairs = (
        concat(lit(f'"{name}":'), value.cast("string"))
        for name, value in fields.items()
    )
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
