"""Read shredded JSON lines using fixed schemas.

Unknown fields are ignored and missing fields are null. Malformed lines produce a row of nulls, and
blank lines are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from nodelens.functions.json_values import parse_strict, build_struct_ddl
from nodelens.functions.paths import extract_partition_value
from nodelens.functions.text import strip
from nodelens.operators.columns import with_column_once
from nodelens.operators.transactions import field_columns, parse_transaction_fields
from nodelens.schemas import LINEAGE_FIELDS, SUMMARY_FIELDS, TRANSACTION_FIELDS
from nodelens.sinks.lines import STAGING_DATE_PREFIX
from nodelens.sources.files import Paths
from nodelens.sources.logs import DEFAULT_NODE, select_all_files, list_files, read_lines


def read_shredded_transactions(
    spark: SparkSession, paths: Paths, node_id: int = DEFAULT_NODE
) -> DataFrame:
    """Read the known transaction and lineage fields, plus ``node_id``, ``folder_date`` and ``line_text``."""
    field_mapping = {**TRANSACTION_FIELDS, **LINEAGE_FIELDS}
    lines = _read_json_lines(spark, paths, node_id)
    parsed_df = with_column_once(
        lines, "members", parse_transaction_fields(col("line_text"), field_mapping)
    )
    return parsed_df.select(
        *lines.columns, *field_columns(col("members"), field_mapping)
    )


def read_shredded_summaries(
    spark: SparkSession, paths: Paths, node_id: int = DEFAULT_NODE
) -> DataFrame:
    """Read the summary fields, plus ``node_id`` and ``folder_date``. Unparseable counts become null."""
    raw_fields = parse_strict(
        col("line_text"), build_struct_ddl(dict.fromkeys(SUMMARY_FIELDS, "string"))
    )
    typed_fields = (
        col("members")[name].try_cast(dtype).alias(name)
        for name, dtype in SUMMARY_FIELDS.items()
    )
    return with_column_once(
        _read_json_lines(spark, paths, node_id), "members", raw_fields
    ).select("node_id", "folder_date", *typed_fields)


def list_shredded_sources(
    spark: SparkSession, paths: Paths, node_id: int = DEFAULT_NODE
) -> DataFrame:
    """Return the ``node_id`` and ``path_hash`` of dump files with a partition under ``paths``, even an empty one."""
    source_key = extract_partition_value(col("file_uri"), "source_key")
    files = list_files(select_all_files(spark, paths), node_id).filter(
        source_key.isNotNull()
    )
    return files.select(
        "node_id", substring_index(source_key, "-", -1).alias("path_hash")
    )


def _read_json_lines(spark: SparkSession, paths: Paths, node_id: int) -> DataFrame:
    lines = with_column_once(
        read_lines(spark, paths, node_id), "line_text", strip(col("line_text"))
    )
    folder_date = extract_partition_value(col("file_uri"), "snapshot_date")
    is_data = (col("line_text") != "") & ~col("file_uri").contains(
        f"/snapshot_date={STAGING_DATE_PREFIX}"
    )
    return lines.filter(is_data).select(
        "node_id", folder_date.alias("folder_date"), "line_text"
    )
