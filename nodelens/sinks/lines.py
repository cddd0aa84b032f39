"""Write the ``line_text`` column to text files."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, concat_ws, count, substring

from nodelens.functions.paths import (
    base_name,
    folder_date,
    extract_partition_value,
    path_hash,
    source_key,
)

SOURCE_PARTITION_COLUMNS = ("snapshot_date", "node_id", "source_key")
# Running jobs write staging data to a date partition with this prefix. Readers skip it.
STAGING_DATE_PREFIX = "_scratch-"

# File names are limited to 255 bytes, and a UTF-8 character can take up to four bytes.
_MAX_KEY_CHARS = 50


def append_lines(
    lines: DataFrame,
    folder: str,
    file_prefix: str = "part",
    max_lines_per_file: int = 0,
) -> int:
    """Append ``line_text`` as new files, partitioned by all other columns, and return the line count."""
    observation = Observation()
    (
        lines.observe(observation, count("*").alias("lines"))
        .write.mode("append")
        .option("mapreduce.output.basename", file_prefix)
        .option("maxRecordsPerFile", max_lines_per_file)
        .partitionBy(*(name for name in lines.columns if name != "line_text"))
        .text(folder)
    )
    return observation.get["lines"]


def with_source_partitions(lines: DataFrame) -> DataFrame:
    """Add the remaining ``SOURCE_PARTITION_COLUMNS`` to rows that have ``node_id`` and ``file_path``.

    The date comes from the file's ``log_date`` partition, falling back to the file name. The key ends
    with a hash of the full path, so similarly named files do not overwrite each other's output.
    """
    path = col("file_path")
    file_name = base_name(path)
    snapshot_date = folder_date(
        coalesce(extract_partition_value(path, "log_date"), file_name)
    )
    key = concat_ws(
        "-", substring(source_key(file_name), 1, _MAX_KEY_CHARS), path_hash(path)
    )
    return lines.withColumns({"snapshot_date": snapshot_date, "source_key": key})


def overwrite_lines_by_source(lines: DataFrame, folder: str) -> None:
    """Write gzip files partitioned by ``SOURCE_PARTITION_COLUMNS``, overwriting only the partitions in ``lines``."""
    (
        lines.select(*SOURCE_PARTITION_COLUMNS, "line_text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("zlib.compress.level", "BEST_SPEED")
        .partitionBy(*SOURCE_PARTITION_COLUMNS)
        .text(folder, compression="gzip")
    )
