"""Read plain or gzip log files along with their source metadata.

For a single node, pass its ``node_id``; the files can be in any location. For a fleet, store each node's
files under a ``node_id=<n>`` folder and pass a glob such as ``/mirror/node_id=*/logs``. The node ID is
then parsed from the path, and ``file_path`` is relative to that folder, so results do not
depend on the mirror's location.

Invalid UTF-8 bytes are dropped. A corrupt archive fails the job.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    when,
    xxhash64,
)

from nodelens.functions.paths import base_name, extract_partition_value, uri_to_path
from nodelens.functions.text import drop_invalid_utf8
from nodelens.operators.columns import with_column_once
from nodelens.operators.ordered import with_previous
from nodelens.session import get_target_parallelism
from nodelens.sources.files import FileSelection, Paths, as_list
from nodelens.storage import has_folder

DEFAULT_NODE = 0

# Maximum size of a gzip file that is parsed in a single task.
LARGE_FILE_BYTES = 32 * 2**20

# Assumed gzip compression ratio for log text.
_COMPRESSION_RATIO = 8

_FRAGMENTS_PER_BLOCK = 1024


def select_all_files(spark: SparkSession, paths: Paths) -> FileSelection:
    """Select the given files and, recursively, all files in the given folders."""
    return FileSelection(spark, lambda: spark.read, paths)


def read_lines(
    spark: SparkSession,
    paths: Paths,
    node_id: int = DEFAULT_NODE,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read lines from the files matched by :func:`select_all_files`. See :func:`scan_lines` for the schema."""
    return scan_lines(select_all_files(spark, paths), node_id, large_file_bytes)


class LogFolders:
    """Non-recursive reader for the files in ``folders`` whose names start with ``prefix``.

    A missing folder raises ``FileNotFoundError``; a folder with no matching files yields no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Paths,
        prefix: str,
        node_id: int = DEFAULT_NODE,
    ):
        for folder in as_list(folders):
            if not has_folder(spark, folder):
                raise FileNotFoundError(f"No such log folder: {folder}")
        self._files = FileSelection(spark, lambda: spark.read, folders, prefix)
        self._node_id = node_id

    @cached_property
    def file_count(self) -> int:
        """The number of files, including empty ones."""
        return self._files.listing().count()

    def lines(self) -> DataFrame:
        """Return one row per line. See :func:`scan_lines` for the schema."""
        return scan_lines(self._files, self._node_id)

    def whole_files(self) -> DataFrame:
        """Return one ``node_id, file_name, file_text`` row per non-empty file."""
        return scan_whole_files(self._files, self._node_id)

    def parts(self, start_pattern: str, delimiter: str) -> DataFrame:
        """Like :meth:`whole_files`, but split each file into chunks of about 1,000 records, ordered by ``part_no``.

        Files are split before matches of ``start_pattern``, even mid-line. Every match must contain the
        ``delimiter`` character. Using it as the line separator instead of a newline allows a file of any
        size or line length to be read in parallel.
        """
        fragments = _with_source_metadata(
            self._files.read(_with_uri, separator=delimiter), self._node_id
        )
        return _reassemble_records(fragments, start_pattern, delimiter)


def scan_lines(
    files: FileSelection, node_id: int, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read lines as ``node_id, file_uri, file_path, file_name, line_no, line_text``.

    ``line_no`` is null because the number of lines before an input split is unknown. An additional
    ``line_position`` column lets :func:`with_line_numbers` compute it.

    Gzip is not splittable, so the task reading a large gzip file only decompresses it and shuffles its
    lines into a number of buckets proportional to the file size. Large gzip files are separated from the
    rest at planning time, so each file is read once and lines from other files are not shuffled.
    """
    file_size = col("_metadata.file_size")
    is_large_gzip = _is_gzip() & (file_size > large_file_bytes)
    salt = pmod(
        xxhash64("value"), ceil(file_size * _COMPRESSION_RATIO / large_file_bytes)
    )
    num_partitions = get_target_parallelism(files.spark)
    partition_id = pmod(F.hash("_metadata.file_path") + salt, lit(num_partitions)).cast(
        "int"
    )

    def repartition_large_files(scan: DataFrame) -> DataFrame:
        shuffled_df = (
            _with_uri(scan.filter(is_large_gzip), partition_id.alias("task"))
            .repartitionById(num_partitions, "task")
            .drop("task")
        )
        if scan.isStreaming:
            shuffled_df = shuffled_df.withColumn("line_position", lit(None))
        return _with_uri(scan.filter(~is_large_gzip)).union(shuffled_df)

    lines = _with_source_metadata(files.read(repartition_large_files), node_id)
    return lines.withColumn("line_no", lit(None).cast("bigint")).withColumnRenamed(
        "value", "line_text"
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Populate ``line_no`` for rows read from files. Requires a row for every line, ideally without the text column.

    Streaming scans cannot assign row IDs, so a micro-batch must still be in its original read order.
    Streamed lines from large gzip files have already been shuffled, so their ``line_no`` stays null.
    """
    if "line_position" not in df.columns:
        return df
    is_from_stream = dict(df.dtypes)["line_position"] == "bigint"
    positioned_df = (
        df.withColumn("line_position", _line_position("line_position"))
        if is_from_stream
        else df
    )
    segment_id = col("line_position.stretch")
    numbered_df = with_previous(
        positioned_df, ["node_id", "file_path"], ["line_position"], segment_id
    )
    return numbered_df.withColumn(
        "line_no", when(segment_id.isNotNull(), col("position"))
    ).select(*df.columns)


def scan_whole_files(files: FileSelection, node_id: int) -> DataFrame:
    """Read whole files as ``node_id, file_name, file_text``, skipping empty ones."""
    contents = _with_source_metadata(files.read(_with_uri, whole=True), node_id).filter(
        col("value") != ""
    )
    return contents.select("node_id", "file_name", col("value").alias("file_text"))


def list_files(files: FileSelection, node_id: int) -> DataFrame:
    """Return one ``file_uri, node_id, file_path, file_name`` row per file, including empty files."""
    return _with_node_and_path(files.listing(), node_id)


def _with_uri(scan: DataFrame, *more: Column) -> DataFrame:
    split_start = col("_metadata.file_block_start")
    position = split_start if scan.isStreaming else _line_position(split_start)
    return scan.select(
        col("_metadata.file_path").alias("file_uri"),
        "value",
        position.alias("line_position"),
        *more,
    )


def _line_position(split_start: Column | str) -> Column:
    """Build a sort key that preserves line order within a file.

    ``stretch`` identifies a segment of up to 2^20 lines in one split. A task has at most 2^13 segments.
    """
    row_in_task = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    segment_id = shiftleft(split_start, 13) + shiftright(row_in_task, 20)
    return struct(segment_id.alias("stretch"), row_in_task.alias("row"))


def _with_source_metadata(df: DataFrame, node_id: int) -> DataFrame:
    return with_column_once(
        _with_node_and_path(df, node_id), "value", drop_invalid_utf8(col("value"))
    )


def _with_node_and_path(df: DataFrame, node_id: int) -> DataFrame:
    """Add ``node_id`` and the node-local ``file_path`` and ``file_name``."""
    uri = col("file_uri")
    parsed_node_id = extract_partition_value(uri, "node_id").try_cast("bigint")
    path = uri_to_path(
        when(col("node_id").isNull(), uri).otherwise(_node_relative_path(uri))
    )
    df = with_column_once(
        with_column_once(df, "node_id", parsed_node_id), "file_path", path
    )
    return df.withColumns(
        {
            "node_id": coalesce("node_id", lit(node_id)),
            "file_name": base_name("file_path"),
        }
    )


def _reassemble_records(
    fragments: DataFrame, start_pattern: str, delimiter: str
) -> DataFrame:
    """Concatenate delimited fragments into blocks and reassemble records that span block boundaries.

    Each block has a head (text before its first record), a body (complete records) and a tail (its last record
    onward). Only heads and tails, about one record per block, need to be sorted across the whole file.
    """
    file_keys = ["node_id", "file_uri", "file_name"]
    position = col("line_position")
    text = col("text")
    block_id = struct(
        position["stretch"], floor(position["row"] / _FRAGMENTS_PER_BLOCK)
    ).alias("block")
    sorted_values = sort_array(collect_list(struct(position["row"], "value")))["value"]
    blocks = fragments.groupBy(*file_keys, block_id).agg(
        concat_ws(delimiter, lit(""), sorted_values).alias("text")
    )
    blocks = with_column_once(
        blocks, "head", regexp_extract(text, rf"(?s)\A(.*?)(?:{start_pattern}|\z)", 1)
    )
    blocks = with_column_once(
        blocks, "tail", regexp_extract(text, rf"(?s)\A.*({start_pattern}.*)", 1)
    )
    body = substring(
        text, length("head") + 1, length(text) - length("head") - length("tail")
    )
    sections = blocks.select(
        *file_keys,
        "block",
        posexplode(array("head", body, "tail")).alias("piece", "text"),
    )

    sort_key = struct("block", "piece")
    boundary_window = Window.partitionBy(*file_keys, "body_of").orderBy(
        "block", "piece"
    )
    return (
        sections.filter(text != "")
        .withColumn("body_of", when(col("piece") == 1, col("block")))
        .withColumn(
            "part_no", F.max(when(col("piece") > 0, sort_key)).over(boundary_window)
        )
        .filter(col("part_no").isNotNull())
        .groupBy(*file_keys, "body_of", "part_no")
        .agg(
            array_join(
                sort_array(collect_list(struct(sort_key, text)))["text"], ""
            ).alias("file_text")
        )
        .drop("file_uri", "body_of")
    )


def _is_gzip() -> Column:
    return col("_metadata.file_name").endswith(".gz")


def _node_relative_path(uri: Column) -> Column:
    node_id_and_path = substring_index(uri, "/node_id=", -1)
    return substr(node_id_and_path, instr(node_id_and_path, "/"))
