"""Read and write WARC files using Spark's built-in file sources, on any file system that Spark supports."""

import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nodelens.functions.times import format_instant
from nodelens.llm.warc_format import (
    BLANK_LINE,
    MAGIC,
    RECORD_SCHEMA,
    compute_payload_digest,
    format_record,
    parse_records,
)
from nodelens.llm.workers import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_by_bytes,
    encode_utf8,
)
from nodelens.operators.keyed import skew_join
from nodelens.storage import change_suffix, stored

FETCHES_PER_FILE = 50_000
COMPRESSION_LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORDS_PER_BATCH = 5_000
_FILE_RECORD_SCHEMA = RECORD_SCHEMA.append(pa.field("file_path", pa.string())).append(
    pa.field("record_no", pa.int64())
)


def write_archives(
    fetches: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetches_per_file: int = FETCHES_PER_FILE,
) -> None:
    """Write ``.warc.gz`` files, with one gzip member per record, to ``output_dir``, which must not already exist.

    ``fetches`` must have ``fetch_id``, ``url``, ``fetched_at``, ``payload``, and three CRLF-delimited text columns
    with no trailing CRLF: ``request_head``, ``response_head`` and ``metadata``. Other columns are ignored.

    Each fetch produces a response record, plus concurrent request and metadata records where those columns are
    not null. Payloads of at least ``min_revisit_bytes`` are deduplicated: only the copy with the minimum
    ``fetch_id`` is stored (nulls last, ties broken by hash), and the others become revisit records. A null payload
    or response head is treated as empty; a null URL or timestamp becomes ``UNKNOWN_URI`` or ``UNKNOWN_DATE``.
    Record ids are derived from the fetch id, URL, timestamp and payload, so rows that match on all four are
    written as duplicates of the same capture.

    Payloads are never truncated, and empty input produces an archive with no records. Payloads are scanned
    twice, and shuffled only if there are too many revisits to broadcast.
    """
    date = replace(format_instant("fetched_at"), lit("+00:00"), lit("Z"))
    rows = fetches.select(
        "fetch_id",
        encode_utf8(coalesce("url", lit(UNKNOWN_URI))).alias("url"),
        coalesce(date, lit(UNKNOWN_DATE)).alias("date"),
        coalesce(col("payload").cast("binary"), lit(b"")).alias("payload"),
        *(
            col(name).cast("binary")
            for name in ("request_head", "response_head", "metadata")
        ),
    ).withColumn("payload_key", unhex(sha2("payload", 256)))
    rows = rows.withColumn(
        "key", unhex(md5(to_json(struct("fetch_id", "url", "date", "payload_key"))))
    )
    revisits = _find_revisits(rows.where(length("payload") >= min_revisit_bytes))
    captures = map_batches(
        rows.join(revisits, "key", "left"), _compress_captures, "value binary"
    )

    # The text writer passes bytes through unchanged and appends a separator to each row. Every capture ends in a
    # zero byte, so strip that byte and use it as the separator. The files then contain only gzip members.
    lines = captures.select(substring("value", 1, length("value") - 1).cast("string"))
    lines.write.option("maxRecordsPerFile", fetches_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    change_suffix(fetches.sparkSession, output_dir, ".txt", ".warc.gz")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.warc.gz`` and ``.warc`` files at a path or glob, returning one row per record.

    The schema is ``RECORD_SCHEMA`` plus ``file_path`` and ``record_no``. ``head`` holds the HTTP head or metadata
    fields as text, and ``payload`` holds the rest, as archived. The payload size and digest are computed, not
    copied from the header. A malformed record is flagged in ``problem`` and does not fail the job, but a corrupt
    gzip stream does. Each file is read by one task: compressed files are streamed, uncompressed ones loaded whole.
    """

    def make_reader(suffix: str):
        return spark.read.options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)

    compressed = make_reader(".warc.gz").text(path, lineSep=MAGIC.decode())
    compressed = compressed.select(
        "_metadata.file_path", col("value").cast("binary").alias("content")
    )
    uncompressed = (
        make_reader(".warc")
        .format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "content")
    )
    return map_batches(
        compressed.union(uncompressed),
        _parse_files,
        from_arrow_schema(_FILE_RECORD_SCHEMA).toDDL(),
    )


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return the ``key`` of each capture with a duplicate payload, and the ``original`` capture that stores it."""
    captures = stored(
        rows.select("fetch_id", "key", "url", "date", "payload_key"), "payload-keys"
    )
    first_capture = F.min(
        struct(
            col("fetch_id").isNull().alias("is_last"), "fetch_id", "key", "url", "date"
        )
    )
    originals = captures.groupBy("payload_key").agg(
        first_capture.alias("original"), count("*").alias("copies")
    )
    duplicates = skew_join(
        captures.select("payload_key", "key"),
        originals.where("copies > 1"),
        "payload_key",
    )
    revisits = duplicates.where(col("key") != col("original.key"))
    return stored(revisits.select("key", "original").distinct(), "revisits")


def _compress_captures(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_bytes(batch["payload"]):
            yield pa.record_batch(
                {
                    "value": [
                        _compress_capture(fetch) for fetch in batch[chunk].to_pylist()
                    ]
                }
            )


def _compress_capture(fetch: dict) -> bytes:
    """Compress each record of a capture as a gzip member, ensuring that the output ends in a zero byte.

    A member ends in the high byte of its uncompressed size. If that is nonzero for the last member (16 MiB or
    more), an empty member is appended.
    """
    members = b"".join(
        [
            zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)
            for record in _format_capture_records(fetch)
        ]
    )
    return members + zlib.compress(b"", wbits=_GZIP_WBITS) if members[-1] else members


def _format_capture_records(fetch: dict) -> Iterator[bytes]:
    common_headers = {
        "WARC-Date": fetch["date"],
        "WARC-Target-URI": quote(fetch["url"], punctuation),
    }
    response_id = _record_id(fetch["key"], 0)
    original = fetch["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": response_id,
        **common_headers,
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["key"], 0)
        headers["WARC-Refers-To-Target-URI"] = quote(original["url"], punctuation)
        headers["WARC-Refers-To-Date"] = original["date"]
    headers["WARC-Payload-Digest"] = f"sha1:{compute_payload_digest(fetch['payload'])}"
    headers["Content-Type"] = "application/http; msgtype=response"
    http_head = (fetch["response_head"] or b"").partition(BLANK_LINE)[0].rstrip(b"\r\n")
    yield format_record(
        headers, http_head + BLANK_LINE + (b"" if original else fetch["payload"])
    )

    companions = (
        (
            "request",
            "application/http; msgtype=request",
            fetch["request_head"],
            BLANK_LINE,
        ),
        ("metadata", "application/warc-fields", fetch["metadata"], b"\r\n"),
    )
    for index, (record_type, content_type, text, terminator) in enumerate(
        companions, 1
    ):
        if text is not None:
            headers = {
                "WARC-Type": record_type,
                "WARC-Record-ID": _record_id(fetch["key"], index),
                **common_headers,
            }
            yield format_record(
                {
                    **headers,
                    "WARC-Concurrent-To": response_id,
                    "Content-Type": content_type,
                },
                text + terminator,
            )


def _record_id(key: bytes, index: int) -> str:
    return f"<{uuid.UUID(int=int.from_bytes(key, 'big') ^ index, version=3).urn}>"


def _parse_files(batches: Batches) -> Batches:
    contents = (
        (path, content.as_py())
        for batch in batches
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"])
    )
    records, buffered_bytes = [], 0
    for path, rows in groupby(contents, itemgetter(0)):
        for index, record in enumerate(
            parse_records(
                chunk for _, content in rows for chunk in content.split(MAGIC)
            )
        ):
            records.append(record | {"file_path": path, "record_no": index})
            buffered_bytes += len(record["payload"])
            if buffered_bytes >= SLICE_BYTES or len(records) == _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, _FILE_RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _FILE_RECORD_SCHEMA)
