"""Streaming jobs for the pool feed: daily logs, the three mempool tables and the transaction registry."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from nodelens.operators.captures import format_pool_log_lines
from nodelens.operators.dump_lines import DEFAULT_LIMITS, SizeLimits
from nodelens.operators.dumps import extract_line_issues
from nodelens.operators.sightings import get_valid_observations
from nodelens.operators.transactions import (
    decode_authorizations,
    count_set_code_transactions,
    with_set_code_counts,
)
from nodelens.plans.mempool_load import DecodedDumps, decode_dumps
from nodelens.schemas import AUTHORIZATIONS, LINE_ISSUES, SNAPSHOTS, TRANSACTIONS, Table
from nodelens.session import run_concurrently
from nodelens.sources.logs import with_line_numbers
from nodelens.storage import persisted
from nodelens.streaming.sinks import start, start_table_sink, store_batch


def _merge_registry_entries(entries: DataFrame) -> DataFrame:
    status = col("last_status")
    status_sort_key = struct(-unix_micros("last_seen"), status.isNull(), status)
    return entries.groupBy("tx_hash").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sighting_rows").alias("sighting_rows"),
        F.min(status_sort_key)["last_status"].alias("last_status"),
        bool_or("is_set_code").alias("is_set_code"),
    )


REGISTRY = Table(
    "transaction_registry",
    {
        "tx_hash": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "sighting_rows": "bigint",
        "last_status": "string",
        "is_set_code": "boolean",
    },
    sort_by=("tx_hash",),
    merge=_merge_registry_entries,
)


def start_pool_log(
    captures: DataFrame, output_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append captures to ``<output_dir>/node_id=<n>/log_date=<UTC date>``, using the capture date even for late data.

    Read from the root directory so that Spark uses the sink's metadata log and skips files from failed attempts.
    """
    writer = (
        format_pool_log_lines(captures)
        .writeStream.format("text")
        .option("path", output_dir)
    )
    return start(writer.partitionBy("node_id", "log_date"), checkpoint, every)


def start_mempool_tables(
    lines: DataFrame,
    base: str,
    checkpoint: str,
    every: str | None = None,
    limits: SizeLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Start a stream that loads dump lines into the three mempool tables and records bad lines in ``line_issues``."""
    write_batch = partial(_write_dump_batch, base)
    return start(
        decode_dumps(lines, limits).writeStream.foreachBatch(write_batch),
        checkpoint,
        every,
    )


def _write_dump_batch(base: str, batch: DataFrame, batch_id: int) -> None:
    decoded = DecodedDumps(batch)
    table_updates = (
        (decoded.transactions, TRANSACTIONS),
        (decode_authorizations(decoded.transactions), AUTHORIZATIONS),
        (
            with_set_code_counts(
                decoded.summaries, count_set_code_transactions(decoded.transactions)
            ),
            SNAPSHOTS,
        ),
        (extract_line_issues(with_line_numbers(decoded.headers)), LINE_ISSUES),
    )
    with persisted(batch):
        # Materialize the cache first; otherwise each writer would parse the lines itself.
        batch.count()
        writers = (
            partial(store_batch, df, base, table, batch_id)
            for df, table in table_updates
        )
        run_concurrently(batch.sparkSession, *writers)


def start_registry(
    transactions: DataFrame, base: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per hash in ``transaction_registry`` as decoded transactions arrive, in any order.

    All aggregates are mergeable, so a micro-batch does not need to look up existing rows.
    """
    entries = get_valid_observations(transactions).select(
        "tx_hash",
        col("snapshot_timestamp").alias("first_seen"),
        col("snapshot_timestamp").alias("last_seen"),
        lit(1).alias("sighting_rows"),
        col("pool_status").alias("last_status"),
        coalesce("is_eip7702", lit(False)).alias("is_set_code"),
    )
    return start_table_sink(
        entries, _merge_registry_entries, base, REGISTRY, checkpoint, every
    )
