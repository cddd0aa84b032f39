"""Spark jobs for the pool snapshots, trace logs and memory logs of Ethereum nodes."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nodelens.analytics import queries as analytics_queries
from nodelens.audits import queries as audit_queries
from nodelens.functions.paths import DEFAULT_YEAR
from nodelens.models import queries as model_queries
from nodelens.operators.memory import MEMORY_FILE_PREFIX
from nodelens.operators.traces import TRACE_FILE_PREFIX, pool_events
from nodelens.plans import queries as job_queries
from nodelens.plans.capture_logs import append_memory_responses, append_pool_captures
from nodelens.plans.convert import convert_shredded
from nodelens.plans.inspection import run_sql
from nodelens.plans.memory_load import load_memory_folders
from nodelens.plans.mempool_load import load_dumps
from nodelens.plans.refresh import refresh_from_files
from nodelens.plans.reports import Report
from nodelens.plans.shred import shred_dumps
from nodelens.plans.trace_load import load_trace_folders
from nodelens.rules import DEFAULT_RULES, Rule, rules_from_table
from nodelens.session import build_session
from nodelens.sources.inputs import InputSource, StoredTables
from nodelens.sources.logs import DEFAULT_NODE
from nodelens.streaming.memory import start_memory_samples
from nodelens.streaming.mempool import start_mempool_tables
from nodelens.streaming.sources import stream_lines, stream_whole_files
from nodelens.streaming.traces import start_trace_metrics


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name. Each runs on a directory of feed tables."""
    return {
        name: function
        for module in (job_queries, audit_queries, analytics_queries, model_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_reports() -> dict[str, Callable[[SparkSession, InputSource], DataFrame]]:
    """Return the named queries that can also run on the stored tables."""
    return {
        name: query
        for name, query in discover_queries().items()
        if InputSource in inspect.get_annotations(query).values()
    }


_ARGUMENTS = {
    "captures": {"help": "Parquet table of captured replies"},
    "logs": {"help": "folder of logs, or a glob of folders"},
    "dumps": {"help": "dump file, folder or glob; plain or gzip"},
    "transactions": {"help": "folder of shredded transactions"},
    "summaries": {"help": "folder of shredded snapshot summaries"},
    "base": {"help": "folder that holds the result tables"},
    "checkpoint": {"help": "folder in which the stream records its progress"},
    "statement": {"help": "a Spark SQL query over the six tables"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(discover_queries()),
        "metavar": "name",
    },
    "report": {
        "help": "one of: %(choices)s",
        "choices": sorted(discover_reports()),
        "metavar": "report",
    },
    "feeds": {"help": "folder of feed tables"},
    "--node": {
        "help": "node of the files that lie below no node_id=<n> folder",
        "type": int,
        "default": DEFAULT_NODE,
    },
    "--rules": {
        "help": "Parquet table of rule_no, needle, metric_name to use in place of the built-in rules"
    },
    "--year": {
        "help": "year of the trace files whose path holds no date",
        "type": int,
        "default": DEFAULT_YEAR,
    },
    "--load-no": {
        "help": "add to the stored rows under this number instead of rebuilding",
        "type": int,
    },
    "--every": {
        "help": 'keep running at an interval such as "1 minute" instead of stopping when caught up'
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
    "--rows": {"help": "how many rows to show", "type": int, "default": 50},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job prints its report as JSON, and a query shows or writes its rows."""
    args = _build_parser().parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.run(spark, args)
    if isinstance(result, Report):
        print(json.dumps(asdict(result)))
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nodelens", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless given to spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(usage: str, summary: str, handler: Callable) -> None:
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "log-pool captures logs",
        "append captured pool replies to the daily dump logs",
        lambda spark, a: append_pool_captures(spark.read.parquet(a.captures), a.logs),
    )
    add_command(
        "log-memory captures logs",
        "append captured memory replies to the memory logs",
        lambda spark, a: append_memory_responses(
            spark.read.parquet(a.captures), a.logs
        ),
    )
    add_command(
        "shred dumps transactions summaries --node",
        "shred dumps into JSON lines",
        lambda spark, a: shred_dumps(
            spark, a.dumps, a.transactions, a.summaries, a.node
        ),
    )
    add_command(
        "convert transactions summaries base --node",
        "convert shredded JSON lines into the three mempool tables",
        lambda spark, a: convert_shredded(
            spark, a.transactions, a.summaries, a.base, a.node
        ),
    )
    add_command(
        "mempool dumps base --node",
        "load dumps straight into the three mempool tables",
        lambda spark, a: load_dumps(spark, a.dumps, a.base, a.node),
    )
    add_command(
        "traces logs base --node --rules --year --load-no",
        "load trace logs into per-minute discard counts",
        lambda spark, a: load_trace_folders(
            spark,
            a.logs,
            a.base,
            a.node,
            _load_rules(spark, a.rules),
            a.year,
            a.load_no,
        ),
    )
    add_command(
        "memory logs base --node --load-no",
        "load memory logs into a time series",
        lambda spark, a: load_memory_folders(spark, a.logs, a.base, a.node, a.load_no),
    )
    add_command(
        "refresh dumps logs base --node --rules --year",
        "build all six tables",
        lambda spark, a: refresh_from_files(
            spark, a.dumps, a.logs, a.base, a.node, _load_rules(spark, a.rules), a.year
        ),
    )
    add_command(
        "watch-mempool dumps base checkpoint --node --every",
        "keep the three mempool tables current as dump files land",
        _watch_mempool,
    )
    add_command(
        "watch-traces logs base checkpoint --node --rules --year --every",
        "keep the discard counts and their summary current as trace logs land",
        _watch_traces,
    )
    add_command(
        "watch-memory logs base checkpoint --node --every",
        "keep the memory series current as memory logs land",
        _watch_memory,
    )
    add_command(
        "sql base statement --output --rows",
        "query the six tables",
        lambda spark, a: run_sql(spark, a.base, a.statement),
    )
    add_command(
        "query name feeds --output --rows",
        "run a named job, audit, report or model on feed tables",
        lambda spark, a: discover_queries()[a.name](spark, a.feeds),
    )
    add_command(
        "report report base --rules --output --rows",
        "run a named report or model on the stored tables",
        lambda spark, a: discover_reports()[a.report](
            spark, StoredTables(spark, a.base, _load_rules(spark, a.rules))
        ),
    )
    return parser


def _load_rules(spark: SparkSession, path: str | None) -> Sequence[Rule]:
    return rules_from_table(spark.read.parquet(path)) if path else DEFAULT_RULES


def _watch_mempool(spark: SparkSession, a: argparse.Namespace) -> StreamingQuery:
    return start_mempool_tables(
        stream_lines(spark, a.dumps, node_id=a.node), a.base, a.checkpoint, a.every
    )


def _watch_traces(spark: SparkSession, a: argparse.Namespace) -> StreamingQuery:
    events = pool_events(
        stream_lines(spark, a.logs, TRACE_FILE_PREFIX, a.node),
        _load_rules(spark, a.rules),
        a.year,
    )
    return start_trace_metrics(events, a.base, a.checkpoint, a.every)


def _watch_memory(spark: SparkSession, a: argparse.Namespace) -> StreamingQuery:
    files = stream_whole_files(spark, a.logs, MEMORY_FILE_PREFIX, a.node)
    return start_memory_samples(files, a.base, a.checkpoint, a.every)
