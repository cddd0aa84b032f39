"""Convert shredded rows into the ``transactions``, ``authorizations`` and ``snapshots`` tables.

The tables are partitioned by UTC snapshot date. A run on files replaces only the rows from those source
files. A run on DataFrames overwrites every date partition in its input, so the input must be complete for
those dates across all nodes. Reruns are idempotent, even after an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from nodelens.operators.transactions import (
    decode_authorizations,
    decode_summaries,
    decode_transactions,
    count_set_code_transactions,
    with_set_code_counts,
)
from nodelens.plans.partial_load import replace_sources
from nodelens.plans.reports import Report, report
from nodelens.schemas import AUTHORIZATIONS, SNAPSHOTS, TRANSACTIONS
from nodelens.session import run_concurrently
from nodelens.sinks.tables import clear_day_partitions, overwrite_partitions
from nodelens.sources.files import Paths
from nodelens.sources.logs import DEFAULT_NODE
from nodelens.sources.shredded import (
    read_shredded_summaries,
    read_shredded_transactions,
    list_shredded_sources,
)
from nodelens.sources.tables import Days, read_days
from nodelens.storage import persisted


def convert_shredded(
    spark: SparkSession,
    transaction_paths: Paths,
    summary_paths: Paths,
    base: str,
    node_id: int = DEFAULT_NODE,
) -> Report:
    """Convert entire shredded datasets or a subset of their folders; see :mod:`nodelens.plans.partial_load`."""
    with (
        persisted(
            decode_transactions(
                read_shredded_transactions(spark, transaction_paths, node_id)
            )
        ) as transactions,
        persisted(
            decode_summaries(read_shredded_summaries(spark, summary_paths, node_id))
        ) as summaries,
    ):
        return replace_sources(
            transactions,
            summaries,
            list_shredded_sources(spark, summary_paths, node_id),
            base,
        )


def convert(shredded: DataFrame, summaries: DataFrame, base: str) -> Report:
    """Write the three mempool tables under ``base``, overwriting entire date partitions."""
    return write_mempool_tables(
        decode_transactions(shredded), decode_summaries(summaries), base
    )


def write_mempool_tables(
    transactions: DataFrame,
    summaries: DataFrame,
    base: str,
    from_same_lines: bool = False,
) -> Report:
    """Write the three mempool tables from decoded rows.

    ``transactions`` is computed once. The other two tables are derived from the files just written,
    reading only a few columns of the set-code rows. Stale authorizations are removed for every date
    whose transactions are replaced. If ``from_same_lines`` is set, both inputs come from the same dump
    lines, so a date with only summaries has no transactions and any from earlier runs are cleared.
    """
    spark = transactions.sparkSession
    transaction_report, transaction_days = write_transactions(transactions, base)
    stored_df = read_days(spark, base, TRANSACTIONS, transaction_days)
    (authorization_report, authorization_days), (snapshot_report, snapshot_days) = (
        run_concurrently(
            spark,
            lambda: write_authorizations(stored_df, base),
            lambda: write_snapshots(summaries, stored_df, base),
        )
    )
    affected_days = (
        transaction_days | snapshot_days if from_same_lines else transaction_days
    )
    clear_day_partitions(spark, base, TRANSACTIONS, affected_days - transaction_days)
    clear_day_partitions(
        spark, base, AUTHORIZATIONS, affected_days - authorization_days
    )
    return transaction_report | authorization_report | snapshot_report


def write_transactions(transactions: DataFrame, base: str) -> tuple[Report, Days]:
    """Write the ``transactions`` table. Return the report and overwritten dates."""
    result = overwrite_partitions(
        transactions, base, TRANSACTIONS, type4_transactions=count_if("is_eip7702")
    )
    return report(transactions=result.rows, **result.measures), result.partitions


def write_authorizations(transactions: DataFrame, base: str) -> tuple[Report, Days]:
    """Write the ``authorizations`` table from decoded transactions. Return the report and overwritten dates."""
    result = overwrite_partitions(
        decode_authorizations(transactions), base, AUTHORIZATIONS
    )
    return report(authorizations=result.rows), result.partitions


def write_snapshots(
    summaries: DataFrame, transactions: DataFrame, base: str
) -> tuple[Report, Days]:
    """Write the ``snapshots`` table from decoded inputs. Return the report and overwritten dates."""
    result = overwrite_partitions(
        with_set_code_counts(summaries, count_set_code_transactions(transactions)),
        base,
        SNAPSHOTS,
    )
    return report(snapshots=result.rows), result.partitions
