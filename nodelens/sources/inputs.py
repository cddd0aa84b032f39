"""Input sources for reports and models. Callers choose between raw feeds and the jobs' output tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nodelens.operators import memory, traces
from nodelens.rules import DEFAULT_RULES, Rule
from nodelens.schemas import (
    GETH_METRICS_SUMMARY,
    MEMSTATS,
    SNAPSHOTS,
    TRANSACTIONS,
    Table,
)
from nodelens.sources.feeds import Feeds
from nodelens.sources.tables import read_table
from nodelens.storage import exists


@dataclass(frozen=True)
class StoredTables:
    """Exposes the tables under ``base`` through the same typed DataFrame properties as ``Feeds``.

    ``rules`` must match those used to load the trace logs. Reading a missing table raises ``FileNotFoundError``.
    """

    spark: SparkSession
    base: str
    rules: Sequence[Rule] = DEFAULT_RULES

    @property
    def transactions(self) -> DataFrame:
        """The ``transactions`` table."""
        return self._read(TRANSACTIONS)

    @property
    def snapshots(self) -> DataFrame:
        """The ``snapshots`` table."""
        return self._read(SNAPSHOTS)

    @property
    def metrics_summary(self) -> DataFrame:
        """The ``geth_metrics_summary`` table."""
        return self._read(GETH_METRICS_SUMMARY)

    @property
    def events(self) -> DataFrame:
        """Discard events reconstructed from the summary, limited to the detail in its per-minute counts."""
        return traces.summary_to_events(self.metrics_summary, self.rules)

    @property
    def memory_series(self) -> DataFrame:
        """One memory sample per node and timestamp."""
        return memory.memory_series(self._read(MEMSTATS))

    # Aliases for compatibility with Feeds, which has cheaper or separate sources for these.
    delegation_transactions = transactions
    summaries = snapshots
    metric_counts = metrics_summary
    events_by_kind = events

    def _read(self, table: Table) -> DataFrame:
        if not exists(self.spark, table.path(self.base)):
            raise FileNotFoundError(f"No job has stored {table.path(self.base)}")
        return read_table(self.spark, self.base, table)


InputSource = str | StoredTables


def open_input(spark: SparkSession, source: InputSource) -> Feeds | StoredTables:
    """Resolve an input source. A path is always treated as a feeds folder, regardless of its contents."""
    return source if isinstance(source, StoredTables) else Feeds(spark, source)
