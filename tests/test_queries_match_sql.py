"""Compare every deterministic query against an independent reference implementation."""

import re
from collections import Counter, defaultdict

import pytest

from nodelens.analytics.queries import sender_value_totals, top_invalidation_reasons
from nodelens.cli import discover_queries
from nodelens.plans.queries import sample_set_code_transactions, shred_reject_report
from nodelens.sql_statements import get_statement
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    collect_rows,
    run_dependent_sql,
)

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_statement(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, awkward_dir, empty_dir, name):
    assert_matches_statement(
        QUERIES_WITH_SQL[name], spark, data_dir, awkward_dir, empty_dir
    )


def test_reject_report_matches_sql(spark, feed_dir):
    issues_df = shred_reject_report(spark, feed_dir)
    actual = collect_rows(
        issues_df, *issues_df.columns[:-1], issues_df.parser_error.isNotNull()
    )
    assert_same_rows(
        actual,
        run_dependent_sql("skipped_lines", "SELECT * FROM skipped_lines", feed_dir),
    )


def test_query_ignores_extra_table_in_feed_directory(spark, data_dir, tmp_path):
    (tmp_path / "shredded_txs.parquet").symlink_to(f"{data_dir}/shredded_txs.parquet")
    (tmp_path / "transactions").mkdir()
    assert not QUERIES_WITH_SQL["tx_type_profile"](spark, str(tmp_path)).isEmpty()


def test_top_reasons_are_sorted_by_total_descending(spark, data_dir):
    totals = [row.total for row in top_invalidation_reasons(spark, data_dir).collect()]
    assert len(totals) > 1 and totals == sorted(totals, reverse=True)


def test_value_totals_match_arbitrary_precision_arithmetic(spark, feed_dir):
    values_by_sender = defaultdict(lambda: defaultdict(list))
    statement = "SELECT from_address, tx_hash, value_hex FROM sightings WHERE from_address IS NOT NULL"
    for sender, tx_hash, value_hex in run_dependent_sql(
        "sightings", statement, feed_dir
    ):
        is_valid = (
            re.fullmatch("0x[0-9a-fA-F]+", value_hex or "")
            and int(value_hex, 16) < 2**256
        )
        values_by_sender[sender][tx_hash] += [int(value_hex, 16)] if is_valid else []
    expected = []
    for sender, values_by_hash in values_by_sender.items():
        values = [min(tx_values) for tx_values in values_by_hash.values() if tx_values]
        totals = (str(sum(values)), str(max(values))) if values else (None, None)
        expected.append(
            (sender, len(values_by_hash), len(values_by_hash) - len(values), *totals)
        )
    assert_same_rows(collect_rows(sender_value_totals(spark, feed_dir)), expected)


def test_sample_is_subset_of_set_code_transactions(spark, feed_dir):
    statement = (
        "SELECT tx_hash, authorization_count FROM typed_transactions WHERE is_eip7702"
    )
    set_code_rows = run_dependent_sql("typed_transactions", statement, feed_dir)
    sample = collect_rows(sample_set_code_transactions(spark, feed_dir))
    assert len(sample) == min(10, len(set_code_rows))
    assert Counter(sample) <= Counter(set_code_rows)
