"""Helpers for comparing query results regardless of row order."""

import io
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb

from nodelens.sql_statements import resolve_dependencies, get_statement

_STDOUT_LOCK = threading.Lock()


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps normalized to naive UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_duckdb(statement, data_dir):
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_dependent_sql(dependency, statement, data_dir):
    """Run a statement that depends on one of the library's SQL statements and return its sorted rows."""
    return _sorted_rows(
        run_duckdb(
            resolve_dependencies(f"-- uses: {dependency}\n{statement}"), data_dir
        )
    )


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_matches_statement(query, spark, *data_dirs):
    """Assert that the query and its SQL statement return the same columns and rows for each data directory."""

    def compare_results(data_dir):
        expected = run_duckdb(get_statement(query), data_dir)
        actual = query(spark.newSession(), data_dir)
        assert actual.columns == expected.column_names
        assert_same_rows(collect_rows(actual), _sorted_rows(expected), f"{data_dir}: ")

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare_results, data_dirs))


def assert_same_rows(actual, expected, context=""):
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{context}{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{context}{len(actual)} rows, but {len(expected)} expected"


def _sorted_rows(table):
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    """Build a sort key that compares floats last, so that rounding errors do not determine row order."""
    values = (repr(value) if isinstance(value, list | dict) else value for value in row)
    floats_last = sorted(values, key=lambda value: isinstance(value, float))
    return [(value is None, type(value).__name__, value) for value in floats_last]


def _is_close(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected and type(found) is type(expected)
