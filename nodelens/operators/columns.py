"""Helpers that avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression into every filter that references it, so a value
    would be re-parsed for each condition. Spark does not do this for generator output.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where an expensive column is not null, without re-evaluating it for the filter."""
    return with_column_once(df, name, col(name)).filter(col(name).isNotNull())
