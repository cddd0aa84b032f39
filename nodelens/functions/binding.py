"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of inlining it at every reference.

    Spark has no ``let``. Aggregating an empty array emulates it by passing the initial value to the finish function.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))
