"""Text cleaning functions for log data."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    when,
)

ASCII_WHITESPACE = " \t\n\r\f\v"

_REPLACEMENT_CHARACTER = "\ufffd"
_ESCAPES = (("\x1a", "\x1aa"), (_REPLACEMENT_CHARACTER, "\x1ab"))


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace.

    Trimming scans the whole string, so it is only applied to padded values.
    """
    is_padded = reduce(
        operator.or_,
        (text.startswith(char) | text.endswith(char) for char in ASCII_WHITESPACE),
    )
    return when(is_padded, btrim(text, lit(ASCII_WHITESPACE))).otherwise(text)


def first_matching_label(text: Column, labels: Iterable[tuple[str, object]]) -> Column:
    """Return the label of the first ``(substring, label)`` pair that matches the text, or null if none does."""
    case_expr = when(lit(False), None)
    for substring, label in labels:
        case_expr = case_expr.when(text.contains(substring), label)
    return case_expr


def drop_invalid_utf8(text: Column) -> Column:
    """Remove invalid UTF-8 bytes from the text.

    Spark can only replace invalid bytes with U+FFFD. Any U+FFFD already in the input is temporarily
    escaped so that it is not removed along with the replacements.
    """
    cleaned = text
    for char, escape in _ESCAPES:
        cleaned = replace(cleaned, lit(char), lit(escape))
    cleaned = replace(make_valid_utf8(cleaned), lit(_REPLACEMENT_CHARACTER))
    for char, escape in reversed(_ESCAPES):
        cleaned = replace(cleaned, lit(escape), lit(char))
    return when(is_valid_utf8(text), text).otherwise(cleaned)
