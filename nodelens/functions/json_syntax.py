"""Workarounds for Spark's JSON parser, which cannot locate syntax errors or preserve every value verbatim."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    expr,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from nodelens.functions.binding import bind

# JSON token patterns. Repetition is always possessive so that long input cannot overflow the regex engine's stack.
_WHITESPACE = r"[ \t\r\n]*+"
_OPEN_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'{_OPEN_STRING}"'
_VALUE_END = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null|[}\]])"
)
# Matches a token only if the next token is allowed to follow it.
_TOKEN_TRANSITION = "|".join(
    [
        rf'\{{{_WHITESPACE}(?=["}}])',
        rf"\[{_WHITESPACE}(?![,:}}])",
        rf"[,:]{_WHITESPACE}(?![,:}}\]])",
        rf"{_STRING}{_WHITESPACE}(?=[,:}}\]])",
        rf"{_VALUE_END}{_WHITESPACE}(?=[,}}\]])",
    ]
)
_LAST_TOKEN = rf"(?:[{{\[,:]|{_STRING}|{_VALUE_END}){_WHITESPACE}|{_OPEN_STRING}"
_VALID_PREFIX = (
    rf"\A{_WHITESPACE}(?:(?![,:}}\]])(?:{_TOKEN_TRANSITION})*+(?:{_LAST_TOKEN})?+)?+"
)

_NEXT_FLOAT = rf'\G((?:[^"\d-]++|{_STRING}|-?\d++(?![.eE]))*+)(-?\d++[.eE][\d.eE+-]++)'
# The escape markers are Unicode noncharacters, which are reserved for internal use.
_FRACTION_MARK = "\ufdd0\ufdd1\ufdd2"
_DEPTH_MARK = "\ufdd3\ufdd4\ufdd5"
_THROUGH_NEXT_BRACKET = rf'(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'
# The parser reads any nesting depth, but can only serialize a value back to text up to 1,000 levels.
_ESCAPE_DEPTH = 500


def describe_syntax_error(text: Column) -> Column:
    """Return an error message for invalid JSON, including the 1-based character position.

    Reports the first token that is invalid or cannot follow the previous token. Nesting is not tracked,
    so errors that only involve nesting are reported at the end of the input.
    """

    def format_error(position: Column) -> Column:
        char = substr(text, position, lit(1))
        unexpected = format_string("unexpected `%s`", char)
        reason = when(char == "", "incomplete or misnested value").otherwise(unexpected)
        return format_string("%s at character %d", reason, position)

    return bind(length(regexp_extract(text, _VALID_PREFIX, 0)) + 1, format_error)


def escape_floats(json_text: Column) -> Column:
    """Escape numbers with a fraction or exponent as marker-prefixed strings so that parsing cannot round them."""
    return regexp_replace(json_text, _NEXT_FLOAT, f'$1"{_FRACTION_MARK}$2"')


def restore_fractions(json_text: Column) -> Column:
    """Restore the numbers escaped by :func:`escape_floats`."""
    return regexp_replace(json_text, rf'"{_FRACTION_MARK}([\d.eE+-]++)"', "$1")


def escape_deep_nesting(json_text: Column) -> Column:
    """Escape deeply nested values in single-line JSON as marker-delimited hex strings."""

    def scan_token(state: Column, token: Column) -> Column:
        is_opening = (token.endswith("[") | token.endswith("{")).cast("int")
        end = state.end + length(token)
        is_boundary = state.depth + is_opening == _ESCAPE_DEPTH
        offsets = when(
            is_boundary, array_append(state.cuts, end - is_opening)
        ).otherwise(state.cuts)
        return struct(
            (state.depth + 2 * is_opening - 1).alias("depth"),
            end.alias("end"),
            offsets.alias("cuts"),
        )

    def join_segments(state: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            text = substring(
                json_text,
                start + 1,
                coalesce(get(state.cuts, index + 1), state.end) - start,
            )
            escaped = format_string(f'"{_DEPTH_MARK}%s{_DEPTH_MARK}"', F.hex(text))
            return when(index % 2 == 0, text).otherwise(escaped)

        return array_join(transform(state.cuts, build_segment), "")

    initial_state = expr(
        "CAST((0, 0, array(0)) AS struct<depth: int, end: int, cuts: array<int>>)"
    )
    return aggregate(
        regexp_extract_all(json_text, lit(_THROUGH_NEXT_BRACKET), 0),
        initial_state,
        scan_token,
        join_segments,
    )


def unescape_deep_nesting(json_text: Column) -> Column:
    """Restore the values escaped by :func:`escape_deep_nesting`."""
    parts = split(json_text, f'"{_DEPTH_MARK}|{_DEPTH_MARK}"')
    restored = transform(
        parts,
        lambda part, i: when(i % 2 == 0, part).otherwise(unhex(part).cast("string")),
    )
    return when(json_text.contains(_DEPTH_MARK), array_join(restored, "")).otherwise(
        json_text
    )
