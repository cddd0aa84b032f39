"""Decode hex quantities: numbers encoded as ``0x`` followed by one or more hex digits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    greatest,
    length,
    lit,
    octet_length,
    shiftright,
    substr,
    substring,
    when,
)

_QUANTITY = r"\A0x[0-9a-fA-F]+\z"
_QUANTITY_WITHIN_64_BITS = r"\A0x0*[0-9a-fA-F]{1,16}\z"


def is_quantity(text: Column) -> Column:
    """Check whether the text is a well-formed hex quantity of any size."""
    return text.rlike(_QUANTITY)


def hex_to_long(text: Column) -> Column:
    """Convert a hex quantity to bigint. Return null for invalid input or values >= 2^63."""
    digits = substr(text, lit(3))
    return when(
        text.rlike(_QUANTITY_WITHIN_64_BITS), conv(digits, 16, 10).try_cast("bigint")
    )


def hex_to_int(text: Column) -> Column:
    """Convert a hex quantity to int, or null if invalid or >= 2^31. Single digits (e.g. type codes) use a fast path."""
    is_single_digit = (octet_length(text) == 3) & text.between("0x0", "0x9")
    return when(is_single_digit, substring(text, 3, 1).cast("int")).otherwise(
        hex_to_long(text).try_cast("int")
    )


def calldata_size(text: Column) -> Column:
    """Count the whole bytes after the two-character prefix, returning 0 for null. Digits are not validated."""
    return shiftright(greatest(length(text) - 2, lit(0)), 1)
