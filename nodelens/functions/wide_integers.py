"""Exact sums of 256-bit amounts, which exceed the precision of Spark's numeric types.

Amounts are stored as 64 hex digits, so lexicographic order matches numeric order. To sum them, split each
into eight 32-bit limbs and sum each limb as a decimal, which is a standard aggregation with map-side
combining. Carries are propagated only once per result row, during formatting.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    regexp_replace,
    right,
    struct,
    substr,
    substring,
    try_add,
    try_multiply,
    when,
)

LIMBS = 8

_HEX_DIGITS_PER_LIMB = 8
_HEX_DIGITS = LIMBS * _HEX_DIGITS_PER_LIMB
_QUANTITY_WITHIN_256_BITS = rf"\A0x0*[0-9a-fA-F]{{1,{_HEX_DIGITS}}}\z"

# In practice, nearly all amounts fit in this many limbs, and their totals fit in a Spark decimal.
_NARROW_LIMBS = 3

# A 24-digit limb sum supports 10^14 amounts, whose total has at most 92 decimal digits.
_LIMB_SUM_TYPE = "decimal(24, 0)"
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"
_GROUP_DIGITS = 9
_NUM_GROUPS = 11
_GROUP_BASE = 10**_GROUP_DIGITS


def normalize_uint256_hex(text: Column) -> Column:
    """Normalize a hex quantity to 64 lowercase hex digits. Return null for invalid input or values >= 2^256."""
    padded = concat(lit("0" * _HEX_DIGITS), substr(text, lit(3)))
    return when(
        text.rlike(_QUANTITY_WITHIN_256_BITS), lower(right(padded, lit(_HEX_DIGITS)))
    )


def split_into_limbs(digits: Column) -> list[Column]:
    """Split 64 hex digits into 32-bit limbs, least significant first."""
    starts = range(_HEX_DIGITS - _HEX_DIGITS_PER_LIMB + 1, 0, -_HEX_DIGITS_PER_LIMB)
    return [
        conv(substring(digits, start, _HEX_DIGITS_PER_LIMB), 16, 10).cast(
            _LIMB_SUM_TYPE
        )
        for start in starts
    ]


def limbs_to_decimal_string(limb_sums: Sequence[Column]) -> Column:
    """Combine limbs into a decimal string without leading zeros. A limb may exceed 32 bits."""
    is_narrow = greatest(*limb_sums[_NARROW_LIMBS:]) == 0
    narrow_total = lit(0)
    for limb in reversed(limb_sums[:_NARROW_LIMBS]):
        narrow_total = try_add(
            try_multiply(narrow_total, lit(16**_HEX_DIGITS_PER_LIMB)), limb
        )
    return coalesce(
        when(is_narrow, narrow_total.cast("string")), _long_multiplication(limb_sums)
    )


def _long_multiplication(limb_sums: Sequence[Column]) -> Column:
    group_sums = [
        _group_sum_before_carry(limb_sums, group_idx)
        for group_idx in range(_NUM_GROUPS)
    ]

    def propagate_carry(acc: Column, group_sum: Column) -> Column:
        total = acc["carry"] + group_sum
        digits = total % _GROUP_BASE
        return struct(
            ((total - digits) / _GROUP_BASE).cast(_WIDE_DECIMAL_TYPE).alias("carry"),
            concat(lpad(digits.cast("string"), _GROUP_DIGITS, "0"), acc["text"]).alias(
                "text"
            ),
        )

    initial = struct(
        lit(0).cast(_WIDE_DECIMAL_TYPE).alias("carry"), lit("").alias("text")
    )
    return regexp_replace(
        aggregate(array(*group_sums), initial, propagate_carry)["text"],
        r"\A0+(?=\d)",
        "",
    )


def _group_sum_before_carry(limb_sums: Sequence[Column], group_idx: int) -> Column:
    """Sum the limbs' contributions to one group of nine decimal digits."""
    terms = [lit(0)]
    for limb_idx, limb in enumerate(limb_sums):
        factor = (
            16 ** (_HEX_DIGITS_PER_LIMB * limb_idx)
            // _GROUP_BASE**group_idx
            % _GROUP_BASE
        )
        if factor:
            terms.append(limb.cast(_LIMB_SUM_TYPE) * factor)
    return reduce(operator.add, terms).cast(_WIDE_DECIMAL_TYPE)
