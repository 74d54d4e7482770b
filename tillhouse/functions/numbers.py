"""Strict numeric parsing of trimmed strings, and exact monetary aggregates.

A valid number has an optional sign, ASCII digits, at most one decimal point and a magnitude below
10^14. Strings with exponents, separators or currency symbols parse to null. No floating-point
arithmetic is used, so three units at 1.005 cost 3.02.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_18_4 = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

_INTEGER_PART_PATTERN = r"^[+-]?(?=\.?\d)0*+\d{0,14}+"
_NUMBER_PATTERN = _INTEGER_PART_PATTERN + r"(?:\.\d*+)?\z"
_INTEGER_PATTERN = _INTEGER_PART_PATTERN + r"(?:\.0*+)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse a number to four decimal places, rounding half away from zero."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(DECIMAL_18_4))


def parse_truncated_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero: '0420.7' becomes 420."""
    return F.when(text.rlike(_NUMBER_PATTERN), _integer_part(text))


def parse_exact_integer(text: Column) -> Column:
    """Parse an integer, rejecting non-zero fractions: '6.0' becomes 6 and '6.5' becomes null."""
    return F.when(text.rlike(_INTEGER_PATTERN), _integer_part(text))


def _integer_part(text: Column) -> Column:
    # Append a zero so the empty integer part of '.5' or '-.5' can be cast.
    scaled_by_ten = F.concat(F.substring_index(text, ".", 1), F.lit("0")).try_cast(
        "bigint"
    )
    return integer_divide(scaled_by_ten, 10)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero and avoiding the floating-point conversion of `/`."""
    return F.call_function("div", dividend, F.lit(divisor))


def overflows(value: Column, column_type: str) -> Column:
    """Check whether a non-null number is outside the type's range after the cast rounds it."""
    return value.isNotNull() & value.try_cast(column_type).isNull()


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum monetary amounts over rows matching `where`, returning 0.00 if there are none."""
    return _sum_or_zero(amount, where).cast(MONEY_TOTAL_TYPE)


def sum_units(units: Column | str, where: Column | None = None) -> Column:
    """Sum integer quantities over rows matching `where`, returning 0 if there are none."""
    return _sum_or_zero(units, where).cast("bigint")


def key_sum(key_column: str) -> Column:
    """Sum a key column as a control total, using a decimal wide enough to avoid overflow."""
    return F.sum(F.col(key_column).cast("decimal(28,0)"))


def _sum_or_zero(value: Column | str, where: Column | None) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
