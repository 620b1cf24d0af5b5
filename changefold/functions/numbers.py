"""Numeric parsing and arithmetic. Unparsable strings return null instead of failing the job."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Spark's casts also accept forms such as "1d", "0x1p3" and non-ASCII digits, which producers never intend as numbers.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_ZERO_PATTERN = r"^[^1-9]*+\z|^[^1-9eE]*+[eE]"

# Casting to decimal expands the exponent and fails on extreme values, so check the magnitude as a double first.
_TINY, _HUGE = 1e-20, 1e20


def read_money(text: Column) -> Column:
    """Parse trimmed text to two decimal places, rounding half away from zero; null if invalid or out of range."""
    magnitude = F.abs(text.try_cast("double"))
    amount = F.when(magnitude < _TINY, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < _HUGE, text.try_cast(MONEY_TYPE)
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), amount)


def read_number(text: Column) -> Column:
    """Parse trimmed text as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def read_integer(text: Column) -> Column:
    """Parse trimmed text as a 64-bit integer, or return null. Integral values such as ``2.0`` are accepted."""
    decimal = text.try_cast("decimal(38,19)")
    in_range = F.abs(text.try_cast("double")).between(0.5, _HUGE)
    integer = F.when(
        in_range, F.when(decimal % 1 == 0, decimal.try_cast("bigint"))
    ).when(text.rlike(_ZERO_PATTERN), 0)
    return F.when(text.rlike(_DECIMAL_PATTERN), integer)


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def sum_money(amount: Column) -> Column:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def deviates_from(value: Column, baseline: Column, ratio: float) -> Column:
    """Check whether ``|value - baseline| > ratio * |baseline|``. The comparison is exact for decimals and integers."""
    fraction = Fraction(str(ratio))
    return (
        F.abs(value - baseline) * fraction.denominator
        > F.abs(baseline) * fraction.numerator
    )
