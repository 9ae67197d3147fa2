"""Exact rounding of rates and means.

Shares are computed from integer counts and means from decimal sums, and
rounded once at the end, half away from zero. Rounding a double quotient
instead would round values such as 2.675 the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,6)"


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division of longs (SQL ``div``), exact where a double quotient is not."""
    return F.call_function("div", numerator, denominator)


def pct_rounded(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """round(100·numerator/denominator, digits), half away from zero, from integer counts.

    Uses integer arithmetic: floor((2·100·10^d·a + n) / (2n)) / 10^d for a ≥ 0, n > 0.
    Null when the denominator is 0 or null.
    """
    scale = 10 ** digits
    a = numerator.cast("long")
    n = denominator.cast("long")
    scaled = int_div(a * (2 * 100 * scale) + n, n * 2)
    return F.when(n > 0, scaled / F.lit(float(scale)))


def ratio_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """round(numerator/denominator, digits), half away from zero, from integer counts."""
    scale = 10 ** digits
    a = numerator.cast("long")
    n = denominator.cast("long")
    scaled = int_div(a * (2 * scale) + n, n * 2)
    return F.when(n > 0, scaled / F.lit(float(scale)))


def exact_sum(col: Column) -> Column:
    """Sum of a double column as a decimal, so the order of addition does not matter."""
    return F.sum(col.cast(MONEY))


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values as a decimal; null when there are none."""
    return F.try_divide(F.sum(col.cast(MONEY)), F.count(col).cast("decimal(20,0)"))


def round_half_away(value: Column, digits: int) -> Column:
    """Round a decimal expression half away from zero and return a double."""
    return F.round(value, digits).cast("double")
