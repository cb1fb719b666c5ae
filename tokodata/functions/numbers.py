"""Exact decimal arithmetic for means and shares.

Spark's decimal quotient is rounded once to the quotient type and again when
cast to the report type, which can round a value like x.xxxxxx4999996 the
wrong way. These helpers round a ratio half up exactly once, using only
integer decimal arithmetic, so results equal the mathematical definition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def half_up_divide(numerator: Column, denominator: Column, scale: int, result_type: T.DecimalType) -> Column:
    """numerator / denominator rounded half up to `scale` decimals; null when denominator is 0 or null.

    numerator may be an integer or a decimal with at most `scale` decimals;
    denominator is a positive integer count.
    """
    a = (numerator * F.lit(Decimal(10) ** scale)).cast(_INT)
    d = denominator.cast(_INT)
    r = a % d
    q = ((a - r) / d).cast(_INT)
    bump = F.when(F.abs(r) * 2 >= d, F.signum(a).cast(_INT)).otherwise(F.lit(0).cast(_INT))
    value = ((q + bump).cast(_INT) * F.lit(Decimal(1).scaleb(-scale))).cast(result_type)
    return F.when(d > 0, value)


def mean_half_up(total: Column, count: Column, scale: int, result_type: T.DecimalType) -> Column:
    """Mean of `count` values summing to `total`, rounded half up; null when count is 0."""
    return half_up_divide(total, count, scale, result_type)


def percent_half_up(part: Column, whole: Column, result_type: T.DecimalType = T.DecimalType(5, 2)) -> Column:
    """100 * part / whole rounded half up to 2 decimals."""
    return half_up_divide(part.cast(_INT) * F.lit(100), whole, 2, result_type)

