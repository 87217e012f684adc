"""Measure arithmetic: exact half-even rounding and the payer-frequency label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payer-frequency labels by history order count: 1, 2, 3-5, 6-10, 11 and up.
CLUSTER_ONE = "1"
CLUSTER_TWO = "2"
CLUSTER_FEW = "3 - 5"
CLUSTER_SOME = "6 - 10"
CLUSTER_MANY = "10+"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def cluster_label(orders_count) -> Column:
    """Frequency bucket of a payer's history count; NULL for 0 or NULL."""
    n = _c(orders_count)
    return (F.when(n == 1, F.lit(CLUSTER_ONE))
            .when(n == 2, F.lit(CLUSTER_TWO))
            .when(n.between(3, 5), F.lit(CLUSTER_FEW))
            .when(n.between(6, 10), F.lit(CLUSTER_SOME))
            .when(n >= 11, F.lit(CLUSTER_MANY)))


def ratio_half_even(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half-to-even to ``scale`` decimals,
    computed exactly with integer arithmetic, returned as a double.

    ``numerator`` is an integral decimal (e.g. a sum of microseconds) and
    ``denominator`` a positive count times a power of ten. NULL when the
    denominator is 0 or NULL.
    """
    num = _c(numerator).cast(T.DecimalType(38, 0))
    den = _c(denominator).cast(T.DecimalType(38, 0))
    sign = F.when(num < 0, F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(num)
    q = (a / den).cast(T.DecimalType(38, 0))  # may round up; fixed below
    q = F.when(q * den > a, q - 1).otherwise(q)
    r = a - q * den
    twice = r * 2
    up = (twice > den) | ((twice == den) & (q % 2 == 1))
    units = F.when(up, q + 1).otherwise(q)
    value = (units * sign).cast(T.DoubleType()) / F.lit(10 ** scale).cast(T.DoubleType())
    return F.when(den.isNull() | (den == 0), F.lit(None).cast(T.DoubleType())).otherwise(value)


def mean_seconds_2dp(sum_micros, count) -> Column:
    """Mean of microsecond durations in seconds, exactly rounded to 2 decimals."""
    return ratio_half_even(sum_micros, _c(count).cast(T.DecimalType(38, 0)) * F.lit(10_000), 2)


def money_2dp(decimal_sum) -> Column:
    """A DECIMAL(.,2) sum as a double (already exact at two decimals); 0 when NULL."""
    return F.coalesce(F.bround(_c(decimal_sum), 2), F.lit(0).cast(T.DecimalType(38, 2))).cast(T.DoubleType())


def stored_2dp(x) -> Column:
    """A stored double rounded to 2 decimals (scale by 100, round half to even,
    scale back); NaN reads as NULL."""
    c = _c(x)
    c = F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)
    return F.rint(c * 100) / 100


def nan_to_null(x) -> Column:
    c = _c(x)
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)
