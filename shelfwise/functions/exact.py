"""Exact decimal money and percentages.

Spark divides wide decimals by rounding the quotient to six places, and a
second cast to two places then rounds again (12.344996 → 12.345000 → 12.35).
Reports here round once: quotients are taken in whole numbers with integral
division, and halves round away from zero. All money is `decimal(38,2)` and
all counts are `bigint`, so large stores never overflow a narrow output type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_OUT = T.DecimalType(38, 2)
WHOLE = T.DecimalType(38, 0)


def money(c: Column) -> Column:
    """Cast a decimal of scale ≤ 2 to the report money type, without rounding."""
    return c.cast(MONEY_OUT)


def count(c: Column) -> Column:
    return c.cast(T.LongType())


def _hundredths(c: Column) -> Column:
    """A decimal of scale ≤ 2 (or an integer) as a whole number of hundredths."""
    return (c * F.lit(100)).cast(WHOLE)


def _idiv(a: Column, b: Column) -> Column:
    """Integral division of whole numbers, truncating toward zero."""
    return F.call_function("div", a, b)


def round_half_away(numer: Column, denom: Column, scale_factor: int) -> Column:
    """round(scale_factor · numer / denom) with halves away from zero, as a whole number.

    `numer` and `denom` are whole numbers (`decimal(38,0)` or integers). NULL when
    the denominator is 0 or either side is NULL.
    """
    n = numer.cast(WHOLE)
    d = denom.cast(WHOLE)
    magnitude = _idiv(F.abs(n) * F.lit(2 * scale_factor) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    return (
        F.when(d == 0, F.lit(None))
        .when(negative & (n != 0), -magnitude)
        .otherwise(magnitude)
    )


def pct(numer: Column, denom: Column) -> Column:
    """100 · numer / denom rounded once, half away from zero, to 2 places.

    Both sides are decimals of scale ≤ 2 or integers. NULL when `denom` is 0 or
    NULL, or `numer` is NULL.
    """
    hundredths = round_half_away(_hundredths(numer), _hundredths(denom), 10000)
    return (hundredths.cast(WHOLE) / F.lit(100)).cast(MONEY_OUT)


def ratio(numer: Column, denom: Column) -> Column:
    """numer / denom of whole numbers, rounded once, half away from zero, to 2 places.

    NULL when `denom` is 0 or NULL, or `numer` is NULL.
    """
    hundredths = round_half_away(numer, denom, 100)
    return (hundredths.cast(WHOLE) / F.lit(100)).cast(MONEY_OUT)


def pct_or_zero(numer: Column, denom: Column) -> Column:
    """`pct`, but 0 instead of NULL when the divisor is 0."""
    return F.when(denom == 0, F.lit(0).cast(MONEY_OUT)).otherwise(pct(numer, denom))


def whole_percent_of_rounded_ratio(numer: Column, denom: Column) -> Column:
    """The ratio rounded half away from zero to 2 places, then times 100.

    This is how the supplier report states return rates, so the result is
    always a whole percent: 8 of 64 is 0.125 → 0.13 → 13.00.
    """
    whole = round_half_away(_hundredths(numer), _hundredths(denom), 100)
    return whole.cast(MONEY_OUT)


def mean_money(total: Column, n: Column) -> Column:
    """total / n for money `total` and a row count `n`, rounded like `pct`."""
    cents = round_half_away(_hundredths(total), n, 1)
    return (cents.cast(WHOLE) / F.lit(100)).cast(MONEY_OUT)


def truncated_mean(total: Column, n: Column) -> Column:
    """Integer mean truncated toward zero, as an integer average is: 45, 50 → 47."""
    return F.when(n == 0, F.lit(None)).otherwise(_idiv(total.cast(T.LongType()), n.cast(T.LongType())))


def exceeds_mean(value: Column, total: Column, n: Column) -> Column:
    """value > total / n, decided exactly by cross-multiplying (n > 0)."""
    return value * n > total
