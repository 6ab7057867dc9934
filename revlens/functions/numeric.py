"""Exact decimal helpers.

Report values are rounded half away from zero from the *exact* ratio, never
from a double or from a pre-rounded intermediate, so the digits do not
depend on intermediate precision. Every helper returns a JVM-side Column
expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value, precision: int | None = None, scale: int | None = None) -> Column:
    """A typed decimal literal (never a double).

    The type is as narrow as the value allows: comparing a decimal(5,2)
    column with a decimal(38,0) literal would widen both to a type without
    room for the fraction and compare rounded values.
    """
    d = Decimal(str(value))
    if scale is None:
        scale = max(-d.as_tuple().exponent, 0)
    if precision is None:
        int_digits = max(len(str(abs(int(d)))), 1)
        precision = int_digits + scale
    return F.lit(d).cast(DecimalType(precision, scale))


def money(c: Column | str, precision: int = 20) -> Column:
    """Cast to a two-place decimal, e.g. a summed MRR column."""
    return col_of(c).cast(DecimalType(precision, 2))


def int_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of two decimals or integers (a long)."""
    return F.call_function("div", a, b)


def round_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``q = (2|n|·10^k + |d|) div (2|d|)`` is the half-up rounding of
    ``|n|/|d|·10^k``; the sign is restored afterwards. NULL when either side
    is NULL or the divisor is zero. The rounded value times ``10^k`` must fit
    a long, which any business-sized amount does. Pass column names (or
    small expressions): each input is referenced a few times in the result.
    """
    n, d = col_of(num), col_of(den)
    ad = F.abs(F.nullif(d, F.lit(0)))
    # Decimal factors, so that a large sum of integers doesn't overflow a long.
    q = int_div(F.abs(n) * dec(2 * 10**scale) + ad, ad * dec(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = (q * sign).cast(DecimalType(38, 0))
    scaled = signed * F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else signed
    return scaled.cast(DecimalType(precision, scale))


def try_round_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 20) -> Column:
    """:func:`round_ratio` of two long integers in long arithmetic.

    NULL when an intermediate value would overflow a long (and, like
    ``round_ratio``, when either side is NULL or the divisor is zero), so
    ``coalesce(try_round_ratio(...), round_ratio(...))`` is exact and runs
    the slower decimal arithmetic only for extreme values.
    """
    n, d = col_of(num), col_of(den)
    ad = F.abs(F.nullif(d, F.lit(0)))
    q = int_div(F.try_add(F.try_multiply(F.abs(n), F.lit(2 * 10**scale)), ad), F.try_multiply(ad, F.lit(2)))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = (q * sign).cast(DecimalType(18, 0))
    scaled = signed * F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else signed
    return scaled.cast(DecimalType(precision, scale))


def pct(num: Column | str, den: Column | str, scale: int, precision: int = 5) -> Column:
    """``100 · num / den`` rounded half away from zero."""
    return round_ratio(col_of(num) * dec(100), den, scale, precision)


def round_half_up(value: Column | str, scale: int, precision: int = 20) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col_of(value), scale).cast(DecimalType(precision, scale))


def zero_money(precision: int = 20) -> Column:
    return F.lit(Decimal("0.00")).cast(DecimalType(precision, 2))
