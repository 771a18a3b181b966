"""Exact rounded ratios.

Rates such as orders per hundred visits are reported as decimals rounded half
away from zero. Dividing in floating point (or in decimals whose quotient is
already rounded to a few places) can land a value such as 14.375 on the wrong
side, so the quotient is rounded in integer arithmetic instead:

    round(n / d, s) * 10^s = sign(n * d) * floor((2 * |n| * 10^s + |d|) / (2 * |d|))

Decimal operands are first scaled to integers; everything stays inside Spark
decimal arithmetic, so it runs in generated code like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _as_units(col: Column, scale: int) -> Column:
    """``col`` as an exact integer count of ``10^-scale`` units."""
    if scale:
        col = col * F.lit(10 ** scale)
    return col.cast(_WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integral decimals with a >= 0 and b > 0, computed exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def rounded_ratio(num: Column | str, den: Column | str, scale: int, *, factor: int = 1,
                  num_scale: int = 0, den_scale: int = 0, precision: int = 10) -> Column:
    """``num / den * factor`` rounded half away from zero to ``scale`` places.

    ``num_scale`` and ``den_scale`` give the number of decimal places of decimal
    operands (0 for integer counts). The result is ``decimal(precision, scale)``
    and is NULL when either operand is NULL or the denominator is zero.
    """
    if not 0 <= scale <= 6:
        raise ValueError("scale must be between 0 and 6")
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    n = _as_units(num, num_scale)
    d = _as_units(den, den_scale)
    shift = scale + den_scale - num_scale
    top = n * F.lit(factor)
    bottom = d
    if shift >= 0:
        top = top * F.lit(10 ** shift)
    else:
        bottom = bottom * F.lit(10 ** -shift)
    top, bottom = top.cast(_WIDE), bottom.cast(_WIDE)
    magnitude = _floor_div(F.abs(top) * 2 + F.abs(bottom), F.abs(bottom) * 2)
    negative = (top < 0) != (bottom < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = (signed / F.lit(10 ** scale)).cast(T.DecimalType(precision, scale))
    return F.when(bottom != 0, value)


def z_two_proportions(c0: Column, n0: Column, c1: Column, n1: Column) -> Column:
    """Pooled two-proportion z statistic of c1 / n1 against c0 / n0; NULL when undefined."""
    n0d, n1d = n0.cast("double"), n1.cast("double")
    p0, p1 = c0 / n0d, c1 / n1d
    pooled = (c0 + c1) / (n0d + n1d)
    var = pooled * (1 - pooled) * (1 / n0d + 1 / n1d)
    return F.when((n0 > 0) & (n1 > 0) & (var > 0), (p1 - p0) / F.sqrt(var))


def round_half_up(col: Column | str, scale: int, precision: int) -> Column:
    """Round a decimal column half away from zero and fix its type."""
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col, scale).cast(T.DecimalType(precision, scale))
