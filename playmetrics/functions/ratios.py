"""Exact ratios and rounding for report metrics.

Averages such as sessions per active player are rounded to two decimals with
halves away from zero.  Dividing in floating point first can land a true half
just below it, so the rounding is done on the integer numerator and
denominator instead: ``sign(n) * ((2 * 10^d * |n| + m) div (2 * m)) / 10^d``.
Operands are widened to decimal(38,0) so that large sums cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero; null if the denominator is 0."""
    scale = 10**digits
    n = numerator.cast("decimal(38,0)")
    m = denominator.cast("decimal(38,0)")
    magnitude = (F.lit(2 * scale).cast("decimal(38,0)") * F.abs(n) + m).cast("decimal(38,0)")
    twice_m = (F.lit(2).cast("decimal(38,0)") * m).cast("decimal(38,0)")
    steps = _int_div(magnitude, twice_m)
    return F.when(m != 0, F.signum(n) * steps.cast("double") / F.lit(float(scale)))


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of a non-negative decimal by a positive one."""
    return F.try_divide(a - F.pmod(a, b), b).cast("decimal(38,0)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Plain double ratio, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
