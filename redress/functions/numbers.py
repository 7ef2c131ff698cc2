"""Exact decimal rounding of integer ratios, so every engine agrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` places.

    The rounding is done in integers, ``sign(a) * ((2|a| 10^d + b) div 2b)``,
    then divided by ``10^d`` as a double. NULL when the denominator is 0 or NULL.
    Inputs are whole numbers (counts and sums of integer columns); the
    arithmetic is exact DECIMAL(38,0), so large pair counts do not overflow.
    """
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    scale = 10**digits
    num = (F.abs(a) * F.lit(2 * scale) + b).cast("decimal(38,0)")
    den = (b * F.lit(2)).cast("decimal(38,0)")
    # Dividing a multiple is exact; Spark rounds other decimal quotients to six places.
    units = F.sign(a).cast("long") * ((num - num % den) / den).cast("long")
    return F.when(b != 0, units.cast("double") / F.lit(float(scale)))


def percent(count: Column, total: Column, digits: int = 2) -> Column:
    """``100 * count / total`` rounded half away from zero."""
    return round_ratio(F.lit(100) * count, total, digits)


def round_score(x: Column) -> Column:
    """Round a non-negative double to one place as floor(10x + 0.5) / 10."""
    return F.floor(x * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)
