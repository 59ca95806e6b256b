"""Rounding helpers with explicit tie rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, scale: int = 0) -> Column:
    """Round half away from zero."""
    return F.round(x, scale)


def round_half_even(x: Column, scale: int = 0) -> Column:
    """Banker's rounding."""
    return F.bround(x, scale)


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` of two integer counts, rounded half up
    exactly (in decimal, so 23/40 gives 0.58), as double. NULL when the
    denominator is 0 or NULL."""
    num = numerator.cast("decimal(20,0)")
    den = F.when(denominator != 0, denominator).cast("decimal(20,0)")
    return F.round(num / den, scale).cast("double")


def duration_bucket(seconds: Column, width: int = 10) -> Column:
    """Whole seconds rounded to the nearest multiple of ``width`` (a power of
    ten), halves away from zero: 224 -> 220, 225 -> 230, -225 -> -230.
    Integer rounding, so no label is lost to a double truncation."""
    digits = len(str(width)) - 1
    if width != 10**digits:
        raise ValueError("width must be a power of ten")
    return F.round(seconds.cast("long"), -digits)


def typed(col: Column, type_name: str) -> Column:
    """Cast text or numbers to ``type_name``; values that do not convert
    become NULL instead of failing the job under ANSI mode."""
    return col.try_cast(type_name)


# Money is summed as a decimal with this many places: exact for amounts given
# in cents (or finer, down to this scale) and independent of summation order.
MONEY_SCALE = 6


def money_sum(col: Column) -> Column:
    """Sum of amounts as an exact decimal, returned as double; the result does
    not depend on how rows are partitioned or ordered. NULL when all are NULL."""
    return F.sum(col.cast(f"decimal(38,{MONEY_SCALE})")).cast("double")
