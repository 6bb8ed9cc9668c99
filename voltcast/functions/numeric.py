"""Arithmetic expressions with the export's numeric conventions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltcast.schema import DURATION_BANDS, LONGEST_BAND


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE semantics for a zero divisor: ±infinity, and null for 0/0.

    Spark's ANSI division raises on zero and ``try_divide`` returns null, but a
    charging rate of energy over zero hours is infinite and must count as such.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, inf)
        .when(num < 0, -inf)
    )


def is_missing(col: Column) -> Column:
    """True for null or NaN."""
    return col.isNull() | F.isnan(col)


def cyclical(col: Column, period: float, offset: float = 0.0) -> tuple[Column, Column]:
    """Sine and cosine of ``2π·(col − offset)/period``."""
    angle = F.lit(2 * math.pi) * (col - F.lit(offset)) / F.lit(period)
    return F.sin(angle), F.cos(angle)


def duration_band(hours: Column) -> Column:
    """Export band of a duration in hours; each band includes its upper edge; null stays null."""
    expr = F.when(hours.isNull() | F.isnan(hours), F.lit(None).cast("string"))
    for upper, label in DURATION_BANDS:
        expr = expr.when(hours <= upper, F.lit(label))
    return expr.otherwise(F.lit(LONGEST_BAND))
