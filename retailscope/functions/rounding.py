"""Rounding of aggregated doubles on their decimal value.

A mean such as 45.125 may come out of a floating-point sum as
45.12499999999999; rounding the double directly would then go down. Both
helpers first cast to DECIMAL(28,9), which removes that noise, and then round
the decimal, so the result is the rounding of the value as written in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(28,9)"


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does."""
    return F.round(col.cast(_EXACT), digits).cast("double")


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even, as pandas and NumPy do."""
    return F.bround(col.cast(_EXACT), digits).cast("double")
