"""Cleaning and rounding of numeric measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, nanvl, when


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on infinity minus itself being NaN."""
    return nanvl(number - (number - number), lit(None))


def positive(number: Column) -> Column:
    """Replace non-positive values with null. Sensors report zero when they miss a car."""
    return when(number > 0, number)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(number, lit(0))


def clamp(number: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a number to the inclusive bounds. Null becomes `lower_bound`."""
    return least(greatest(number, lit(lower_bound)), lit(upper_bound))


def stable_round(number: Column | str, decimals: int) -> Column:
    """Round half up, deterministically across runs.

    Floating-point error in a sum depends on the order of its terms. Rounding it away first keeps a
    mean that is exactly halfway from rounding up in one run and down in the next.
    """
    return F.round(F.round(number, 9), decimals)


def seconds_to_millis(seconds: Column) -> Column:
    """Convert seconds to milliseconds, rounded to the nearest integer."""
    return F.round(seconds * 1000).try_cast("bigint")
