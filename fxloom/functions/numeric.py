"""Row-level arithmetic that returns null instead of failing under ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

RATE_DECIMALS = 6
PCT_DECIMALS = 4


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_usable_rate(value: Column) -> Column:
    """Check that a rate is positive and finite, using two comparisons to allow Parquet predicate pushdown."""
    return (value > 0.0) & (value < math.inf)


def round_half_away(value: Column, places: int) -> Column:
    """Round half away from zero. Equivalent to Spark's ``round(value, places)``, but much faster.

    The built-in converts the double to a string and then to a decimal. That only matters within
    floating-point error of a tie, so all other values use plain floating-point arithmetic. Adding zero
    normalizes -0.0 to 0.0.
    """
    scale = 10.0**places
    scaled = value * scale
    nearest = rint(scaled)
    is_far_from_tie = F.abs(scaled - nearest) + F.abs(scaled) * 1e-15 < 0.5
    return when(is_far_from_tie, nearest / scale + 0.0).otherwise(
        F.round(value, places)
    )


def percent_move(new: Column, old: Column) -> Column:
    """Return the unrounded percent change from ``old`` to ``new``, or null if ``old`` is zero.

    Thresholds are compared as doubles, so the order of operations must be preserved:
    100 to 102 gives exactly 2, while 1.00 to 1.02 gives slightly more.
    """
    return try_divide(new - old, old) * 100.0


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, rounded to four decimals for reporting and aggregation."""
    return round_half_away(percent_move(new, old), PCT_DECIMALS)
