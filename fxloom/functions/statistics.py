"""Aggregates whose rounded result does not depend on partitioning or row order.

Changes have four decimal places and rates have six, so their means often land exactly on a rounding tie,
where floating-point summation error would decide the last digit. These aggregates use *ticks* instead:
integer units of the last decimal place, which doubles can sum exactly up to 2**53.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    nullifzero,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from fxloom.functions.numeric import PCT_DECIMALS, RATE_DECIMALS, round_half_away

# Relative tolerances within which a value just below a rounding tie is treated as the tie.
QUOTIENT_TOLERANCE = 2.0**-50
MOMENT_TOLERANCE = 1e-13


def ticks(value: Column | str, places: int = PCT_DECIMALS) -> Column:
    """Scale a value with at most ``places`` decimals to a whole number of ticks."""
    return rint((col(value) if isinstance(value, str) else value) * 10.0**places)


def _from_ticks(
    tick_count: Column, tolerance: float, places: int = PCT_DECIMALS
) -> Column:
    return rint(tick_count * (1.0 + tolerance)) / 10.0**places + 0.0


def mean_change(change_col: str) -> Column:
    """Return the exact mean of a change column, rounded half away from zero to four decimals."""
    return _from_ticks(avg(ticks(change_col)), QUOTIENT_TOLERANCE)


def volatility(change_col: str) -> Column:
    """Return the sample standard deviation of a change column to four decimals, or null for a single value."""
    return _from_ticks(stddev_samp(ticks(change_col)), MOMENT_TOLERANCE)


def pearson(left_col: str, right_col: str) -> Column:
    """Return the unrounded Pearson correlation over rows where both columns are non-null.

    The result is null if either series is constant over those rows, where Spark's ``corr`` fails under
    ANSI mode. Merging partial aggregates can leave a constant series with a variance just above zero, so
    constant series are detected by comparing min and max.
    """
    x = when(isnotnull(right_col), ticks(left_col))
    y = when(isnotnull(left_col), ticks(right_col))
    value = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), value)


def correlation(left_col: str, right_col: str) -> Column:
    """Return ``pearson`` rounded to four decimals."""
    return _from_ticks(
        pearson(left_col, right_col) * 10.0**PCT_DECIMALS, MOMENT_TOLERANCE
    )


def _rounded_correlation(covariance: Column, var_x: Column, var_y: Column) -> Column:
    return _from_ticks(
        try_divide(covariance, sqrt(var_x * var_y)) * 10.0**PCT_DECIMALS,
        MOMENT_TOLERANCE,
    )


def _scaled_variance(n: str, sum_x: str, sum_xx: str) -> Column:
    """Compute n**2 times the population variance from the given sum columns, treating rounding noise as zero."""
    variance_sql = f"({n} * {sum_xx} - {sum_x} * {sum_x})"
    return expr(f"if({variance_sql} <= {n} * {sum_xx} * 1e-15, 0D, {variance_sql})")


def mean_from_sums(n: str, sum_x: str) -> Column:
    """Compute ``mean_change`` from pre-aggregated columns: row count and sum of ticks."""
    return _from_ticks(expr(f"{sum_x} / {n}"), QUOTIENT_TOLERANCE)


def volatility_from_sums(n: str, sum_x: str, sum_xx: str) -> Column:
    """Compute ``volatility`` from pre-aggregated columns: row count, sum of ticks and sum of squared ticks."""
    return _from_ticks(
        sqrt(try_divide(_scaled_variance(n, sum_x, sum_xx), expr(f"{n} * ({n} - 1)"))),
        MOMENT_TOLERANCE,
    )


def correlation_from_sums(
    n: str, sum_x: str, sum_y: str, sum_xx: str, sum_yy: str, sum_xy: str
) -> Column:
    """Compute ``correlation`` from pre-aggregated columns: row count and sums of ticks, squares and cross products."""
    return _rounded_correlation(
        expr(f"{n} * {sum_xy} - {sum_x} * {sum_y}"),
        _scaled_variance(n, sum_x, sum_xx),
        _scaled_variance(n, sum_y, sum_yy),
    )


def mean_rate(rate: Column, places: int) -> Column:
    """Round rates to six decimals and return their exact mean, rounded half up to ``places``.

    Ticks are summed as decimals because the total for a heavily repeated series can exceed 2**53. Falls
    back to the floating-point mean if any rate is too large for its ticks to fit in a bigint.
    """
    rate_ticks = ticks(round_half_away(rate, RATE_DECIMALS), RATE_DECIMALS).try_cast(
        "bigint"
    )
    divisor = count(rate) * 10 ** (RATE_DECIMALS - places)
    doubled_total = F.sum(rate_ticks.cast("decimal(24,0)")) * 2 + divisor
    exact_mean = (
        call_function("div", doubled_total, nullifzero(divisor * 2)) / 10.0**places
    )
    return when(count(rate_ticks) == count(rate), exact_mean).otherwise(
        F.round(avg(rate), places)
    )
