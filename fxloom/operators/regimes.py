"""Assign dates to regimes (named date ranges)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from fxloom.config import DEFAULT_REGIMES, UNDEFINED_REGIME
from fxloom.functions.dates import date_literal

MAX_INLINE_RANGES = 64


def with_regime(rows: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Add the ``regime`` whose inclusive range contains ``rate_date``. Overlaps resolve to the lowest ``priority``.

    A small set of ranges, such as the defaults, is inlined as a single expression to avoid a join.
    """
    periods = DEFAULT_REGIMES
    if ranges is not None:
        limited_ranges = ranges.orderBy("priority", "regime").limit(
            MAX_INLINE_RANGES + 1
        )
        periods = limited_ranges.select("regime", "first_date", "last_date").collect()
        if len(periods) > MAX_INLINE_RANGES:
            return _with_regime_from_calendar(rows, ranges)
    regime_cases = [
        when(
            expr(
                f"rate_date between date'{start.isoformat()}' and date'{end.isoformat()}'"
            ),
            name,
        )
        for name, start, end in periods
    ]
    return rows.withColumn("regime", coalesce(*regime_cases, lit(UNDEFINED_REGIME)))


def _with_regime_from_calendar(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``regime`` by broadcasting a lookup with at most one row per day, regardless of the number of ranges."""
    min_date, max_date = rows.agg(F.min("rate_date"), F.max("rate_date")).first()
    start = date_literal(min_date)
    end = date_literal(max_date)
    overlapping = ranges.filter("first_date <= last_date").filter(
        (col("first_date") <= end) & (col("last_date") >= start)
    )
    day = explode(sequence(greatest("first_date", start), least("last_date", end)))
    calendar = (
        overlapping.withColumn("rate_date", day)
        .groupBy("rate_date")
        .agg(F.min(struct("priority", "regime"))["regime"].alias("regime"))
    )
    tagged = rows.drop("regime").join(broadcast(calendar), "rate_date", "left")
    return tagged.fillna(UNDEFINED_REGIME, ["regime"])
