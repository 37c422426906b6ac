"""Gold-layer metrics, computed from the rate changes produced by ``operators.changes``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)

from fxloom.config import ALERT_FLAG, ALERT_THRESHOLD_PCT, ANCHOR_CURRENCY, FRAME_ROWS
from fxloom.functions.statistics import (
    correlation,
    correlation_from_sums,
    mean_change,
    mean_from_sums,
    ticks,
    volatility,
    volatility_from_sums,
)
from fxloom.operators.changes import (
    daily_change,
    filter_currencies,
    filter_usable_rates,
)
from fxloom.operators.frames import with_trailing_sums
from fxloom.operators.partitioning import lookup_join
from fxloom.operators.ranking import with_rank
from fxloom.runtime import materialize

# Calendar days of lookback per rate in a daily series, allowing for weekends and holidays.
_DAYS_PER_RATE = 2


def _change_statistics() -> list[Column]:
    return [
        mean_change("change_pct").alias("mean_pct"),
        volatility("change_pct").alias("volatility"),
        expr("min(change_pct) as min_pct"),
        expr("max(change_pct) as max_pct"),
        expr("count(*) as n_days"),
    ]


def recent_summary(changes: DataFrame) -> DataFrame:
    """Return each currency's latest rate and the mean, volatility, min, max and count of its changes."""
    return changes.groupBy("currency").agg(
        expr("max_by(rate, rate_date) as latest_rate"), *_change_statistics()
    )


def regime_summary(changes: DataFrame) -> DataFrame:
    """Return the change statistics and date range for each currency and regime."""
    date_bounds = [
        expr("min(rate_date) as first_date"),
        expr("max(rate_date) as last_date"),
    ]
    return changes.groupBy("currency", "regime").agg(
        *_change_statistics(), *date_bounds
    )


def change_rank(summary: DataFrame, *, weakest_first: bool = False) -> DataFrame:
    """Rank currencies by mean change. By default rank 1 is the one that strengthened most."""
    currency_stats = summary.select("currency", "latest_rate", "mean_pct", "volatility")
    return with_rank(
        currency_stats,
        "mean_pct",
        "change_rank",
        key="currency",
        descending=weakest_first,
    )


def _breaches_threshold(threshold_pct: float) -> Column:
    change = col("change_pct")
    return change < threshold_pct if threshold_pct < 0 else change > threshold_pct


def flag_threshold_alerts(
    changes: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Select and flag changes strictly below a negative threshold, or strictly above a non-negative one."""
    return changes.filter(_breaches_threshold(threshold_pct)).withColumn(
        "flag", lit(ALERT_FLAG)
    )


def with_rolling_stats(changes: DataFrame, frame_rows: int = FRAME_ROWS) -> DataFrame:
    """Add the rolling volatility and mean over a trailing window. Frames span date gaps and regime boundaries."""
    x = ticks("change_pct")
    return with_trailing_sums(changes, {"_x": x, "_xx": x * x}, frame_rows).select(
        *changes.columns,
        volatility_from_sums("_n", "_x", "_xx").alias("rolling_volatility"),
        mean_from_sums("_n", "_x").alias("rolling_mean_pct"),
    )


def recompute_rolling_stats(
    rates: DataFrame, start_dates: DataFrame, frame_rows: int = FRAME_ROWS
) -> DataFrame:
    """Recompute rolling statistics for each currency in ``start_dates``, from its ``start`` date onward.

    A count, which needs no sort, checks whether the lookback period fills a window frame. If so, older rates
    cannot affect the result and are not shuffled. Sparse, paused or new series use their full history.
    """
    usable_rates = filter_usable_rates(rates)
    day = col("rate_date")
    lookback_start = date_sub("start", _DAYS_PER_RATE * frame_rows)
    has_full_frame = (
        count_if((day >= lookback_start) & (day < col("start"))) >= frame_rows
    )
    grouped = lookup_join(usable_rates, start_dates, ["currency"]).groupBy(
        *start_dates.columns
    )
    cutoffs = materialize(
        grouped.agg(
            when(has_full_frame, lookback_start).otherwise(F.min(day)).alias("_since")
        )
    )
    required_rates = (
        lookup_join(usable_rates, cutoffs, ["currency"])
        .filter("rate_date >= _since")
        .drop("_since")
    )
    return (
        with_rolling_stats(daily_change(required_rates), frame_rows)
        .filter("rate_date >= start")
        .drop("start")
    )


def align_with_anchor(changes: DataFrame, anchor: str = ANCHOR_CURRENCY) -> DataFrame:
    """Join each non-anchor currency's change to the anchor's change (``anchor_pct``) on the same date.

    The anchor is a single series, so the broadcast size is bounded by the number of dates.
    """
    anchor_changes = filter_currencies(changes, [anchor]).selectExpr(
        "rate_date", "change_pct as anchor_pct"
    )
    return changes.filter(col("currency") != anchor).join(
        broadcast(anchor_changes), "rate_date"
    )


def compute_anchor_correlation(
    changes: DataFrame, anchor: str = ANCHOR_CURRENCY, per: Sequence[str] = ()
) -> DataFrame:
    """Return the correlation of each currency's changes with the anchor's, and the number of shared dates."""
    grouped = align_with_anchor(changes, anchor).groupBy("currency", *per)
    return grouped.agg(
        correlation("change_pct", "anchor_pct").alias("correlation"),
        expr("count(*) as n_days"),
    )


def regime_correlation(changes: DataFrame, anchor: str = ANCHOR_CURRENCY) -> DataFrame:
    """Return each currency's correlation with the anchor per regime."""
    return compute_anchor_correlation(changes, anchor, per=["regime"])


def rolling_anchor_correlation(
    changes: DataFrame, anchor: str = ANCHOR_CURRENCY, frame_rows: int = FRAME_ROWS
) -> DataFrame:
    """Return the rolling correlation with the anchor over a trailing window of shared observations."""
    x, y = ticks("change_pct"), ticks("anchor_pct")
    moments = {"_x": x, "_y": y, "_xx": x * x, "_yy": y * y, "_xy": x * y}
    return with_trailing_sums(
        align_with_anchor(changes, anchor), moments, frame_rows
    ).select(
        "currency",
        "rate_date",
        correlation_from_sums("_n", *moments).alias("correlation"),
        expr("_n as n_days"),
    )


def extreme_days(changes: DataFrame) -> DataFrame:
    """Return each currency's max and min change, with the earliest date of each, in a single aggregation."""
    return changes.groupBy("currency").agg(
        expr("min_by(rate_date, struct(0 - change_pct, rate_date)) as max_date"),
        expr("max(change_pct) as max_pct"),
        expr("min_by(rate_date, struct(change_pct, rate_date)) as min_date"),
        expr("min(change_pct) as min_pct"),
    )


def build_market_digest(
    changes: DataFrame,
    anchor: str = ANCHOR_CURRENCY,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Summarize each date: currency counts by direction, median, min and max change, alerts and the anchor's close.

    Changes are pre-aggregated into value counts before the shuffle, so the exact median only scans a date's
    distinct values, whose cardinality is limited by their four decimal places. Ties for the min or max resolve to
    the first currency code alphabetically.
    """
    change, n = col("change_pct"), col("n")
    value_counts = changes.groupBy("rate_date", "change_pct").agg(
        count("*").alias("n"),
        F.min("currency").alias("currency"),
        F.max(when(col("currency") == anchor, col("rate"))).alias("anchor_rate"),
    )
    window = Window.partitionBy("rate_date")
    cumulative = value_counts.withColumns(
        {
            "reached": F.sum(n).over(window.orderBy(change)),
            "total": F.sum(n).over(window),
        }
    )
    median_low, median_high = (
        F.min(when(expr(f"2 * reached {op} total"), change)) for op in (">=", ">")
    )
    conditions = {
        "n_weakened": change > 0,
        "n_strengthened": change < 0,
        "n_alerts": _breaches_threshold(threshold_pct),
    }
    return cumulative.groupBy("rate_date").agg(
        F.sum(n).alias("n_currencies"),
        *(
            F.sum(when(condition, n).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        ((median_low + median_high) / 2).alias("median_pct"),
        max_by("currency", change).alias("weakest"),
        F.max(change).alias("max_pct"),
        min_by("currency", change).alias("strongest"),
        F.min(change).alias("min_pct"),
        F.max("anchor_rate").alias("anchor_rate"),
        F.max(when(isnotnull("anchor_rate"), change)).alias("anchor_pct"),
    )
