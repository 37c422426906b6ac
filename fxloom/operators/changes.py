"""Percent changes between a currency's consecutive rates, the input to every metric.

The input has one row per ``currency`` and ``rate_date``, so a series has at most one row per calendar day
regardless of table size. This bounds the size of every window and group keyed by currency and of every
broadcast of a single series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by

from fxloom.config import RECENT_DAYS
from fxloom.functions.dates import date_literal, days_before
from fxloom.functions.numeric import is_usable_rate, percent_change
from fxloom.operators.partitioning import repartition_by_key, filter_by_keys

LOOKBACK_DAYS = 14


def currency_date_window() -> WindowSpec:
    """Return the per-currency window ordered by date. Operators that use it share one shuffle and one sort."""
    return Window.partitionBy("currency").orderBy("rate_date")


def filter_usable_rates(rates: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive rate. All metrics exclude the other rows."""
    return rates.filter(is_usable_rate(col("rate")))


def filter_currencies(df: DataFrame, currency_codes: Sequence[str]) -> DataFrame:
    return df.filter(col("currency").isin(*currency_codes))


def get_latest_date(rates: DataFrame) -> date | None:
    """Return the latest ``rate_date``, the reference date for recency filters, or None if the table is empty."""
    return rates.agg(F.max("rate_date")).first()[0]


def with_previous_rate(rates: DataFrame, n_rates: int = 0) -> DataFrame:
    """Add each currency's ``previous_rate`` to the usable rates, repartitioning to keep task size bounded."""
    partitioned = repartition_by_key(
        filter_usable_rates(rates), "currency", n_rows=n_rates
    )
    return partitioned.withColumn(
        "previous_rate", lag("rate").over(currency_date_window())
    )


def daily_change(rates: DataFrame, n_rates: int = 0) -> DataFrame:
    """Add ``previous_rate`` and ``change_pct`` relative to the previous observation, regardless of date gaps.

    Each currency's first rate has no change and is dropped. A positive change means the currency depreciated.
    Pass the row count as ``n_rates``, if known, to bound task size regardless of the compression ratio.
    """
    lagged = with_previous_rate(rates, n_rates)
    change = percent_change(col("rate"), col("previous_rate"))
    return lagged.filter("previous_rate is not null").withColumn("change_pct", change)


def get_changes_since(rates: DataFrame, since: date | None) -> DataFrame:
    """Return the changes on or after ``since`` without scanning most of the earlier history.

    Each currency's first change needs the previous rate, which is almost always within a short lookback window.
    The full history is searched only for currencies with no rate in that window (new or paused ones).
    """
    series = filter_usable_rates(rates).select("currency", "rate_date", "rate")
    date_col = col("rate_date")
    start = date_literal(since)
    cutoff = date_literal(days_before(since, LOOKBACK_DAYS))
    recent = series.filter(date_col >= cutoff)
    missing_prior = (
        recent.groupBy("currency")
        .agg(F.min(date_col).alias("rate_date"))
        .filter(date_col >= start)
        .select("currency")
    )
    prior_rates = get_latest_rates(
        filter_by_keys(series.filter(date_col < cutoff), missing_prior)
    )
    return daily_change(recent.unionByName(prior_rates)).filter(date_col >= start)


def get_recent_changes(rates: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return the changes within ``days`` calendar days of the table's latest date."""
    return get_changes_since(rates, days_before(get_latest_date(rates), days))


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest ``rate_date`` and its ``rate`` for each currency."""
    agg_exprs = [
        F.max("rate_date").alias("rate_date"),
        max_by("rate", "rate_date").alias("rate"),
    ]
    return rates.groupBy("currency").agg(*agg_exprs)
