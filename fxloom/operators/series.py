"""Time series operations on rates: resampling, cross rates, forward fill and latest quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lead,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
)

from fxloom.config import ANCHOR_CURRENCY, DEFAULT_REGIMES
from fxloom.functions.dates import date_literal
from fxloom.functions.statistics import mean_rate
from fxloom.operators.changes import (
    currency_date_window,
    get_latest_date,
    get_latest_rates,
    filter_currencies,
    filter_usable_rates,
)
from fxloom.operators.facts import FACT_KEY, dedup_by_max_rate
from fxloom.operators.partitioning import repartition_for_fan_out, lookup_join
from fxloom.runtime import materialize

GRAINS = ("week", "month", "quarter", "year")

_TYPICAL_SERIES_LENGTH = 2_500


def resample_series(
    rates: DataFrame, grains: Sequence[str] = ("week", "year")
) -> DataFrame:
    """Compute the mean rate per currency and period for several grains in one scan. Weeks start on Monday."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}")
    periods = ", ".join(
        f"struct('{grain}' as grain, trunc(rate_date, '{grain}') as period_start)"
        for grain in grains
    )
    return (
        filter_usable_rates(rates)
        .selectExpr("currency", "rate", f"inline(array({periods}))")
        .groupBy("currency", "grain", "period_start")
        .agg(mean_rate(col("rate"), 4).alias("mean_rate"), expr("count(*) as n_days"))
    )


def _latest_on_weekday(weekday: int) -> Column:
    """Build an aggregate returning the date, ``landed_at`` and rate of a weekday's latest record (Monday is 0)."""
    date_expr = f"week_start + {weekday}"
    landed_expr = f"if(rate_date = {date_expr}, landed_at, null)"
    return expr(
        f"struct({date_expr} as rate_date, max({landed_expr}) as landed_at, max_by(rate, {landed_expr}) as rate)"
    )


def weekly_bars(rates: DataFrame) -> DataFrame:
    """Build weekly OHLC bars per currency from each day's latest rate by ``landed_at``, taking the highest on ties.

    Each bar stores up to seven daily records in ``days`` so it can be updated later. Using one aggregate per
    weekday keeps this a hash aggregation, whereas collecting a list would require a sort.
    """
    weeks = (
        dedup_by_max_rate(rates, [*FACT_KEY, "landed_at"])
        .withColumn("week_start", trunc("rate_date", "week"))
        .groupBy("currency", "week_start")
        .agg(array(*map(_latest_on_weekday, range(7))).alias("days"))
    )
    return weeks.withColumn(
        "days", expr("filter(days, day -> day.landed_at is not null)")
    ).selectExpr(
        "currency",
        "week_start",
        "days[0].rate as open_rate",
        "array_max(days.rate) as high_rate",
        "array_min(days.rate) as low_rate",
        "element_at(days, -1).rate as close_rate",
        "cast(size(days) as bigint) as n_days",
        "days",
    )


def pivot_rates_by_regime(
    rates: DataFrame,
    regimes: Sequence[str] = tuple(name for name, _, _ in DEFAULT_REGIMES),
) -> DataFrame:
    """Pivot each currency's mean rate, rounded to three decimals, into one column per given regime."""
    mean_rates = (
        filter_usable_rates(rates)
        .groupBy("currency", "regime")
        .agg(mean_rate(col("rate"), 3).alias("level"))
    )
    regime_cols = [
        F.max(when(col("regime") == name, col("level"))).alias(name) for name in regimes
    ]
    return mean_rates.groupBy("currency").agg(*regime_cols)


def compute_cross_rates(
    rates: DataFrame, quote_currency: str = ANCHOR_CURRENCY
) -> DataFrame:
    """Compute units of ``quote_currency`` per unit of every other currency, on dates where both have a rate."""
    usable_rates = filter_usable_rates(rates)
    quote_rates = filter_currencies(usable_rates, [quote_currency]).selectExpr(
        "rate_date", "rate as price"
    )
    joined = usable_rates.filter(col("currency") != quote_currency).join(
        broadcast(quote_rates), "rate_date"
    )
    return joined.selectExpr("currency", "rate_date", "price / rate as cross_rate")


def cross_rate(rates: DataFrame, currency: str, per_currency: str) -> DataFrame:
    """Return the daily cross rate for one pair, in units of ``currency`` per unit of ``per_currency``."""
    return compute_cross_rates(
        filter_currencies(rates, [currency, per_currency]), currency
    ).drop("currency")


def build_pair_series(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute ``cross_rate`` for any number of distinct pairs, numbering each pair's dates from 1 in ``position``.

    Each series is shuffled as a single row whose size is bounded by the number of dates, and is exploded into
    daily rows in the task that writes them. A currency that appears in most pairs is salted like any hot key.
    """
    rates_by_date = map_from_entries(
        sort_array(collect_list(struct("rate_date", "rate")))
    )
    series = materialize(
        filter_usable_rates(rates).groupBy("currency").agg(rates_by_date)
    )
    pairs = materialize(pairs.select("currency", "per_currency"))
    joined = repartition_for_fan_out(pairs)
    for join_key in pairs.columns:
        estimated_counts = pairs.groupBy(join_key).agg(
            (count("*") * _TYPICAL_SERIES_LENGTH).alias("count")
        )
        joined = lookup_join(
            joined,
            series.toDF(join_key, f"{join_key}_rates"),
            [join_key],
            counts=estimated_counts,
        )
    ratios = map_zip_with(
        "currency_rates", "per_currency_rates", lambda _, quote, base: quote / base
    )
    non_null_ratios = map_filter(ratios, lambda _, ratio: ratio.isNotNull())
    exploded = posexplode(non_null_ratios).alias("place", "rate_date", "cross_rate")
    return (
        joined.select(*pairs.columns, exploded)
        .withColumn("position", expr("place + 1L"))
        .drop("place")
    )


def get_latest_quotes(rates: DataFrame) -> DataFrame:
    """Return each currency's latest usable rate and its age in days relative to the table's latest date."""
    age_days = datediff(date_literal(get_latest_date(rates)), "rate_date")
    return get_latest_rates(filter_usable_rates(rates)).withColumn("age_days", age_days)


def get_latest_quote(rates: DataFrame, currency: str = ANCHOR_CURRENCY) -> DataFrame:
    """Return the latest usable rate for one currency."""
    return get_latest_rates(filter_usable_rates(filter_currencies(rates, [currency])))


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's rates over every calendar day from its first date to its last."""
    days_to_next = coalesce(
        datediff(lead("rate_date").over(currency_date_window()), "rate_date"), lit(1)
    )
    intervals = filter_usable_rates(rates).select(
        "currency", "rate_date", "rate", days_to_next.alias("days_held")
    )
    return intervals.selectExpr(
        "*", "explode(sequence(0, days_held - 1)) as age"
    ).selectExpr(
        "currency",
        "date_add(rate_date, age) as calendar_date",
        "rate",
        "rate_date",
        "age > 0 as carried",
    )
