"""Compute the numeric results for answers: per-currency values, full rankings and full time series.

A *request* is a row with a unique ``question_id`` and the columns in ``intents.LABELS``. Changes and rolling values
are always computed over a currency's full history before being filtered to the request's period. Identical
computations are deduplicated across requests.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    get,
    isnull,
    max_by,
    min_by,
    posexplode,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from fxloom.answering.history import History
from fxloom.answering.rankings import RANKED_MEASURES, SIDES, compute_rankings
from fxloom.functions.numeric import PCT_DECIMALS, percent_move
from fxloom.functions.statistics import pearson, ticks
from fxloom.operators.metrics import with_rolling_stats
from fxloom.operators.partitioning import repartition_for_fan_out, lookup_join
from fxloom.runtime import materialize, run_concurrently

PAIR_MEASURES = ("cross_rate", "correlation")
CHARTED_MEASURES = ("rate", "volatility", "cross_rate")
GRAINS = ("day", "week", "year")

_TICKS_PER_PCT = 10.0**PCT_DECIMALS


def is_ranking() -> Column:
    return col("side").isin(*SIDES).eqNullSafe(True)


def _explode_requested_currencies(requests: DataFrame, currencies: Column) -> DataFrame:
    """Explode to one row per ``currency`` with its ``position``. Pair measures get a single row with ``other`` set."""
    is_pair_measure = col("measure").isin(*PAIR_MEASURES)
    codes = when(is_pair_measure, F.slice("currencies", 1, 1)).otherwise(currencies)
    entries = posexplode(codes).alias("position", "currency")
    exploded = requests.select(
        "*", when(is_pair_measure, get("currencies", 1)).alias("other"), entries
    )
    return exploded.withColumn("position", col("position").cast("bigint") + 1)


def _select_by_measure(columns: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("measure") == measure, column)
            for measure, column in columns.items()
        )
    )


def _join_on_span(
    requests: DataFrame, results: DataFrame, span_cols: list[str], how: str
) -> DataFrame:
    """Join requests to results on ``span_cols`` using null-safe equality."""
    join_key = struct(*span_cols).alias("span")
    keyed_results = materialize(
        results.select(join_key, *results.drop(*span_cols).columns)
    )
    return lookup_join(requests.select("*", join_key), keyed_results, ["span"], how)


def compute_requested_values(requests: DataFrame, history: History) -> DataFrame:
    """Compute the requested measure for each currency in requests that have a ``period``.

    Returns ``question_id``, ``position``, ``currency``, ``other`` and ``value``, plus the ``first_day`` and
    ``last_day`` of the data used. The value and both dates are null if the measure is undefined.
    """
    span_cols = ["currency", "other", "measure", "period"]
    exploded = _explode_requested_currencies(requests, col("currencies"))
    spans = repartition_for_fan_out(exploded.select(span_cols).distinct())
    change_ticks = ticks("change_pct")
    latest_rate = max_by("rate", "rate_date")
    # The date contributes less than one tick, so it only breaks ties, in favour of the earliest date.
    tiebreaker = unix_date("rate_date") * 1e-7
    single_currency_aggs = {
        "rate": latest_rate,
        "mean_rate": avg("rate"),
        "move": percent_move(latest_rate, min_by("rate", "rate_date")),
        "mean_change": try_divide(
            F.sum(change_ticks), count(change_ticks) * _TICKS_PER_PCT
        ),
        "volatility": stddev_samp(change_ticks) / _TICKS_PER_PCT,
        "worst_day": F.min("change_pct"),
        "best_day": F.max("change_pct"),
    }
    pair_aggs = {
        "cross_rate": max_by(col("rate") / col("other_rate"), "rate_date"),
        "correlation": pearson("change_pct", "other_pct"),
    }
    date_aggs = {
        **dict.fromkeys(("rate", "cross_rate"), F.max("rate_date")),
        "worst_day": min_by("rate_date", change_ticks + tiebreaker),
        "best_day": max_by("rate_date", change_ticks - tiebreaker),
    }

    def aggregate_measures(days: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        first, last = (
            coalesce(_select_by_measure(date_aggs), agg_fn("rate_date"))
            for agg_fn in (F.min, F.max)
        )
        date_cols = first.alias("first_day"), last.alias("last_day")
        return days.groupBy(*span_cols).agg(
            _select_by_measure(aggs).alias("value"), *date_cols
        )

    daily_rates = history.days_within(
        spans.filter(col("measure").isin(*single_currency_aggs)), ["rate", "change_pct"]
    )
    paired_rates = history.paired_days_within(spans.filter("other is not null"))
    values = aggregate_measures(daily_rates, single_currency_aggs).union(
        aggregate_measures(paired_rates, pair_aggs)
    )
    joined = _join_on_span(
        exploded,
        values.filter("not isnan(value) and value is not null"),
        span_cols,
        "left",
    )
    return joined.select(
        "question_id", "position", "currency", "other", "value", "first_day", "last_day"
    )


def answer_tables(requests: DataFrame, history: History) -> DataFrame:
    """Return ``position``, ``currency`` and ``value`` rows for each ranking or comparison by volatility or change."""
    table_requests = history.with_period(
        requests.filter(isnull("grain") & col("measure").isin(*RANKED_MEASURES))
    )
    jobs = [
        lambda: compute_rankings(table_requests.filter(is_ranking()), history),
        lambda: compute_requested_values(table_requests.filter(~is_ranking()), history),
    ]
    ranked, compared = run_concurrently(table_requests.sparkSession, jobs)
    return ranked.unionByName(compared, allowMissingColumns=True).select(
        "question_id", "position", "currency", "value"
    )


def answer_series(requests: DataFrame, history: History) -> DataFrame:
    """Aggregate each chart to its grain: the mean ``value`` and ``n_days`` per ``currency`` and ``period_start``.

    Charts show rates, rolling volatility or the cross rate of the first two currencies. Weeks start on Monday.
    """
    span_cols = ["currency", "other", "measure", "period", "grain"]
    chart_requests = requests.filter(
        col("grain").isin(*GRAINS) & col("measure").isin(*CHARTED_MEASURES)
    )
    exploded = _explode_requested_currencies(
        history.with_period(chart_requests), array_distinct("currencies")
    )
    spans = repartition_for_fan_out(exploded.select(span_cols).distinct())
    rolling = with_rolling_stats(history.days.dropna(subset="change_pct")).dropna(
        subset="rolling_volatility"
    )
    rolling = materialize(
        rolling.select("currency", "rate_date", "regime", "rolling_volatility")
    )
    series_by_expr = {
        "rate": history.days_within(spans.filter("measure = 'rate'"), ["rate"]),
        "rolling_volatility": history.days_within(
            spans.filter("measure = 'volatility'"), ["rolling_volatility"], rolling
        ),
        "rate / other_rate": history.paired_days_within(
            spans.filter("other is not null")
        ),
    }
    daily = (
        days.selectExpr(*span_cols, "rate_date", f"{expr} as value")
        for expr, days in series_by_expr.items()
    )
    truncated_dates = (
        when(col("grain") == unit, trunc("rate_date", unit))
        for unit in ("week", "year")
    )
    grouped = reduce(DataFrame.union, daily).groupBy(
        *span_cols, coalesce(*truncated_dates, "rate_date").alias("period_start")
    )
    means = grouped.agg(avg("value").alias("value"), count("*").alias("n_days"))
    return _join_on_span(exploded, means, span_cols, "inner").select(
        "question_id", "currency", "period_start", "value", "n_days"
    )
