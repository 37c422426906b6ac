"""Risk metrics over the full rate history: drawdowns, high-volatility episodes, alert backtests and rankings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    when,
    year,
)

from fxloom.config import ALERT_THRESHOLD_PCT, FRAME_ROWS
from fxloom.functions.numeric import PCT_DECIMALS, percent_change
from fxloom.functions.statistics import ticks
from fxloom.operators.changes import currency_date_window, filter_usable_rates
from fxloom.operators.frames import with_trailing_top_n
from fxloom.operators.metrics import with_rolling_stats
from fxloom.operators.ranking import top_n, with_rank
from fxloom.runtime import checkpoint

QUANTILE_LEVELS = (1, 5, 25, 50, 75, 95, 99)
RISK_HISTORY = 250
RISK_LEVEL_PCT = 99


def max_drawdown(rates: DataFrame) -> DataFrame:
    """Compute each currency's maximum drawdown with its peak, trough and recovery dates.

    The peak is the last day at the strongest (lowest) rate before the trough, and the recovery is the first day
    back at that rate. Dates are null for a currency with no drawdown. All steps share one shuffle.
    """
    cumulative_window = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    currency_window = Window.partitionBy("currency")
    drawdowns = (
        filter_usable_rates(rates)
        .withColumn("best", F.min("rate").over(cumulative_window))
        .selectExpr(
            "currency",
            "rate_date",
            "rate = best as at_best",
            "(1 - best / rate) * 100 as loss",
        )
    )
    extrema = drawdowns.withColumn("worst", F.max("loss").over(currency_window)).filter(
        "at_best or loss = worst"
    )
    trough_date = F.min(expr("if(loss = worst and loss > 0, rate_date, null)")).over(
        currency_window
    )
    return (
        extrema.withColumn("trough", trough_date)
        .groupBy("currency")
        .agg(
            expr("max(worst) as drawdown_pct"),
            expr(
                "max(if(at_best and rate_date <= trough, rate_date, null)) as peak_date"
            ),
            expr("max(trough) as trough_date"),
            expr(
                "min(if(at_best and rate_date > trough, rate_date, null)) as recovery_date"
            ),
        )
    )


def volatility_episodes(
    changes: DataFrame, frame_rows: int = FRAME_ROWS, factor: float = 2.0
) -> DataFrame:
    """Find periods in which a currency's full-window rolling volatility stayed above ``factor`` times its median."""
    rolling = with_rolling_stats(changes, frame_rows).withColumnRenamed(
        "rolling_volatility", "volatility"
    )
    numbered = rolling.withColumn(
        "observation", row_number().over(currency_date_window())
    )
    full_windows = numbered.filter(col("observation") >= frame_rows)
    median = expr(
        "percentile_disc(0.5) within group (order by volatility) over (partition by currency)"
    )
    elevated = full_windows.withColumn("usual", median).filter(
        col("volatility") > col("usual") * factor
    )
    # Gaps and islands: row numbers before and after filtering differ by a constant within each episode.
    episodes = elevated.withColumn(
        "episode", col("observation") - row_number().over(currency_date_window())
    )
    return (
        episodes.groupBy("currency", "episode")
        .agg(
            expr("min(rate_date) as start_date"),
            expr("max(rate_date) as end_date"),
            expr("count(*) as n_days"),
            expr("max(volatility) as peak_volatility"),
        )
        .drop("episode")
    )


def backtest_alerts(
    changes: DataFrame, threshold_pct: float = abs(ALERT_THRESHOLD_PCT)
) -> DataFrame:
    """Count the alerts that ``threshold_pct`` would have triggered in each direction, per currency and regime."""
    change = col("change_pct")
    weakened = change > threshold_pct
    strengthened = change < -threshold_pct
    return changes.groupBy("currency", "regime").agg(
        expr("count(*) as n_days"),
        count_if(weakened).alias("n_weakened"),
        count_if(strengthened).alias("n_strengthened"),
        F.max(when(weakened | strengthened, col("rate_date"))).alias("last_alert"),
    )


def estimate_change_quantiles(changes: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate quantiles of all currencies' changes per regime, with a relative rank error of at most ``1 / accuracy``.

    Each task builds a small mergeable sketch, so the low cardinality of ``regime`` is not a bottleneck.
    """
    probabilities = [level / 100 for level in QUANTILE_LEVELS]
    quantiles = changes.groupBy("regime").agg(
        percentile_approx("change_pct", probabilities, accuracy).alias("change_pct"),
        expr("count(*) as n_changes"),
    )
    level_value_pairs = arrays_zip(
        lit(list(QUANTILE_LEVELS)).alias("level_pct"), "change_pct"
    )
    return quantiles.select("regime", inline(level_value_pairs), "n_changes")


def find_volatility_extremes(regime_summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most and ``n`` least volatile currencies per regime, breaking ties by currency code."""
    candidates = regime_summary.filter("n_days >= 2").selectExpr(
        "*",
        "stack(2, 'most', 0 - volatility, 'least', volatility) as (side, closeness)",
    )
    return top_n(
        candidates, ["closeness", "currency"], n, within=["regime", "side"]
    ).selectExpr(
        "regime", "side", "cast(position as bigint)", "currency", "volatility", "n_days"
    )


def regime_impact(
    regime_summary: DataFrame,
    before: str = "pre_pandemic",
    during: str = "pandemic",
    after: str = "post_pandemic",
) -> DataFrame:
    """Rank currencies by the ratio of shock to pre-shock volatility, and include the post-shock ratio."""
    volatility_cols = [
        F.max(when(col("regime") == regime, col("volatility"))).alias(phase)
        for phase, regime in (("calm", before), ("shocked", during), ("settled", after))
    ]
    ratios = (
        regime_summary.groupBy("currency")
        .agg(*volatility_cols)
        .filter("calm > 0 and shocked is not null")
        .selectExpr(
            "currency", "shocked / calm as shock_ratio", "settled / calm as after_ratio"
        )
    )
    return with_rank(
        checkpoint(ratios), "shock_ratio", "shock_rank", key="currency", descending=True
    )


def compute_yearly_change(rates: DataFrame) -> DataFrame:
    """Compute each currency's calendar-year change from the prior year's close, or else the year's first rate."""
    yearly_rates = (
        filter_usable_rates(rates)
        .groupBy("currency", year("rate_date").alias("rate_year"))
        .agg(
            expr("min_by(rate, rate_date) as first_rate"),
            expr("max_by(rate, rate_date) as end_rate"),
        )
    )
    prior_year_window = (
        Window.partitionBy("currency").orderBy("rate_year").rangeBetween(-1, -1)
    )
    start_rate = coalesce(F.max("end_rate").over(prior_year_window), "first_rate")
    endpoints = yearly_rates.select(
        "currency", "rate_year", start_rate.alias("start_rate"), "end_rate"
    )
    return endpoints.withColumn(
        "change_pct", percent_change(col("end_rate"), col("start_rate"))
    )


def yearly_devaluation_rank(rates: DataFrame) -> DataFrame:
    """Rank currencies within each year; rank 1 is the largest devaluation."""
    changes = compute_yearly_change(rates)
    return with_rank(
        changes,
        "change_pct",
        "year_rank",
        key="currency",
        descending=True,
        within=["rate_year"],
    )


def backtest_value_at_risk(
    changes: DataFrame, lookback: int = RISK_HISTORY, level_pct: float = RISK_LEVEL_PCT
) -> DataFrame:
    """Backtest one-day historical value at risk (VaR) on every change with at least ``lookback`` prior changes.

    The tail is the top ``100 - level_pct`` percent of the lookback window, rounded up (e.g. 3 of 250). ``var_pct`` is
    the tail minimum and ``shortfall_pct`` the tail mean. ``breached`` flags changes strictly above ``var_pct``.
    """
    if lookback < 1 or not 0 <= level_pct < 100:
        raise ValueError(
            "value at risk needs some history and a level below 100 percent"
        )
    n_tail = math.ceil(lookback * (100 - level_pct) / 100)
    series = changes.select("currency", "rate_date", "change_pct")
    tail = [col("tail")[index] for index in range(n_tail)]
    return (
        with_trailing_top_n(series, "change_pct", n_tail, lookback, "tail")
        .dropna(subset="tail")
        .select(
            *series.columns,
            tail[-1].alias("var_pct"),
            (sum(map(ticks, tail)) / (n_tail * 10.0**PCT_DECIMALS)).alias(
                "shortfall_pct"
            ),
            (col("change_pct") > tail[-1]).alias("breached"),
        )
    )
