"""Daily change, extreme value and risk queries over the full rate history."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import changes, metrics, risk
from fxloom.operators.regimes import with_regime
from fxloom.queries import shared_sql as sql
from fxloom.sources.inputs import read_table


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's percent change between consecutive observations."""
    return changes.daily_change(
        read_table(spark, data_dir, "daily_rates").select(
            "currency", "rate_date", "rate"
        )
    )


DAILY_CHANGE_SQL = f"WITH {sql.CHANGES_CTE} SELECT currency, rate_date, rate, previous_rate, change_pct FROM changes"


def _read_changes_with_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_regime(
        daily_change(spark, data_dir), read_table(spark, data_dir, "regime_ranges")
    )


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and value of each currency's maximum and minimum daily change."""
    return metrics.extreme_days(daily_change(spark, data_dir))


EXTREME_DAYS_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT currency, first(rate_date ORDER BY change_pct DESC, rate_date) AS max_date, max(change_pct) AS max_pct,
       first(rate_date ORDER BY change_pct, rate_date) AS min_date, min(change_pct) AS min_pct
FROM changes GROUP BY 1
"""


def most_volatile_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most and five least volatile currencies in each regime."""
    return risk.find_volatility_extremes(
        metrics.regime_summary(_read_changes_with_regime(spark, data_dir))
    )


MOST_VOLATILE_BY_REGIME_SQL = f"""
WITH {sql.METRICS_CTE},
sides AS (
    SELECT *, 'most' AS side, row_number() OVER (PARTITION BY regime ORDER BY volatility DESC, currency) AS position
    FROM regime_summary WHERE n_days >= 2
    UNION ALL
    SELECT *, 'least', row_number() OVER (PARTITION BY regime ORDER BY volatility, currency)
    FROM regime_summary WHERE n_days >= 2
)
SELECT regime, side, position, currency, volatility, n_days FROM sides WHERE position <= 5
"""


def move_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a 3 percent alert would have fired in each direction, per currency and regime."""
    return risk.backtest_alerts(_read_changes_with_regime(spark, data_dir))


MOVE_ALERT_HISTORY_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT currency, regime, count(*) AS n_days, count(*) FILTER (change_pct > 3) AS n_weakened,
       count(*) FILTER (change_pct < -3) AS n_strengthened, max(rate_date) FILTER (abs(change_pct) > 3) AS last_alert
FROM changes GROUP BY 1, 2
"""


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market-wide distribution and tails of daily changes per regime, to calibrate alerts."""
    return risk.estimate_change_quantiles(_read_changes_with_regime(spark, data_dir))


def regime_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by their pandemic to pre-pandemic volatility ratio, and report the post-pandemic ratio."""
    return risk.regime_impact(
        metrics.regime_summary(_read_changes_with_regime(spark, data_dir))
    )


REGIME_IMPACT_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT pre.currency, mid.volatility / pre.volatility AS shock_ratio, post.volatility / pre.volatility AS after_ratio,
       rank() OVER (ORDER BY shock_ratio DESC) AS shock_rank
FROM regime_summary pre
JOIN regime_summary mid ON mid.currency = pre.currency AND mid.regime = 'pandemic'
LEFT JOIN regime_summary post ON post.currency = pre.currency AND post.regime = 'post_pandemic'
WHERE pre.regime = 'pre_pandemic' AND pre.volatility > 0 AND mid.volatility IS NOT NULL
"""


def yearly_devaluation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies within each calendar year by their depreciation against the dollar."""
    return risk.yearly_devaluation_rank(read_table(spark, data_dir, "daily_rates"))


YEARLY_DEVALUATION_RANK_SQL = f"""
WITH {sql.USABLE_RATES_CTE},
years AS (
    SELECT currency, year(rate_date)::INTEGER AS rate_year, arg_min(rate, rate_date) AS opening,
           arg_max(rate, rate_date) AS closing
    FROM usable GROUP BY 1, 2
)
SELECT y.currency, y.rate_year, coalesce(b.closing, y.opening) AS start_rate, y.closing AS end_rate,
       {sql.round_half_away("(end_rate - start_rate) / start_rate * 100", 4)} AS change_pct,
       rank() OVER (PARTITION BY y.rate_year ORDER BY change_pct DESC) AS year_rank
FROM years y LEFT JOIN years b ON b.currency = y.currency AND b.rate_year = y.rate_year - 1
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's maximum drawdown against the dollar, with its peak, trough and any recovery date."""
    return risk.max_drawdown(read_table(spark, data_dir, "daily_rates"))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.USABLE_RATES_CTE},
troughs AS (
    SELECT currency, best, (1 - best / rate) * 100 AS loss, if(loss > 0, rate_date, NULL) AS trough_date
    FROM (SELECT *, min(rate) OVER ({sql.CURRENCY_DATE_WINDOW}) AS best FROM usable)
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY loss DESC, rate_date) = 1
)
SELECT currency, loss AS drawdown_pct, max(rate_date) FILTER (rate = best AND rate_date <= trough_date) AS peak_date,
       trough_date, min(rate_date) FILTER (rate <= best AND rate_date > trough_date) AS recovery_date
FROM troughs JOIN usable USING (currency) GROUP BY currency, loss, trough_date
"""


def volatility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when each currency's rolling volatility stayed above twice its median."""
    return risk.volatility_episodes(daily_change(spark, data_dir))


VOLATILITY_EPISODES_SQL = f"""
WITH {sql.CHANGES_CTE},
measured AS (
    SELECT currency, rate_date, {sql.volatility(sql.ROLLING_WINDOW)} AS volatility FROM changes QUALIFY count(*) {sql.ROLLING_WINDOW} = 30
),
usual AS (SELECT currency, list_sort(list(volatility))[(count(*) + 1) // 2] AS level FROM measured GROUP BY 1),
runs AS (
    SELECT *, count(*) FILTER (volatility <= 2 * level) OVER ({sql.CURRENCY_DATE_WINDOW}) AS run
    FROM measured JOIN usual USING (currency)
)
SELECT currency, min(rate_date) AS start_date, max(rate_date) AS end_date, count(*) AS n_days,
       max(volatility) AS peak_volatility
FROM runs WHERE volatility > 2 * level GROUP BY currency, run
"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily historical value at risk from the preceding year, and flag breaches."""
    return risk.backtest_value_at_risk(daily_change(spark, data_dir))


VALUE_AT_RISK_BACKTEST_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT currency, rate_date, change_pct, tail[3]::DOUBLE / 1e4 AS var_pct,
       (tail[1] + tail[2] + tail[3])::DOUBLE / 3e4 AS shortfall_pct, change_pct > var_pct AS breached
FROM (SELECT *, list_reverse_sort(list(ticks) OVER ({sql.CURRENCY_DATE_WINDOW} ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS tail
      FROM changes)
WHERE len(tail) = 250
"""
