"""Time series, rankings and lookups for dashboard cards and user quote requests."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.config import ANCHOR_CURRENCY, BASE_CURRENCY
from fxloom.operators import metrics, reports, series
from fxloom.operators.changes import daily_change, filter_currencies, get_recent_changes
from fxloom.operators.pricing import (
    clean_requests,
    price_from_history,
    with_clean_codes,
)
from fxloom.operators.regimes import with_regime
from fxloom.plans.gold import write_rank_report, refresh_gold
from fxloom.queries import shared_sql as sql
from fxloom.runtime import RunContext
from fxloom.sources.inputs import read_table, read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import CHANGE_RANK, RANK_LISTING


def _build_recent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recent_summary(
        get_recent_changes(read_table(spark, data_dir, "daily_rates"))
    )


def volatility_trend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by volatility and trend over the last 30 days for the main dashboard summary."""
    return reports.rank_by_volatility_and_trend(_build_recent_summary(spark, data_dir))


VOLATILITY_TREND_RANKING_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT currency, volatility, mean_pct,
       CASE WHEN mean_pct > 0 THEN 'devalued' WHEN mean_pct < 0 THEN 'appreciated' ELSE 'stable' END AS trend,
       row_number() OVER (ORDER BY volatility DESC NULLS LAST, currency) AS volatility_position,
       row_number() OVER (ORDER BY mean_pct DESC NULLS LAST, currency) AS trend_position
FROM recent_summary
"""


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full 30-day summary by descending volatility, with the latest rate rounded to four decimals."""
    return reports.rank_by_volatility(_build_recent_summary(spark, data_dir))


VOLATILITY_RANKING_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT * REPLACE ({sql.round_half_away("latest_rate", 4)} AS latest_rate),
       row_number() OVER (ORDER BY volatility DESC NULLS LAST, currency) AS position
FROM recent_summary
"""


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean-change ranking and return it in rank order, with the latest rate rounded to four decimals."""
    lake = Lake.scratch(spark)
    refresh_gold(
        lake,
        read_table(spark, data_dir, "daily_rates"),
        RunContext(),
        specs=[CHANGE_RANK],
    )
    write_rank_report(lake)
    return lake.read(RANK_LISTING).orderBy("change_rank", "currency")


RANK_REPORT_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT rank() OVER (ORDER BY mean_pct) AS change_rank, currency, {sql.round_half_away("latest_rate", 4)} AS latest_rate,
       mean_pct, volatility
FROM recent_summary
"""


def alert_report(
    spark: SparkSession, data_dir: str, currency: str = ANCHOR_CURRENCY
) -> DataFrame:
    """List a currency's recent rate drops of over 3% for the alert card, with rates rounded to four decimals."""
    recent_changes = filter_currencies(
        get_recent_changes(read_table(spark, data_dir, "daily_rates")), [currency]
    )
    return reports.format_alerts(metrics.flag_threshold_alerts(recent_changes))


ALERT_REPORT_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT rate_date, {sql.round_half_away("rate", 4)} AS rate, change_pct, row_number() OVER (ORDER BY rate_date DESC) AS position
FROM alerts
"""


def rate_series(
    spark: SparkSession, data_dir: str, currency: str = ANCHOR_CURRENCY
) -> DataFrame:
    """Return a currency's full rate history in date order for a line chart."""
    return reports.rate_series(read_table(spark, data_dir, "daily_rates"), currency)


RATE_SERIES_SQL = f"""
WITH {sql.USABLE_RATES_CTE}
SELECT rate_date, {sql.round_half_away("rate", 4)} AS rate, row_number() OVER (ORDER BY rate_date) AS position
FROM usable WHERE currency = 'BRL'
"""


def volatility_series(
    spark: SparkSession, data_dir: str, currency: str = ANCHOR_CURRENCY
) -> DataFrame:
    """Return a currency's rate and rolling volatility in date order for two time-series cards."""
    return reports.volatility_series(
        read_table(spark, data_dir, "daily_rates"), currency
    )


VOLATILITY_SERIES_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT rate_date, rate, {sql.volatility(sql.ROLLING_WINDOW)} AS rolling_volatility,
       row_number() OVER (ORDER BY rate_date) AS position
FROM changes WHERE currency = 'BRL'
"""


def regime_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each currency's mean rate into pre-pandemic, pandemic and post-pandemic columns."""
    return series.pivot_rates_by_regime(
        with_regime(*read_tables(spark, data_dir, "daily_rates", "regime_ranges"))
    )


REGIME_LEVEL_PIVOT_SQL = f"""
WITH {sql.USABLE_RATES_CTE}
SELECT currency, {sql.mean_rate(3, "regime = 'pre_pandemic'")} AS pre_pandemic,
       {sql.mean_rate(3, "regime = 'pandemic'")} AS pandemic,
       {sql.mean_rate(3, "regime = 'post_pandemic'")} AS post_pandemic
FROM (SELECT *, {sql.REGIME_EXPR} AS regime FROM usable) GROUP BY 1
"""


def resampled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each currency's rates to weekly and yearly means for long-range charts."""
    return series.resample_series(read_table(spark, data_dir, "daily_rates"))


RESAMPLED_RATES_SQL = f"""
WITH {sql.USABLE_RATES_CTE},
periods AS (
    SELECT *, 'week' AS grain, date_trunc('week', rate_date)::DATE AS period_start FROM usable
    UNION ALL SELECT *, 'year', date_trunc('year', rate_date)::DATE FROM usable
)
SELECT currency, grain, period_start, {sql.mean_rate(4)} AS mean_rate, count(*) AS n_days FROM periods GROUP BY 1, 2, 3
"""


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily cross rate in BRL."""
    return series.compute_cross_rates(read_table(spark, data_dir, "daily_rates"))


CROSS_RATES_SQL = f"""
WITH {sql.USABLE_RATES_CTE}
SELECT c.currency, rate_date, a.rate / c.rate AS cross_rate
FROM usable c JOIN usable a USING (rate_date) WHERE a.currency = 'BRL' AND c.currency != 'BRL'
"""


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest stored rate and its age in days."""
    return series.get_latest_quotes(read_table(spark, data_dir, "daily_rates"))


LATEST_QUOTES_SQL = f"""
WITH {sql.USABLE_RATES_CTE}
SELECT *, ((SELECT max(rate_date) FROM daily_rates) - rate_date)::INTEGER AS age_days
FROM usable QUALIFY row_number() OVER ({sql.CURRENCY_DATE_WINDOW} DESC) = 1
"""


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rate for every calendar day, forward-filling weekends, holidays and gaps."""
    return series.forward_fill_rates(read_table(spark, data_dir, "daily_rates"))


CALENDAR_FILLED_RATES_SQL = f"""
WITH {sql.USABLE_RATES_CTE},
days AS (
    SELECT currency, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM usable GROUP BY 1
)
SELECT d.currency, calendar_date, rate, rate_date, rate_date != calendar_date AS carried
FROM days d ASOF JOIN usable u ON u.currency = d.currency AND calendar_date >= rate_date
"""


def chart_numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw feed for charting, with dates on the x-axis and other columns coerced to numbers or null."""
    feed = read_table(spark, data_dir, "rate_feed")
    return reports.coerce_numeric(feed.select("ref_date", "country", "exchange_rate"))


CHART_NUMERIC_COERCION_SQL = f"""
SELECT ref_date, {sql.parse_decimal("f.country")} AS country, {sql.parse_decimal("f.exchange_rate")} AS exchange_rate,
       dense_rank() OVER (ORDER BY ref_date NULLS LAST) AS x_position
FROM rate_feed f
"""


def quote_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rate and conversion requests using the latest cross rate on or before the requested date."""
    requests, rates = read_tables(spark, data_dir, "quote_requests", "daily_rates")
    return price_from_history(clean_requests(requests), rates).selectExpr(
        "request_id",
        "currency",
        "per_currency",
        "rate_date",
        "cross_rate",
        "amount * cross_rate as converted",
    )


QUOTE_REQUEST_ANSWERS_SQL = f"""
WITH {sql.USABLE_RATES_CTE}, {sql.REQUESTS_CTE},
priced AS (SELECT * FROM usable WHERE currency != 'USD' UNION ALL SELECT DISTINCT 'USD', rate_date, 1e0 FROM usable),
crosses AS (
    SELECT p.currency, p.per_currency, a.rate_date, a.rate / b.rate AS cross_rate
    FROM (SELECT DISTINCT currency, per_currency FROM requests) p
    JOIN priced a ON a.currency = p.currency
    JOIN priced b ON b.currency = p.per_currency AND b.rate_date = a.rate_date
)
SELECT request_id, r.currency, r.per_currency, rate_date, cross_rate, amount * cross_rate AS converted
FROM requests r
ASOF LEFT JOIN crosses c ON c.currency = r.currency AND c.per_currency = r.per_currency AND price_date >= rate_date
"""


def pair_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily cross-rate history for each requested currency pair, excluding USD pairs."""
    requests, rates = read_tables(spark, data_dir, "quote_requests", "daily_rates")
    pairs = with_clean_codes(requests).select("currency", "per_currency").distinct()
    is_cross_pair = f"currency != per_currency and '{BASE_CURRENCY}' not in (currency, per_currency)"
    return series.build_pair_series(pairs.filter(is_cross_pair), rates)


PAIR_RATE_SERIES_SQL = f"""
WITH {sql.USABLE_RATES_CTE}, {sql.REQUESTS_CTE}
SELECT p.currency, p.per_currency, a.rate_date, a.rate / b.rate AS cross_rate,
       row_number() OVER (PARTITION BY p.currency, p.per_currency ORDER BY a.rate_date) AS position
FROM (SELECT DISTINCT currency, per_currency FROM requests) p
JOIN usable a ON a.currency = p.currency JOIN usable b ON b.currency = p.per_currency AND b.rate_date = a.rate_date
WHERE p.currency != p.per_currency AND 'USD' NOT IN (p.currency, p.per_currency)
"""


def daily_market_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notification digest for each date: BRL close, market breadth, top movers and alert count."""
    return metrics.build_market_digest(
        daily_change(read_table(spark, data_dir, "daily_rates"))
    )


DAILY_MARKET_DIGEST_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT rate_date, count(*) AS n_currencies, count(*) FILTER (ticks > 0) AS n_weakened,
       count(*) FILTER (ticks < 0) AS n_strengthened, count(*) FILTER (change_pct < -3) AS n_alerts,
       (list(change_pct ORDER BY ticks)[(count(*) + 1) // 2] + list(change_pct ORDER BY ticks)[count(*) // 2 + 1]) / 2
           AS median_pct,
       first(currency ORDER BY ticks DESC, currency) AS weakest, max(change_pct) AS max_pct,
       first(currency ORDER BY ticks, currency) AS strongest, min(change_pct) AS min_pct,
       max(rate) FILTER (currency = 'BRL') AS anchor_rate, max(change_pct) FILTER (currency = 'BRL') AS anchor_pct
FROM changes GROUP BY 1
"""
