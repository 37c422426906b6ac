"""Data quality checks for the source feeds and the fact table."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import quality
from fxloom.operators.feed import filter_backfill_window, extract_valid_rates
from fxloom.operators.quotes import daily_quotes, snapshot_quotes
from fxloom.plans import full_run
from fxloom.plans.bronze import ingest_history
from fxloom.plans.silver import adopt_dimension
from fxloom.queries import shared_sql as sql
from fxloom.runtime import RunContext, materialize, run_concurrently
from fxloom.sources.inputs import read_table, read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import CURRENCY_DIM, HISTORY


def _read_valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_rates(
        *read_tables(spark, data_dir, "rate_feed", "currency_map")
    )


def _read_backfill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, currency_map = read_tables(spark, data_dir, "rate_feed", "currency_map")
    return extract_valid_rates(filter_backfill_window(feed), currency_map)


def _read_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_quotes(
        snapshot_quotes(
            *read_tables(spark, data_dir, "snapshot_payloads", "currency_map")
        )
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quoted currencies, fetches and failed fetches per base currency and snapshot date."""
    return quality.snapshot_counts(
        *read_tables(spark, data_dir, "snapshot_payloads", "currency_map")
    )


SNAPSHOT_COUNTS_SQL = f"""
WITH {sql.QUOTES_CTE}
SELECT p.base, p.fetched_at::DATE AS ref_date, count(DISTINCT currency) AS n_currencies,
       count(DISTINCT fetch_id) AS n_fetches, count(DISTINCT fetch_id) FILTER (currency IS NULL) AS n_failed
FROM snapshot_payloads p LEFT JOIN quotes USING (fetch_id) GROUP BY 1, 2
"""


def snapshot_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fetches that returned no valid quote, with the failure reason, so they can be retried."""
    return quality.find_failed_fetches(
        *read_tables(spark, data_dir, "snapshot_payloads", "currency_map")
    )


SNAPSHOT_FAILURES_SQL = f"""
WITH {sql.QUOTES_CTE}
SELECT DISTINCT fetch_id, base, fetched_at,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_response'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM entries) THEN 'no_rates' ELSE 'no_usable_quote' END AS reason
FROM snapshot_payloads ANTI JOIN quotes USING (fetch_id)
"""


def history_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct currencies and distinct dates in the backfilled history."""
    return quality.history_volume(_read_backfill_rates(spark, data_dir))


HISTORY_VOLUME_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT count(*) AS n_rows, count(DISTINCT currency) AS n_currencies, count(DISTINCT rate_date) AS n_dates FROM backfill
"""


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill row count, date range and mean rate per currency, ranked by descending mean rate."""
    return quality.history_profile(_read_backfill_rates(spark, data_dir))


HISTORY_PROFILE_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT *, row_number() OVER (ORDER BY mean_rate DESC, currency) AS position
FROM (SELECT currency, count(*) AS n_rows, min(rate_date) AS first_date, max(rate_date) AS last_date,
             {sql.mean_rate(4)} AS mean_rate
      FROM backfill GROUP BY 1)
"""


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date range available in the feed with the range each load mode would select."""
    return quality.load_coverage(_read_valid_rates(spark, data_dir))


LOAD_COVERAGE_SQL = f"""
WITH {sql.VALID_RATES_CTE},
selected(load_mode, selected_first, selected_last, n_dates) AS (
    SELECT 'backfill', min(rate_date), max(rate_date), count(DISTINCT rate_date) FROM backfill
    UNION ALL SELECT 'incremental', min(rate_date), max(rate_date), count(DISTINCT rate_date) FROM incremental
)
SELECT load_mode, (SELECT min(rate_date) FROM valid) AS offered_first,
       (SELECT max(rate_date) FROM valid) AS offered_last, selected_first, selected_last, n_dates
FROM selected
"""


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest dates in the feed and the fact table to distinguish a stale source from a stalled load."""
    return quality.check_freshness(
        *read_tables(spark, data_dir, "rate_feed", "daily_rates")
    )


FRESHNESS_CHECK_SQL = f"""
SELECT *, if(feed_date IS NOT DISTINCT FROM table_date, 'in_sync', 'out_of_sync') AS verdict
FROM (SELECT (SELECT max({sql.parse_date("ref_date")}) FROM rate_feed) AS feed_date,
             max(rate_date) AS table_date, max(processed_at) AS last_written_at
      FROM daily_rates)
"""


def partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and dimension tables and list the partitions found on storage, with row counts."""
    feed, currency_map, versions = read_tables(
        spark, data_dir, "rate_feed", "currency_map", "rate_versions"
    )
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: ingest_history(lake, feed, currency_map, RunContext()),
            lambda: adopt_dimension(lake, versions),
        ],
    )
    return full_run.partition_listing(lake, [HISTORY, CURRENCY_DIM])


PARTITION_LISTING_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT 'history' AS table_name, 'year_month=' || ref_date[:7] AS partition_name, count(*) AS n_rows
FROM backfill GROUP BY 2
UNION ALL SELECT 'currency_dim', 'is_current=' || is_current, count(*) FROM rate_versions GROUP BY 2
"""


def missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries in the currency map that are missing from the history feed."""
    return quality.missing_countries(
        *read_tables(spark, data_dir, "rate_feed", "currency_map")
    )


MISSING_COUNTRIES_SQL = (
    "SELECT country, currency FROM currency_map ANTI JOIN rate_feed USING (country)"
)


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed countries that have no currency mapping, with the number of rows dropped for each."""
    return quality.find_unmapped_countries(
        *read_tables(spark, data_dir, "rate_feed", "currency_map")
    )


UNMAPPED_COUNTRIES_SQL = """
SELECT country, count(*) AS n_rows
FROM (SELECT coalesce(country, '') AS country FROM rate_feed) ANTI JOIN currency_map USING (country) GROUP BY 1
"""


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with at least one valid rate in the feed, in chronological order."""
    return quality.trading_calendar(_read_valid_rates(spark, data_dir))


TRADING_CALENDAR_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT rate_date, row_number() OVER (ORDER BY rate_date) AS position, count(DISTINCT currency) AS n_currencies
FROM valid GROUP BY rate_date
"""


def approx_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and observations in the feed, per load and cumulatively."""
    return quality.estimate_feed_volume(read_table(spark, data_dir, "rate_feed"))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that the publisher revised between loads, which an insert-only merge would miss."""
    return quality.feed_revisions(_read_valid_rates(spark, data_dir))


FEED_REVISIONS_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT currency, rate_date, arg_min(rate, landed_at) AS first_rate, arg_max(rate, landed_at) AS last_rate,
       count(*) AS n_loads, count(DISTINCT rate) AS n_values
FROM (SELECT currency, rate_date, landed_at, max(rate) AS rate FROM valid GROUP BY ALL)
GROUP BY 1, 2 HAVING n_values > 1
"""


def snapshot_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot and history feeds on overlapping dates to detect mismatched or inverted rates."""
    feed, payloads, currency_map = read_tables(
        spark, data_dir, "rate_feed", "snapshot_payloads", "currency_map"
    )
    first_fetch_date = payloads.selectExpr(
        "coalesce(cast(min(fetched_at) as date), date'9999-12-31')"
    ).first()[0]
    history = extract_valid_rates(
        filter_backfill_window(feed, first_fetch_date), currency_map
    )
    return quality.reconcile_feeds(
        history, daily_quotes(snapshot_quotes(payloads, currency_map))
    )


SNAPSHOT_HISTORY_RECONCILIATION_SQL = f"""
WITH {sql.VALID_RATES_CTE}, {sql.QUOTES_CTE},
shared AS (
    SELECT v.currency, max(v.rate) AS h, q.rate AS s, abs((h - s) / s * 100) > 2 AS apart
    FROM valid v JOIN daily_quotes q ON q.currency = v.currency AND q.ref_date = v.rate_date AND q.base = 'USD'
    GROUP BY v.currency, v.rate_date, q.rate
)
SELECT currency, count(*) AS n_days, count(*) FILTER (apart) AS n_apart,
       count(*) FILTER (apart AND abs(h * s - 1) <= 0.02) AS n_reciprocal
FROM shared GROUP BY 1
"""


def snapshot_cross_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each EUR-based quote against the cross rate implied by the same day's USD quotes."""
    return quality.check_cross_rate_consistency(
        materialize(_read_daily_quotes(spark, data_dir))
    )


SNAPSHOT_CROSS_CONSISTENCY_SQL = f"""
WITH {sql.QUOTES_CTE}, dollar AS (SELECT * FROM daily_quotes WHERE base = 'USD')
SELECT q.currency, q.ref_date, q.rate AS quoted_rate, own.rate / euro.rate AS implied_rate,
       abs((quoted_rate - implied_rate) / implied_rate * 100) <= 2 AS consistent
FROM daily_quotes q
LEFT JOIN dollar own ON own.currency = q.currency AND own.ref_date = q.ref_date
LEFT JOIN dollar euro ON euro.currency = 'EUR' AND euro.ref_date = q.ref_date
WHERE q.base = 'EUR'
"""


def fact_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading dates per currency, including ongoing gaps at the end of a series."""
    return quality.find_date_gaps(read_table(spark, data_dir, "daily_rates"))


FACT_GAP_REPORT_SQL = f"""
WITH {sql.USABLE_RATES_CTE},
calendar AS (SELECT rate_date, row_number() OVER (ORDER BY rate_date) AS day_no FROM usable GROUP BY rate_date),
lacking AS (
    SELECT s.currency, c.rate_date, day_no - row_number() OVER (PARTITION BY s.currency ORDER BY day_no) AS run
    FROM (SELECT currency, min(rate_date) AS born FROM usable GROUP BY 1) s
    JOIN calendar c ON c.rate_date > born
    ANTI JOIN usable u ON u.currency = s.currency AND u.rate_date = c.rate_date
)
SELECT currency, min(rate_date) AS gap_start, max(rate_date) AS gap_end, count(*) AS n_dates,
       max(rate_date) = (SELECT max(rate_date) FROM calendar) AS ongoing
FROM lacking GROUP BY currency, run
"""


def rate_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in the stored rates that are likely data errors, such as misplaced decimal points."""
    return quality.detect_rate_spikes(read_table(spark, data_dir, "daily_rates"))


RATE_SPIKE_DETECTION_SQL = f"""
WITH {sql.USABLE_RATES_CTE}
SELECT currency, rate_date, rate, (near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) / 2 AS median_rate,
       rate / median_rate AS ratio
FROM (SELECT *, list_sort(list(rate) OVER ({sql.CURRENCY_DATE_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS near FROM usable)
WHERE len(near) >= 3 AND (ratio > 2 OR ratio < 0.5)
"""
