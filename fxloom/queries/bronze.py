"""Bronze jobs that land and ingest the snapshot and history feeds."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.config import BACKFILL, INCREMENTAL, Settings
from fxloom.plans.bronze import (
    ingest_history,
    ingest_snapshots,
    quarantine_lines,
    required_quotes,
)
from fxloom.queries import shared_sql as sql
from fxloom.runtime import RunContext
from fxloom.sources.feeds import (
    history_scan,
    land_history,
    land_snapshots,
    snapshot_scan,
)
from fxloom.sources.inputs import read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import HISTORY, QUARANTINE, SNAPSHOT


def bronze_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshot responses and keep each day's latest quote per base and tracked currency."""
    payloads, currency_map = read_tables(
        spark, data_dir, "snapshot_payloads", "currency_map"
    )
    lake = Lake.scratch(spark)
    landing_path = f"{lake.root}/landing/snapshots"
    land_snapshots(payloads, landing_path)
    lake.create_layers()
    ingest_snapshots(
        lake,
        required_quotes(snapshot_scan(spark, landing_path), currency_map),
        RunContext(),
    )
    return lake.read(SNAPSHOT).select("base", "currency", "ref_date", "rate")


BRONZE_SNAPSHOT_INGEST_SQL = f"""
WITH {sql.QUOTES_CTE} SELECT base, currency, ref_date::VARCHAR AS ref_date, rate FROM daily_quotes
"""


def _load_history(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    feed, currency_map = read_tables(spark, data_dir, "rate_feed", "currency_map")
    lake = Lake.scratch(spark)
    landing_path = f"{lake.root}/landing/history"
    land_history(feed, landing_path)
    ingest_history(
        lake, history_scan(spark, landing_path), currency_map, RunContext(), settings
    )
    return lake.read(HISTORY).select(
        "ref_date", "currency", "rate", "base", "year_month"
    )


def bronze_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history feed as CSV and load valid records from the backfill start date, in units per dollar."""
    return _load_history(spark, data_dir, Settings(mode=BACKFILL))


BRONZE_HISTORY_BACKFILL_SQL = f"""
WITH {sql.VALID_RATES_CTE} SELECT ref_date, currency, rate, 'USD' AS base, ref_date[:7] AS year_month FROM backfill
"""


def bronze_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history feed as CSV and load the last 45 trading dates; the overlap captures late-arriving records."""
    return _load_history(spark, data_dir, Settings(mode=INCREMENTAL))


BRONZE_HISTORY_INCREMENTAL_SQL = f"""
WITH {sql.VALID_RATES_CTE} SELECT ref_date, currency, rate, 'USD' AS base, ref_date[:7] AS year_month FROM incremental
"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every history record that fails validation, with its rejection reason."""
    lake = Lake.scratch(spark)
    quarantine_lines(lake, *read_tables(spark, data_dir, "rate_feed", "currency_map"))
    return lake.read(QUARANTINE)


FEED_QUARANTINE_SQL = f"""
SELECT country, ref_date, exchange_rate, landed_at,
       CASE WHEN currency IS NULL THEN 'unmapped_country'
            WHEN coalesce(trim(exchange_rate, ' '), '') IN ('', 'ND') THEN 'missing_rate'
            WHEN {sql.parse_decimal("exchange_rate")} IS NULL THEN 'bad_rate'
            WHEN {sql.parse_decimal("exchange_rate")} <= 0 THEN 'non_positive_rate'
            WHEN {sql.parse_date("ref_date")} IS NULL THEN 'bad_date' END AS reason
FROM rate_feed LEFT JOIN currency_map USING (country)
WHERE reason IS NOT NULL
"""
