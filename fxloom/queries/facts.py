"""Initial load and incremental merge queries for the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fxloom.config import INCREMENTAL, Settings
from fxloom.operators.facts import (
    FACT_KEY,
    dedup_by_key,
    dedup_by_max_rate,
    prepare_fact_rows,
)
from fxloom.operators.feed import select_load_window
from fxloom.plans.silver import adopt_facts, catch_up, fact_merge
from fxloom.queries import shared_sql as sql
from fxloom.runtime import RunContext, run_concurrently
from fxloom.sources.inputs import read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import RATES


def silver_fact_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial fact load, keeping the highest backfilled rate per currency and date and adding its regime."""
    feed, currency_map, regimes = read_tables(
        spark, data_dir, "rate_feed", "currency_map", "regime_ranges"
    )
    lake = Lake.scratch(spark)
    rates, window_start = select_load_window(feed, currency_map, Settings())
    fact_merge(
        lake,
        prepare_fact_rows(dedup_by_max_rate(rates), regimes, RunContext()),
        window_start,
    )
    return lake.read(RATES).select("currency", "rate_date", "rate", "base", "regime")


SILVER_FACT_CREATE_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT *, 'USD' AS base, {sql.REGIME_EXPR} AS regime
FROM (SELECT currency, rate_date, max(rate) AS rate FROM backfill GROUP BY ALL)
"""


def silver_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of the last 45 trading dates into the fact table."""
    feed, currency_map, existing_facts, regimes = read_tables(
        spark, data_dir, "rate_feed", "currency_map", "daily_rates", "regime_ranges"
    )
    lake = Lake.scratch(spark)
    run = RunContext()
    settings = Settings(mode=INCREMENTAL)
    _, (rates, window_start) = run_concurrently(
        spark,
        [
            lambda: adopt_facts(lake, existing_facts, regimes),
            lambda: select_load_window(feed, currency_map, settings),
        ],
    )
    fact_merge(
        lake,
        prepare_fact_rows(dedup_by_max_rate(rates), regimes, run),
        window_start,
        settings,
    )
    is_inserted = col("processed_at") == run.timestamp
    return lake.read(RATES).select(
        "currency", "rate_date", "rate", "regime", is_inserted.alias("inserted")
    )


SILVER_FACT_MERGE_SQL = f"""
WITH {sql.MERGED_FACTS_CTE} SELECT currency, rate_date, rate, {sql.REGIME_EXPR} AS regime, inserted FROM merged_facts
"""


def silver_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last 45 trading dates into the fact table, using the most recently landed rate for each key."""
    feed, currency_map, existing_facts = read_tables(
        spark, data_dir, "rate_feed", "currency_map", "daily_rates"
    )
    lake = Lake.scratch(spark)
    run = RunContext()
    settings = Settings(mode=INCREMENTAL, update_existing=True)
    _, (rates, window_start) = run_concurrently(
        spark,
        [
            lambda: adopt_facts(lake, existing_facts),
            lambda: select_load_window(feed, currency_map, settings),
        ],
    )
    fact_merge(
        lake,
        prepare_fact_rows(dedup_by_key(rates, FACT_KEY, "landed_at"), None, run),
        window_start,
        settings,
    )
    outcome = (
        when(col("processed_at") != run.timestamp, "kept")
        .when(col("revision") == 0, "inserted")
        .otherwise("updated")
    )
    return lake.read(RATES).select(
        "currency", "rate_date", "rate", outcome.alias("outcome")
    )


SILVER_FACT_UPSERT_SQL = f"""
WITH {sql.VALID_RATES_CTE},
batch AS (SELECT currency, rate_date, arg_max(rate, (landed_at, rate)) AS rate FROM incremental GROUP BY ALL)
SELECT currency, rate_date, coalesce(b.rate, s.rate) AS rate,
       CASE WHEN s.rate IS NULL THEN 'inserted' WHEN b.rate != s.rate THEN 'updated' ELSE 'kept' END AS outcome
FROM batch b FULL JOIN daily_rates s USING (currency, rate_date)
"""


def incremental_load_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a backlog of loads in order, counting the late-arriving keys missed by each load's window."""
    feed, currency_map, existing_facts = read_tables(
        spark, data_dir, "rate_feed", "currency_map", "daily_rates"
    )
    lake = Lake.scratch(spark)
    adopt_facts(lake, existing_facts)
    return catch_up(lake, feed, currency_map, RunContext())


INCREMENTAL_LOAD_CATCH_UP_SQL = f"""
WITH {sql.VALID_RATES_CTE},
keys AS (
    SELECT *, dense_rank() OVER (PARTITION BY landed_at ORDER BY rate_date DESC) <= 45 AS in_window
    FROM (SELECT DISTINCT landed_at, currency, rate_date FROM valid)
),
held AS (
    SELECT currency, rate_date, TIMESTAMP '-infinity' AS since FROM daily_rates
    UNION ALL SELECT currency, rate_date, landed_at FROM keys WHERE in_window
),
judged AS (
    SELECT *, EXISTS (FROM held h WHERE h.currency = k.currency AND h.rate_date = k.rate_date
                                    AND h.since < k.landed_at) AS present
    FROM keys k
)
SELECT landed_at,
       count(*) FILTER (in_window AND NOT present) AS n_inserted,
       count(*) FILTER (present) AS n_present,
       count(*) FILTER (NOT in_window AND NOT present) AS n_missed,
       ((SELECT count(*) FROM daily_rates) + sum(n_inserted) OVER (ORDER BY landed_at))::BIGINT AS n_total
FROM (SELECT DISTINCT landed_at FROM rate_feed) LEFT JOIN judged USING (landed_at)
GROUP BY landed_at
"""
