"""Queries that rebuild the gold tables from the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fxloom import tables
from fxloom.operators.changes import daily_change
from fxloom.operators.metrics import with_rolling_stats
from fxloom.operators.regimes import with_regime
from fxloom.operators.reports import alert_report, build_correlation_report
from fxloom.plans.full_run import table_sizes
from fxloom.plans.gold import write_rank_report, refresh_gold, refresh_rolling
from fxloom.queries import shared_sql as sql
from fxloom.runtime import RunContext
from fxloom.sources.inputs import read_table, read_tables
from fxloom.sources.lake import Lake, TableSpec


def _rebuild_gold_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, lake: Lake | None = None
) -> DataFrame:
    lake = lake or Lake.scratch(spark)
    table = lake.table(spec)
    facts = read_table(spark, data_dir, "daily_rates")
    if "regime" in table.columns:
        facts = with_regime(facts, read_table(spark, data_dir, "regime_ranges"))
    refresh_gold(lake, facts, RunContext(), specs=[spec])
    return table.read().drop("_updated_at")


def gold_recent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each currency's last 30 days: latest rate, mean, min and max daily change, and volatility."""
    return _rebuild_gold_table(spark, data_dir, tables.RECENT_SUMMARY)


GOLD_RECENT_SUMMARY_SQL = f"""
WITH {sql.METRICS_CTE} SELECT currency, latest_rate, mean_pct, max_pct, min_pct, volatility, n_days FROM recent_summary
"""


def gold_change_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by mean daily change over the last 30 days, with the strongest appreciation first."""
    lake = Lake.scratch(spark)
    ranking = _rebuild_gold_table(spark, data_dir, tables.CHANGE_RANK, lake)
    write_rank_report(lake)
    return ranking.orderBy("change_rank", "currency")


GOLD_CHANGE_RANK_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT currency, latest_rate, mean_pct, volatility, rank() OVER (ORDER BY mean_pct) AS change_rank FROM recent_summary
"""


def gold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for daily BRL rate drops of over 3% in the last 30 days, latest first."""
    return alert_report(_rebuild_gold_table(spark, data_dir, tables.ALERTS))


GOLD_ALERTS_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT rate_date, currency, rate, change_pct, 'FX_ALERT' AS flag,
       row_number() OVER (ORDER BY rate_date DESC) AS position
FROM alerts
"""


def gold_anchor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each currency's daily changes with BRL's over the full history, highest correlation first."""
    return build_correlation_report(
        _rebuild_gold_table(spark, data_dir, tables.CORRELATION)
    )


GOLD_ANCHOR_CORRELATION_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, currency) AS position
FROM (SELECT currency, {sql.correlation()} AS correlation, count(*) AS n_days FROM anchored GROUP BY 1)
"""


def gold_regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each currency's daily changes before, during and after the pandemic."""
    return _rebuild_gold_table(spark, data_dir, tables.REGIME_SUMMARY)


GOLD_REGIME_SUMMARY_SQL = f"WITH {sql.METRICS_CTE} SELECT * FROM regime_summary"


def gold_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's volatility and mean change over a trailing window of 30 observations."""
    return _rebuild_gold_table(spark, data_dir, tables.ROLLING)


GOLD_ROLLING_VOLATILITY_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT currency, rate_date, regime, rate, change_pct,
       {sql.volatility(sql.ROLLING_WINDOW)} AS rolling_volatility, {sql.mean_pct(sql.ROLLING_WINDOW)} AS rolling_mean_pct
FROM changes
"""


def gold_regime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's correlation with BRL per regime."""
    return _rebuild_gold_table(spark, data_dir, tables.REGIME_CORRELATION)


GOLD_REGIME_CORRELATION_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT currency, regime, {sql.correlation()} AS correlation, count(*) AS n_days FROM anchored GROUP BY 1, 2
"""


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven gold tables from the same fact table snapshot and return their sizes."""
    lake = Lake.scratch(spark)
    refresh_gold(
        lake,
        with_regime(*read_tables(spark, data_dir, "daily_rates", "regime_ranges")),
        RunContext(),
    )
    return table_sizes(lake, tables.GOLD_TABLES)


GOLD_REFRESH_SQL = (
    f"WITH {sql.GOLD_MEMBERS_CTE} SELECT * FROM sizes WHERE table_name != 'rates'"
)


def rolling_volatility_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the rolling table from the latest fact batch and return the inserted or updated rows."""
    facts = with_regime(read_table(spark, data_dir, "daily_rates"))
    latest_processed_at = facts.agg(F.max("processed_at").cast("string")).first()[0]
    in_latest_batch = col("processed_at") == lit(latest_processed_at).cast(
        "timestamp_ntz"
    )
    lake, run = Lake.scratch(spark), RunContext()
    previous_stats = with_rolling_stats(daily_change(facts.filter(~in_latest_batch)))
    lake.table(tables.ROLLING).replace(
        previous_stats.withColumn("_updated_at", run.timestamp)
    )
    return refresh_rolling(lake, facts, facts.filter(in_latest_batch), run).drop(
        "regime", "rate", "_updated_at"
    )


_ROLLING_COLUMNS = f"""currency, rate_date, change_pct,
    {sql.volatility(sql.ROLLING_WINDOW)} AS rolling_volatility, {sql.mean_pct(sql.ROLLING_WINDOW)} AS rolling_mean_pct"""

ROLLING_VOLATILITY_REFRESH_SQL = f"""
WITH earlier AS (SELECT * FROM daily_rates WHERE processed_at < (SELECT max(processed_at) FROM daily_rates)),
{sql.build_changes_cte("earlier", "earlier_changes")}, {sql.CHANGES_CTE},
differing AS (SELECT {_ROLLING_COLUMNS} FROM changes EXCEPT SELECT {_ROLLING_COLUMNS} FROM earlier_changes)
SELECT d.*, if(e.rate IS NULL, 'inserted', 'updated') AS outcome
FROM differing d LEFT JOIN earlier_changes e USING (currency, rate_date)
"""
