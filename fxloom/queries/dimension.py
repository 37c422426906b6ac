"""Queries that create, merge, list and audit the SCD Type 2 currency dimension."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import dimension
from fxloom.operators.quotes import (
    daily_quotes,
    latest_fetch_date,
    prepare_snapshot,
    snapshot_quotes,
)
from fxloom.plans.bronze import required_quotes
from fxloom.plans.silver import adopt_dimension, merge_dimension, repair_dimension
from fxloom.queries import shared_sql as sql
from fxloom.runtime import run_concurrently
from fxloom.sources.inputs import read_table, read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import CURRENCY_DIM, NUMBERED_DIM


def latest_snapshot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest USD quote, the source for the next dimension merge."""
    quotes = snapshot_quotes(
        *read_tables(spark, data_dir, "snapshot_payloads", "currency_map")
    )
    return prepare_snapshot(daily_quotes(quotes)).select(
        "currency", "rate", "base", "ref_date"
    )


LATEST_SNAPSHOT_QUOTES_SQL = (
    f"WITH {sql.QUOTES_CTE} SELECT currency, rate, base, ref_date FROM newest_quotes"
)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's current version, which the next dimension merge compares against."""
    return dimension.current_versions(read_table(spark, data_dir, "rate_versions"))


CURRENT_VERSIONS_SQL = f"WITH {sql.OPEN_VERSIONS_CTE} SELECT * FROM open_versions"


def silver_dimension_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial dimension load, creating one version per currency from its latest USD quote."""
    payloads, currency_map = read_tables(
        spark, data_dir, "snapshot_payloads", "currency_map"
    )
    lake = Lake.scratch(spark)
    snapshot = prepare_snapshot(daily_quotes(required_quotes(payloads, currency_map)))
    merge_dimension(lake, snapshot, latest_fetch_date(payloads))
    return lake.read(CURRENCY_DIM)


SILVER_DIMENSION_CREATE_SQL = f"""
WITH {sql.QUOTES_CTE}
SELECT currency, rate, base, ref_date, {sql.RUN_DATE_EXPR} AS eff_start, DATE '9999-12-31' AS eff_end, true AS is_current
FROM newest_quotes
"""


def silver_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest quotes into the existing dimension, adding a version when a rate changes by over 2%."""
    payloads, versions = read_tables(
        spark, data_dir, "snapshot_payloads", "rate_versions"
    )
    lake = Lake.scratch(spark)
    _, run_date = run_concurrently(
        spark,
        [lambda: adopt_dimension(lake, versions), lambda: latest_fetch_date(payloads)],
    )
    merge_dimension(lake, latest_snapshot_quotes(spark, data_dir), run_date)
    return lake.read(CURRENCY_DIM)


SILVER_DIMENSION_MERGE_SQL = (
    f"WITH {sql.MERGED_DIMENSION_CTE} SELECT * FROM merged_dimension"
)


def dimension_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge, including currencies it would skip because they have no current version or no quote."""
    versions = read_table(spark, data_dir, "rate_versions")
    pending = dimension.pending_changes(
        versions, latest_snapshot_quotes(spark, data_dir)
    )
    return pending.select("currency", "old_rate", "new_rate", "move_pct", "status")


DIMENSION_PENDING_CHANGES_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.OPEN_VERSIONS_CTE}
SELECT currency, o.rate AS old_rate, q.rate AS new_rate,
       if(isfinite(old_rate), abs((new_rate - old_rate) / nullif(old_rate, 0) * 100), NULL) AS move_pct,
       CASE WHEN old_rate IS NULL THEN 'no_version' WHEN new_rate IS NULL THEN 'no_quote'
            WHEN move_pct > 2 THEN 'changed' ELSE 'steady' END AS status
FROM open_versions o FULL JOIN newest_quotes q USING (currency)
"""


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's version history in effective date order."""
    return dimension.dimension_history(read_table(spark, data_dir, "rate_versions"))


DIMENSION_HISTORY_SQL = f"""
SELECT currency,
       row_number() OVER (PARTITION BY currency ORDER BY eff_start, eff_end, v.rate, is_current) AS version_no,
       {sql.round_half_away("if(isfinite(v.rate), v.rate, NULL)", 4)} AS rate, eff_start, eff_end, is_current
FROM rate_versions v
"""


def dimension_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dimension by replaying every date in the fact table against the 2% change threshold."""
    table = Lake.scratch(spark).table(NUMBERED_DIM)
    table.replace(
        dimension.versions_from_history(read_table(spark, data_dir, "daily_rates"))
    )
    return table.read()


DIMENSION_FROM_HISTORY_SQL = sql.build_versions_query(
    f"{sql.USABLE_RATES_CTE}, series AS (SELECT currency, rate_date AS moment, rate FROM usable)"
)


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dimension for integrity violations caused by interrupted, retried or concurrent runs."""
    return dimension.integrity_audit(read_table(spark, data_dir, "rate_versions"))


DIMENSION_INTEGRITY_AUDIT_SQL = """
WITH ordered AS (
    SELECT *, eff_end > eff_start AS lasting,
           max(eff_end) OVER (PARTITION BY currency, eff_end > eff_start ORDER BY eff_start, eff_end
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM rate_versions
)
SELECT currency, count(*) AS n_versions, count(*) FILTER (is_current) AS n_current,
       count(*) FILTER (NOT lasting) AS n_empty,
       count(*) FILTER (lasting AND eff_start < covered_until) AS n_overlaps,
       count(*) FILTER (lasting AND eff_start > covered_until) AS n_gaps,
       n_current = 1 AND n_overlaps = 0 AND n_gaps = 0 AS ok
FROM ordered GROUP BY currency
"""


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dimension to remove the overlaps the audit reports, preserving each date's effective rate."""
    lake = Lake.scratch(spark)
    adopt_dimension(lake, read_table(spark, data_dir, "rate_versions"))
    repair_dimension(lake)
    return lake.read(CURRENCY_DIM)


DIMENSION_REPAIR_SQL = """
WITH sound AS (SELECT * FROM rate_versions WHERE isfinite(rate) AND rate > 0),
borders AS (SELECT DISTINCT currency, unnest([eff_start, eff_end]) AS day FROM sound),
winners AS (
    SELECT b.currency, day, max({'since': eff_start, 'rate': rate, 'quoted': ref_date, 'base': base}) AS winner
    FROM borders b LEFT JOIN sound s ON s.currency = b.currency AND eff_start <= day AND day < eff_end
    GROUP BY 1, 2
),
turns AS (FROM winners QUALIFY winner IS DISTINCT FROM lag(winner) OVER (PARTITION BY currency ORDER BY day))
SELECT currency, winner.rate, winner.base, winner.quoted AS ref_date, day AS eff_start,
       lead(day) OVER (PARTITION BY currency ORDER BY day) AS eff_end, eff_end = DATE '9999-12-31' AS is_current
FROM turns QUALIFY winner.rate IS NOT NULL
"""


def dimension_asof_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily rate to the dimension version effective on its date and compute the percentage drift."""
    return dimension.asof_drift(
        *read_tables(spark, data_dir, "daily_rates", "rate_versions")
    )


DIMENSION_ASOF_DRIFT_SQL = f"""
WITH {sql.USABLE_RATES_CTE}
SELECT r.currency, rate_date, r.rate, v.rate AS version_rate, eff_start, (r.rate - v.rate) / v.rate * 100 AS drift_pct
FROM usable r LEFT JOIN (SELECT * FROM rate_versions WHERE isfinite(rate) AND rate > 0) v
  ON v.currency = r.currency AND eff_start <= rate_date AND rate_date < eff_end
QUALIFY row_number() OVER (PARTITION BY r.currency, rate_date ORDER BY eff_start DESC, v.rate DESC) = 1
"""
