"""Exports and ad hoc queries for the serving tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fxloom.config import RECENT_DAYS
from fxloom.functions.dates import days_before
from fxloom.operators.changes import get_latest_date
from fxloom.operators.regimes import with_regime
from fxloom.operators.reports import run_query_with_limit
from fxloom.plans.gold import build_gold_rows, refresh_gold
from fxloom.plans.serving import Export, export_with_fallback, served_tables
from fxloom.queries import shared_sql as sql
from fxloom.runtime import RunContext
from fxloom.sources.database import Database
from fxloom.sources.inputs import read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import RATES, SERVED_GOLD_TABLES

LARGEST_MOVES = """
    SELECT currency, rate_date, regime, change_pct
    FROM rolling
    ORDER BY abs(change_pct) DESC, rate_date, currency
"""


def _build_export_status(export: Export) -> DataFrame:
    return export.size.select(
        lit(export.table_name).alias("table_name"),
        lit(export.ok).alias("ok"),
        lit(export.sink).alias("sink"),
        lit(export.error).cast("string").alias("error"),
        "n_rows",
    )


def _export_served_tables(
    spark: SparkSession, data_dir: str, database: Database
) -> DataFrame:
    lake = Lake.scratch(spark)
    facts = with_regime(*read_tables(spark, data_dir, "daily_rates", "regime_ranges"))
    refresh_gold(lake, facts, RunContext(), specs=SERVED_GOLD_TABLES)
    return reduce(
        DataFrame.union,
        map(
            _build_export_status,
            export_with_fallback(lake, served_tables(lake, facts), database),
        ),
    )


def serving_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table and six gold tables to the dashboard database, overwriting existing data.

    The session's ``spark.fxloom.database.*`` settings select the database. The default is an embedded
    database, which is only accessible when the session runs in a single JVM.
    """
    database = Database.from_session(spark) or Database.embedded("fxloom")
    return _export_served_tables(spark, data_dir, database).select(
        "table_name", "sink", "ok", "n_rows"
    )


SERVING_DATABASE_EXPORT_SQL = f"""
WITH {sql.GOLD_MEMBERS_CTE}
SELECT table_name, 'database' AS sink, true AS ok, n_rows FROM sizes WHERE table_name != 'change_rank'
"""


def serving_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export to an unreachable database to trigger the CSV fallback, and return each table's export status."""
    return _export_served_tables(
        spark, data_dir, Database.embedded("unreachable", create=False)
    )


def capped_adhoc_query(
    spark: SparkSession, data_dir: str, query: str = LARGEST_MOVES
) -> DataFrame:
    """Run a SQL query over the serving tables and return at most 500 rows; by default, the largest moves.

    The gold tables are evaluated lazily, so only the tables and columns that the query references are computed.
    """
    facts = with_regime(*read_tables(spark, data_dir, "daily_rates", "regime_ranges"))
    start_date = days_before(get_latest_date(facts), RECENT_DAYS)
    gold_tables = {
        spec.name: build_gold_rows(spec, facts, start_date)
        for spec in SERVED_GOLD_TABLES
        if spec.name in query.lower()
    }
    return run_query_with_limit(spark, query, {RATES.name: facts, **gold_tables})


CAPPED_ADHOC_QUERY_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT row_number() OVER (ORDER BY abs(change_pct) DESC, rate_date, currency) AS position,
       currency, rate_date, regime, change_pct
FROM changes QUALIFY position <= 500
"""
