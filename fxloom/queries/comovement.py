"""Currency co-movement queries: correlations, groups and factor models."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.models import factors
from fxloom.operators import forest, metrics
from fxloom.operators.changes import daily_change, get_recent_changes
from fxloom.operators.correlation import compute_bloc_correlations
from fxloom.operators.lockstep import find_similar_pairs
from fxloom.queries import shared_sql as sql
from fxloom.sources.inputs import read_table

LOCKSTEP_DAYS = 90


def _read_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_change(read_table(spark, data_dir, "daily_rates"))


def rolling_anchor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's correlation with BRL over a rolling window of 30 paired observations."""
    return metrics.rolling_anchor_correlation(_read_daily_changes(spark, data_dir))


ROLLING_ANCHOR_CORRELATION_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT currency, rate_date, {sql.correlation(sql.ROLLING_WINDOW)} AS correlation, count(*) {sql.ROLLING_WINDOW} AS n_days FROM anchored
"""


def bloc_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily changes within each currency bloc."""
    return compute_bloc_correlations(
        _read_daily_changes(spark, data_dir),
        read_table(spark, data_dir, "currency_map"),
    )


_CORRELATION_MATRIX_CTE = f"""{sql.CHANGES_CTE},
peers AS (SELECT currency, bloc, rate_date, ticks FROM changes JOIN currency_map USING (currency)),
matrix AS (
    SELECT currency_a, currency_b, bloc, {sql.correlation()} AS correlation, count(*) AS n_days
    FROM (SELECT a.currency AS currency_a, b.currency AS currency_b, bloc, a.ticks AS x, b.ticks AS y
          FROM peers a JOIN peers b USING (bloc, rate_date) WHERE a.currency < b.currency)
    GROUP BY 1, 2, 3
)"""

BLOC_CORRELATION_MATRIX_SQL = f"WITH {_CORRELATION_MATRIX_CTE} SELECT * FROM matrix"


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into connected components, using strong within-bloc correlations as edges."""
    return forest.find_comovement_groups(
        _read_daily_changes(spark, data_dir),
        read_table(spark, data_dir, "currency_map"),
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATION_MATRIX_CTE},
links AS (
    SELECT unnest([currency_a, currency_b]) AS here, unnest([currency_b, currency_a]) AS there
    FROM matrix WHERE n_days >= 60 AND correlation >= 0.5
),
reach AS (
    SELECT currency, currency AS peer FROM currency_map
    UNION SELECT currency, there FROM reach JOIN links ON here = peer
)
SELECT currency, min(peer) AS group_code, count(*) AS group_size FROM reach GROUP BY 1
"""


def correlation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each bloc's maximum spanning forest, weighted by correlation."""
    edges = forest.build_correlation_forest(
        _read_daily_changes(spark, data_dir),
        read_table(spark, data_dir, "currency_map"),
    )
    return edges.drop("group_code")


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currencies anywhere in the market that moved almost in lockstep over the last 90 days."""
    return find_similar_pairs(
        get_recent_changes(read_table(spark, data_dir, "daily_rates"), LOCKSTEP_DAYS)
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three factors, such as broad USD strength, that best explain the last year's daily changes."""
    return factors.compute_market_factors(read_table(spark, data_dir, "daily_rates"))


def basket_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate each currency's exposures to BRL, EUR, JPY and CNY from daily changes."""
    return factors.compute_basket_exposures(_read_daily_changes(spark, data_dir))
