"""Reporting outputs for dashboards and analysts: ordered reports, chart series and row-limited ad hoc queries.

Each report stores its sort order in a position column. Descending sorts put nulls last, and ties are broken by
currency code.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
)

from fxloom.config import ANCHOR_CURRENCY, FRAME_ROWS, MAX_RESULT_ROWS
from fxloom.functions.numeric import round_half_away
from fxloom.functions.parsing import parse_decimal
from fxloom.operators.changes import (
    currency_date_window,
    daily_change,
    filter_currencies,
    filter_usable_rates,
)
from fxloom.operators.metrics import with_rolling_stats
from fxloom.operators.partitioning import lookup_join
from fxloom.operators.ranking import with_position
from fxloom.runtime import materialize

DISPLAY_PLACES = 4


def _round_for_display(rate_col: str) -> Column:
    return round_half_away(col(rate_col), DISPLAY_PLACES).alias(rate_col)


def _row_number_by_date() -> Column:
    return row_number().over(currency_date_window()).cast("bigint").alias("position")


def with_trend_label(summary: DataFrame) -> DataFrame:
    """Add a ``trend`` column: ``devalued``, ``appreciated`` or ``stable`` against the dollar."""
    trend_expr = "case when mean_pct > 0 then 'devalued' when mean_pct < 0 then 'appreciated' else 'stable' end"
    return summary.withColumn("trend", expr(trend_expr))


def rank_by_volatility(summary: DataFrame, position_col: str = "position") -> DataFrame:
    """Rank the recent summary by descending volatility and round the latest rate for display."""
    rounded = summary.withColumn("latest_rate", _round_for_display("latest_rate"))
    return with_position(
        rounded, [desc_nulls_last("volatility"), "currency"], position_col
    )


def rank_by_volatility_and_trend(summary: DataFrame) -> DataFrame:
    """Return each currency's trend label and its ranks by volatility and by mean change."""
    by_trend = with_position(
        with_trend_label(summary),
        [desc_nulls_last("mean_pct"), "currency"],
        "trend_position",
    )
    ranked = rank_by_volatility(by_trend, "volatility_position")
    return ranked.select(
        "currency",
        "volatility",
        "mean_pct",
        "trend",
        "volatility_position",
        "trend_position",
    )


def rank_report(ranking: DataFrame) -> DataFrame:
    """Sort the change ranking by rank and round the latest rate for display."""
    report = ranking.select(
        "change_rank",
        "currency",
        _round_for_display("latest_rate"),
        "mean_pct",
        "volatility",
    )
    return report.orderBy("change_rank", "currency")


def alert_report(alerts: DataFrame) -> DataFrame:
    """Number each currency's alerts, newest first."""
    newest_first = Window.partitionBy("currency").orderBy(desc("rate_date"))
    return alerts.withColumn("position", row_number().over(newest_first).cast("bigint"))


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Format alerts for the dashboard."""
    return alert_report(alerts).select(
        "rate_date", _round_for_display("rate"), "change_pct", "position"
    )


def build_correlation_report(correlations: DataFrame) -> DataFrame:
    """Rank currencies by correlation with the anchor currency, highest first."""
    return with_position(correlations, [desc_nulls_last("correlation"), "currency"])


def rate_series(rates: DataFrame, currency: str = ANCHOR_CURRENCY) -> DataFrame:
    """Return one currency's rates, numbered by date and rounded for display."""
    return filter_usable_rates(filter_currencies(rates, [currency])).select(
        "rate_date", _round_for_display("rate"), _row_number_by_date()
    )


def volatility_series(
    rates: DataFrame, currency: str = ANCHOR_CURRENCY, frame_rows: int = FRAME_ROWS
) -> DataFrame:
    """Return one currency's rate and rolling volatility, numbered by date from its first daily change."""
    rolling = with_rolling_stats(
        daily_change(filter_currencies(rates, [currency])), frame_rows
    )
    return rolling.select(
        "rate_date", "rate", "rolling_volatility", _row_number_by_date()
    )


def coerce_numeric(result: DataFrame) -> DataFrame:
    """Prepare a result for charting by parsing every column after the first as a number, or null if invalid.

    ``x_position`` numbers the distinct values of the first column in ascending order, nulls last. Only the
    distinct values are sorted; their positions are then joined back to the rows.
    """
    x_col, *y_cols = (result[index] for index in range(len(result.columns)))
    # Wrap the join key in a struct, which is never null, so that null x values still match.
    x_key = struct(x_col.alias("value")).alias("_tick")
    x_positions = with_position(
        result.select(x_key).distinct(), [asc_nulls_last("_tick.value")], "x_position"
    )
    numeric_cols = [
        parse_decimal(column.cast("string")).alias(f"_y{index}")
        for index, column in enumerate(y_cols)
    ]
    points = result.select(x_key, *numeric_cols)
    joined = lookup_join(points, materialize(x_positions), ["_tick"])
    return joined.select("_tick.value", *points.columns[1:], "x_position").toDF(
        *result.columns, "x_position"
    )


def run_query_with_limit(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
    max_rows: int = MAX_RESULT_ROWS,
) -> DataFrame:
    """Run a SQL query over named tables and return its first ``max_rows`` rows, numbered in query order.

    The query runs as a subquery, so Spark's parser rejects anything but a single read-only statement.
    Tables are exposed as CTEs, so no temporary views remain. ``:name`` markers are bound from
    ``parameters``. The query is not sandboxed: it can read anything the session can.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    subquery = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    result = spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{subquery}\n)", dict(parameters or {}), **tables
    )
    position = (
        row_number().over(Window.orderBy("_arrival")).cast("bigint").alias("position")
    )
    limited = result.limit(max_rows).withColumn(
        "_arrival", monotonically_increasing_id()
    )
    return limited.select(position, "*").drop("_arrival")
