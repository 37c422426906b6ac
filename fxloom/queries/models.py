"""Queries for volatility models and currency risk clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fxloom.functions.dates import date_literal
from fxloom.models import volatility
from fxloom.models.clusters import compute_behaviour_shares, assign_risk_clusters
from fxloom.models.forecast import VolatilityForecaster, forecast_origins
from fxloom.queries.risk import daily_change
from fxloom.runtime import materialize
from fxloom.sources.lake import Lake

FORECAST_FROM = date(2024, 1, 1)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts to shocks faster than the 30-observation window."""
    return volatility.ewma_volatility(daily_change(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each floating currency and forecast its next-day volatility."""
    return volatility.garch_volatility(daily_change(spark, data_dir))


def volatility_regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low- and high-volatility regimes per currency, for comparison with the configured pandemic dates."""
    return volatility.detect_volatility_segments(daily_change(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Train on rates before `forecast_from`, save the model, and forecast at each month end from that date on.

    Each row contains the forecast and realized volatility for the next 30 observations, and that of the previous 30.
    """
    origins = materialize(forecast_origins(daily_change(spark, data_dir)))
    model = VolatilityForecaster.train(origins, before=forecast_from)
    model.save(Lake.scratch(spark))
    return origins.filter(col("rate_date") >= date_literal(forecast_from)).select(
        "currency",
        "rate_date",
        "past_volatility",
        "next_volatility",
        model.forecast().alias("forecast"),
    )


def currency_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign currencies to four risk clusters based on how often their rates stay flat, rise and jump."""
    return assign_risk_clusters(compute_behaviour_shares(daily_change(spark, data_dir)))
