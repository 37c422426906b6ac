"""Pooled model that forecasts each currency's volatility over the next window of observations.

The forecast is a weighted sum of realized volatilities over several horizons (HAR, after Corsi, 2009).
Changes are clipped first so that one outlier, such as a misplaced decimal point, does not inflate a month
of volatility. The weights minimise the absolute error, which also makes the fit robust to outliers.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from fxloom.config import FRAME_ROWS
from fxloom.functions.dates import date_literal
from fxloom.models.series import per_currency
from fxloom.sources.lake import Lake, TableSpec

HORIZONS = (10, 30, 90, 250)
FORECAST_WEIGHTS = TableSpec(
    "models", "volatility_forecast", "horizon int, weight double"
)

_FEATURES = [f"volatility_{horizon}" for horizon in HORIZONS]

# Changes are clipped at a multiple of a high quantile of recent absolute changes.
_CLIP_LOOKBACK = 60
_CLIP_QUANTILE = 0.9
_CLIP_MULTIPLE = 3.0
_CLIP_CEILING_PCT = 1e6

_IRLS_ITERATIONS = 3
_MIN_RESIDUAL_PCT = 0.01
_EQUAL_WEIGHT_SHRINKAGE = 0.02


def _clipped_volatilities(history: np.ndarray) -> list[np.ndarray]:
    """Compute the clipped volatility per horizon for each row of ``history``, which is left-padded with NaN."""
    abs_changes = np.sort(np.abs(history[:, -_CLIP_LOOKBACK:]), axis=1)
    rank = (((~np.isnan(abs_changes)).sum(axis=1) - 1) * _CLIP_QUANTILE).astype(int)
    limit = np.minimum(
        _CLIP_MULTIPLE * np.take_along_axis(abs_changes, rank[:, None], axis=1),
        _CLIP_CEILING_PCT,
    )
    clipped = np.clip(history, -limit, limit)
    return [np.nanstd(clipped[:, -horizon:], axis=1, ddof=1) for horizon in HORIZONS]


def forecast_origins(changes: DataFrame, frame_rows: int = FRAME_ROWS) -> DataFrame:
    """Build point-in-time features for each currency and month end that has a full trailing window.

    ``next_volatility`` is the volatility of the following window and ``known_on`` is that window's last date.
    Both are null until that window is complete.
    """

    def build_features(dates: pa.Array, returns: np.ndarray) -> list:
        months = dates.to_numpy().astype("datetime64[M]")
        month_ends = np.flatnonzero(np.r_[months[1:] != months[:-1], True])
        month_ends = month_ends[month_ends >= frame_rows - 1]
        if not len(month_ends):
            return []
        lookback = max(*HORIZONS, frame_rows)
        padded = np.r_[
            np.full(lookback - 1, np.nan), returns, np.full(frame_rows, np.nan)
        ]
        history, future = np.split(
            sliding_window_view(padded, lookback + frame_rows)[month_ends],
            [lookback],
            axis=1,
        )
        incomplete = month_ends + frame_rows >= len(returns)
        return [
            dates.take(month_ends),
            history[:, -frame_rows:].std(axis=1, ddof=1),
            pa.array(future.std(axis=1, ddof=1), mask=incomplete),
            dates.take(pa.array(month_ends + frame_rows, mask=incomplete)),
            *_clipped_volatilities(history),
        ]

    features = ", ".join(f"{name} double" for name in _FEATURES)
    return per_currency(
        changes,
        build_features,
        f"rate_date date, past_volatility double, next_volatility double, known_on date, {features}",
    )


@dataclass(frozen=True)
class VolatilityForecaster:
    """Linear volatility forecaster with one weight per horizon."""

    weights: tuple[float, ...] = (1 / len(HORIZONS),) * len(HORIZONS)

    @classmethod
    def train(cls, origins: DataFrame, before: date) -> "VolatilityForecaster":
        """Fit by iteratively reweighted least squares on the origins whose target was known before the cutoff.

        Each iteration runs one aggregation. Light shrinkage towards equal weights limits overfitting on short histories.
        """
        train_df = origins.filter(col("known_on") < date_literal(before)).filter(
            "next_volatility < double('inf')"
        )
        sums_sql = ", ".join(
            f"sum({a} * {b} / error)"
            for a in _FEATURES
            for b in [*_FEATURES, "next_volatility"]
        )
        model = prior = cls()
        for _ in range(_IRLS_ITERATIONS):
            error = greatest(
                F.abs(col("next_volatility") - model.forecast()), lit(_MIN_RESIDUAL_PCT)
            )
            (totals,) = (
                train_df.withColumn("error", error)
                .selectExpr(f"array({sums_sql})")
                .first()
            )
            system = np.array(totals, float).reshape(len(_FEATURES), -1)
            penalty = _EQUAL_WEIGHT_SHRINKAGE * system.trace()
            if not penalty > 0:
                break
            weights = np.linalg.solve(
                system[:, :-1] + penalty * np.eye(len(_FEATURES)),
                system[:, -1] + penalty * np.array(prior.weights),
            )
            model = cls(tuple(weights.tolist()))
        return model

    def forecast(self) -> Column:
        """Return the forecast expression for rows of ``forecast_origins``, floored at zero."""
        weighted_sum = " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(self.weights, _FEATURES)
        )
        return expr(f"greatest({weighted_sum}, 0D)")

    def save(self, lake: Lake) -> None:
        weights = pa.table({"horizon": HORIZONS, "weight": self.weights})
        lake.table(FORECAST_WEIGHTS).replace(lake.spark.createDataFrame(weights))

    @classmethod
    def load(cls, lake: Lake) -> "VolatilityForecaster":
        weights_by_horizon = dict(lake.read(FORECAST_WEIGHTS).collect())
        return cls(tuple(weights_by_horizon[horizon] for horizon in HORIZONS))
