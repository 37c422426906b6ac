"""Per-currency volatility models: EWMA, GARCH(1,1) and variance change point detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fxloom.models.series import per_currency

EWMA_DECAY = 0.94
MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.05
_GRID_REFINEMENTS = 6
_RATIOS_PER_LOGARITHM = 32
_VARIANCE_FLOOR = 1e-6


def decayed_sums(values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
    """Compute ``y[t] = values[t] + decay * y[t - 1]`` along the last axis in log2(n) vectorized steps."""
    sums = values * np.ones_like(decay)
    step = 1
    while step < sums.shape[-1]:
        sums[..., step:] += decay**step * sums[..., :-step]
        step *= 2
    return sums


def ewma_volatility(changes: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute the square root of the EWMA of squared changes, seeded with the first squared change."""

    def compute_ewma(dates: pa.Array, returns: np.ndarray) -> list:
        weights = np.r_[1.0, np.full(len(returns) - 1, 1 - decay)]
        return [dates, returns, np.sqrt(decayed_sums(weights * returns**2, decay))]

    return per_currency(
        changes,
        compute_ewma,
        "rate_date date, change_pct double, ewma_volatility double",
    )


def _garch_scores(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and one-step-ahead volatility for each parameter pair.

    The ratio of conditional to long-run variance is 1 plus ``alpha`` times the decayed sum of past shocks, so
    the recursion runs once per distinct ``beta``. The ratios are close enough to 1 to be multiplied in small
    chunks, which avoids most of the log evaluations.
    """
    long_run_var = squared_returns.mean()
    normalized = squared_returns / long_run_var
    unique_betas, beta_idx = np.unique(beta, return_inverse=True)
    ratios = decayed_sums(np.append(0.0, normalized - 1), unique_betas[:, None])[
        beta_idx
    ]
    ratios *= alpha[:, None]
    ratios += 1
    next_vol = np.sqrt(long_run_var * ratios[:, -1])
    products = np.multiply.reduceat(
        ratios[:, :-1],
        np.arange(0, len(squared_returns), _RATIOS_PER_LOGARITHM),
        axis=1,
    )
    residual_term = np.reciprocal(ratios, out=ratios)[:, :-1] @ normalized
    return (
        -0.5
        * (
            len(squared_returns) * np.log(long_run_var)
            + np.log(products).sum(axis=1)
            + residual_term
        ),
        next_vol,
    )


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit a variance-targeted GARCH(1,1) and return ``alpha``, ``beta``, log-likelihood and next volatility.

    The likelihood has local maxima, so the full coarse grid is searched before refining around the best
    point. Each finer grid includes that point, so the likelihood never decreases.
    """
    squared_returns = returns**2
    alphas = betas = np.arange(0, 1, _GRID_STEP)
    for refinement in range(1, _GRID_REFINEMENTS + 2):
        alpha, beta = (axis.ravel() for axis in np.meshgrid(alphas, betas))
        feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        alpha, beta = alpha[feasible], beta[feasible]
        log_likelihood, next_vol = _garch_scores(squared_returns, alpha, beta)
        best_idx = log_likelihood.argmax()
        offsets = np.arange(-2, 3) * _GRID_STEP / 2**refinement
        alphas, betas = alpha[best_idx] + offsets, beta[best_idx] + offsets
    return alpha[best_idx], beta[best_idx], log_likelihood[best_idx], next_vol[best_idx]


def garch_volatility(changes: DataFrame, min_days: int = 250) -> DataFrame:
    """Fit GARCH(1,1) and forecast next-day volatility for currencies with enough changes, most of them nonzero."""

    def fit_series(_dates: pa.Array, returns: np.ndarray) -> list:
        is_eligible = len(returns) >= min_days and 2 * np.count_nonzero(returns) > len(
            returns
        )
        return (
            [[value] for value in (len(returns), *fit_garch(returns))]
            if is_eligible
            else []
        )

    output_ddl = "n_days bigint, alpha double, beta double, log_likelihood double, next_volatility double"
    return per_currency(changes, fit_series, output_ddl)


def find_variance_change_points(
    squared_returns: np.ndarray, min_days: int, min_gain: float
) -> list[int]:
    """Run binary segmentation on squared returns and return the sorted boundaries, including both endpoints."""

    def prefix_costs(values: np.ndarray) -> np.ndarray:
        lengths = np.arange(1, len(values) + 1)
        return lengths * np.log(values.cumsum() / lengths + _VARIANCE_FLOOR)

    boundaries = [0, len(squared_returns)]
    pending = [(0, len(squared_returns))]
    while pending:
        start, end = pending.pop()
        splits = np.arange(min_days, end - start - min_days + 1)
        if not len(splits):
            continue
        # Accumulate each side from its own end so that an outlier cannot cause precision loss on the other side.
        left = prefix_costs(squared_returns[start:end])
        right = prefix_costs(squared_returns[start:end][::-1])[::-1]
        gains = left[-1] - (left[splits - 1] + right[splits])
        if gains.max() > min_gain:
            best_split = start + int(splits[gains.argmax()])
            boundaries.append(best_split)
            pending += [(start, best_split), (best_split, end)]
    return sorted(boundaries)


def detect_volatility_segments(
    changes: DataFrame, min_days: int = 60, min_gain: float = 30.0
) -> DataFrame:
    """Split each currency's series into volatility segments at shifts in its mean squared change."""

    def segment_series(dates: pa.Array, returns: np.ndarray) -> list:
        squared_returns = returns**2
        boundaries = np.array(
            find_variance_change_points(squared_returns, min_days, min_gain)
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        segment_numbers = np.arange(1, len(starts) + 1, dtype=np.int32)
        rms = np.sqrt(np.add.reduceat(squared_returns, starts) / lengths)
        return [
            segment_numbers,
            dates.take(starts),
            dates.take(boundaries[1:] - 1),
            lengths,
            rms,
        ]

    output_ddl = (
        "segment_no int, first_date date, last_date date, n_days bigint, rms_pct double"
    )
    return per_currency(changes, segment_series, output_ddl)
