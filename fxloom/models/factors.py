"""Linear models of daily rate changes: market-wide factors and exposures to a currency basket."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from fxloom.functions.dates import days_before
from fxloom.functions.statistics import ticks
from fxloom.operators.changes import (
    get_changes_since,
    get_latest_date,
    filter_currencies,
)
from fxloom.operators.correlation import pack_change_series

BASKET = ("BRL", "EUR", "JPY", "CNY")

# Eigenvalues below this fraction of the largest are rounding noise and do not count towards the rank.
_RANK_TOLERANCE = 1e-12
_EPOCH = date(1970, 1, 1)


def _compute_gram_matrix(
    changes: DataFrame, start_date: date, n_days: int
) -> dict[int, np.ndarray]:
    """Return the rows of XᵀX by day offset, omitting days without data. X has one unit-norm row per currency."""
    start_epoch_day = (start_date - _EPOCH).days

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_days, n_days))
        has_data = np.zeros(n_days, bool)
        for batch in batches:
            offsets = batch["days"].flatten().to_numpy() - start_epoch_day
            vectors = np.zeros((len(batch), n_days))
            vectors[pc.list_parent_indices(batch["days"]).to_numpy(), offsets] = (
                batch["ticks"].flatten().to_numpy()
            )
            norms = np.linalg.norm(vectors, axis=1)
            has_valid_norm = (norms > 0) & np.isfinite(norms)
            unit_vectors = vectors[has_valid_norm] / norms[has_valid_norm, None]
            gram += unit_vectors.T @ unit_vectors
            has_data[offsets] = True
        rows = pa.array(list(gram[has_data]), pa.list_(pa.float64()))
        yield pa.record_batch({"offset": np.flatnonzero(has_data), "products": rows})

    partial_sums = pack_change_series(changes).mapInArrow(
        compute_partial_gram, "offset bigint, products array<double>"
    )
    totals = partial_sums.groupBy("offset").agg(
        Summarizer.sum(array_to_vector(col("products")))
    )
    return {offset: vector.toArray() for offset, vector in totals.collect()}


def compute_market_factors(
    rates: DataFrame, n_factors: int = 3, days: int = 365
) -> DataFrame:
    """Compute the leading market factors over the last ``days`` and the share of market movement each explains.

    The factors are the right singular vectors of the matrix of unit-norm change vectors. Each task reduces its
    currencies to a day-by-day Gram matrix, so the driver collects at most ``(days + 1)²`` values for any market.
    """
    start_date = days_before(get_latest_date(rates), days) or _EPOCH
    gram_rows = _compute_gram_matrix(
        get_changes_since(rates, start_date), start_date, days + 1
    )
    offsets = sorted(gram_rows)
    gram = np.array([gram_rows[offset][offsets] for offset in offsets]).reshape(
        len(offsets), len(offsets)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    leading = np.flatnonzero(
        eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1][:n_factors]
    weights = [
        vector * np.sign(vector[np.abs(vector).argmax()]) + 0.0
        for vector in eigenvectors.T[leading]
    ]
    factors = {
        "factor_no": np.repeat(
            np.arange(1, len(leading) + 1, dtype=np.int32), len(offsets)
        ),
        "rate_date": pa.array(
            [start_date + timedelta(days=offset) for offset in offsets] * len(leading),
            pa.date32(),
        ),
        "weight": np.ravel(weights),
        "explained_share": np.repeat(
            eigenvalues[leading] / max(round(gram.trace()), 1), len(offsets)
        ),
    }
    return rates.sparkSession.createDataFrame(pa.table(factors))


def _solve_exposures(
    n: np.ndarray, sums: np.ndarray, products: np.ndarray, has_variance: np.ndarray
) -> list[pa.Array]:
    """Return intercept, betas and R² for a batch of regressions, from sums in ticks. The response variable is last."""
    scatter = products - sums[:, :, None] * sums[:, None, :] / n[:, None, None]
    scatter *= has_variance[:, :, None] & has_variance[:, None, :]
    norms = np.sqrt(np.einsum("kii->ki", scatter))
    scale = np.where(norms > 0, norms, 1.0)
    corr = np.nan_to_num(
        scatter / scale[:, :, None] / scale[:, None, :], posinf=0.0, neginf=0.0
    )
    corr_xx = corr[:, :-1, :-1]
    corr_xy = corr[:, :-1, -1]
    is_full_rank = np.linalg.eigvalsh(corr_xx)[:, 0] > _RANK_TOLERANCE
    invertible_corr_xx = np.where(
        is_full_rank[:, None, None], corr_xx, np.eye(corr_xx.shape[1])
    )
    standardized_betas = np.linalg.solve(invertible_corr_xx, corr_xy[:, :, None])[
        :, :, 0
    ]
    betas = standardized_betas * scale[:, -1:] / scale[:, :-1] + 0.0
    intercept = (sums[:, -1] - (betas * sums[:, :-1]).sum(axis=1)) / n / 1e4
    r_squared = pa.array(
        (standardized_betas * corr_xy).sum(axis=1),
        mask=~(is_full_rank & has_variance[:, -1]),
    )
    return [
        pa.array(column.copy(), mask=~is_full_rank) for column in (intercept, *betas.T)
    ] + [r_squared]


def compute_basket_exposures(
    changes: DataFrame, basket: Sequence[str] = BASKET, min_days: int = 60
) -> DataFrame:
    """Regress each non-basket currency on the basket's changes by least squares. Rank-deficient fits yield nulls.

    The basket has one row per day, so the date range bounds the broadcast size. Spark aggregates the cross
    products, and only those sums are sent to Python.
    """
    change = ticks("change_pct")
    regressors = [
        F.max(when(col("currency") == code, change)).alias(f"x{i}")
        for i, code in enumerate(basket)
    ]
    basket_changes = (
        filter_currencies(changes, basket)
        .groupBy("rate_date")
        .agg(*regressors)
        .dropna()
    )
    n_vars = len(basket) + 1
    upper_indices = list(combinations_with_replacement(range(n_vars), 2))
    target_changes = changes.filter(~col("currency").isin(*basket)).withColumn(
        f"x{n_vars - 1}", change
    )
    moments = (
        target_changes.join(broadcast(basket_changes), "rate_date")
        .groupBy("currency")
        .agg(
            expr("count(*) as n_days"),
            expr(f"array({', '.join(f'sum(x{i})' for i in range(n_vars))}) as sums"),
            expr(
                f"array({', '.join(f'sum(x{i} * x{j})' for i, j in upper_indices)}) as products"
            ),
            expr(
                f"array({', '.join(f'min(x{i}) < max(x{i})' for i in range(n_vars))}) as varies"
            ),
        )
        .filter(col("n_days") >= min_days)
    )
    fit_columns = [
        "intercept",
        *(f"beta_{code.lower()}" for code in basket),
        "r_squared",
    ]

    def fit_regressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = zip(*upper_indices)
        for batch in batches:
            sums, upper_triangle, has_variance = (
                batch[name].flatten().to_numpy(False).reshape(len(batch), -1)
                for name in ("sums", "products", "varies")
            )
            products = np.empty((len(batch), n_vars, n_vars))
            products[:, rows, columns] = products[:, columns, rows] = upper_triangle
            with np.errstate(all="ignore"):
                fit = _solve_exposures(
                    batch["n_days"].to_numpy(), sums, products, has_variance
                )
            yield pa.record_batch(
                [batch["currency"], batch["n_days"], *fit],
                ["currency", "n_days", *fit_columns],
            )

    return moments.mapInArrow(
        fit_regressions,
        "currency string, n_days bigint, "
        + ", ".join(f"`{n}` double" for n in fit_columns),
    )
