"""Rank all currencies over any number of periods.

A *contest* is a distinct ranking query: a measure, a side and a period. Joining contests to daily rates would produce
one row per contest, currency and day. Instead, each task takes a tile of contests and a tile of series, computes each
period's range sums in a logarithmic number of steps, and emits only its local top-N candidates.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_date

from fxloom.answering.history import History
from fxloom.functions.numeric import PCT_DECIMALS
from fxloom.functions.statistics import ticks
from fxloom.operators.partitioning import cogroup_tiles, lookup_join
from fxloom.operators.ranking import with_position_within
from fxloom.runtime import materialize, materialize_with_metric

RANKED_MEASURES = ("volatility", "mean_change", "move")
SIDES = ("highest", "lowest")
CONTESTS_PER_TILE = 20_000
SERIES_PER_TILE = 64

_TICKS = 10.0**PCT_DECIMALS
_CANDIDATES = (
    "contest bigint, currency string, value double, standing double, best double"
)
_TILES_PER_TASK = 8
# Order-preserving log-scale buckets of the ``standing`` sort key, each a few percent wide.
_BAND = "sign(standing) * rint(32 * log1p(abs(standing)))"


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Sum the rows in each range using power-of-two blocks.

    Unlike a difference of prefix sums, each sum uses only the rows in its range, so an outlier cannot cause precision
    loss in other periods.
    """
    sums = np.zeros((len(starts), values.shape[1]))
    lengths = stops - starts
    block_size = 1
    while len(values):
        mask = (lengths & block_size) > 0
        sums[mask] += values[starts[mask]]
        starts = starts + mask * block_size
        values = values[:-block_size] + values[block_size:]
        block_size = 2 * block_size
    return sums


def _compute_period_measures(
    series: pa.Table, first_days: np.ndarray, last_days: np.ndarray
) -> np.ndarray:
    """Compute the ``RANKED_MEASURES`` (rows) of one series for each period (columns), with NaN where undefined."""
    days, rates, changes = (
        series[name].to_numpy() for name in ("day", "rate", "ticks")
    )
    starts = np.searchsorted(days, first_days)
    stops = np.maximum(np.searchsorted(days, last_days, side="right"), starts)
    has_change = ~np.isnan(changes)
    changes = np.where(has_change, changes, 0.0)
    with np.errstate(all="ignore"):
        n, total, sum_sq = _range_sums(
            np.column_stack((has_change, changes, changes**2)), starts, stops
        ).T
        var_numerator = n * sum_sq - total**2
        volatility = (
            np.sqrt(
                np.where(var_numerator <= n * sum_sq * 1e-15, 0.0, var_numerator)
                / (n * (n - 1))
            )
            / _TICKS
        )
        first_rate = rates.take(starts, mode="clip")
        last_rate = rates[stops - 1]
        move = np.where(
            stops > starts, (last_rate - first_rate) / first_rate * 100, np.nan
        )
        return np.stack((volatility, total / (n * _TICKS), move))


def _round_to_ticks(values: np.ndarray) -> np.ndarray:
    """Round to whole ticks, half away from zero, using the double nearest to the decimal midpoint as the threshold."""
    floored = np.floor(np.abs(values) * _TICKS)
    return (
        np.sign(values) * (floored + (np.abs(values) >= (floored + 0.5) / _TICKS)) + 0.0
    )


def _top_currencies(contests: pa.Table, days: pa.Table) -> pa.Table:
    """Return the top ``depth`` currencies for each contest. ``days`` must be sorted by currency and day."""
    currency_runs = pc.run_end_encode(days["currency"].combine_chunks())
    currencies = currency_runs.values
    offsets = [0, *currency_runs.run_ends.to_pylist()]
    first_days, last_days, signs, limits = (
        contests[name].to_numpy() for name in ("start", "stop", "sign", "depth")
    )
    measure_idx = pc.index_in(
        contests["measure"], pa.array(RANKED_MEASURES)
    ).to_numpy(), np.arange(len(contests))
    values = np.empty((len(currencies), len(contests)))
    for row, (start, stop) in enumerate(pairwise(offsets) if len(contests) else ()):
        values[row] = _compute_period_measures(days[start:stop], first_days, last_days)[
            measure_idx
        ]
    sort_keys = _round_to_ticks(values * signs)
    order = np.argsort(sort_keys, axis=0, kind="stable")
    n_ranked = np.minimum(limits, (~np.isnan(values)).sum(axis=0))
    ranks, columns = np.nonzero(np.arange(len(currencies))[:, None] < n_ranked)
    rows = order[ranks, columns]
    best = np.fmin.reduce(values * signs, axis=0, initial=np.inf)
    key_cols = {
        "contest": contests["contest"].take(columns),
        "currency": currencies.take(rows),
    }
    return pa.table(
        key_cols
        | {
            "value": values[rows, columns],
            "standing": sort_keys[rows, columns],
            "best": best[columns],
        }
    )


def _top_currencies_in_tile(contests: pa.Table, days: pa.Table) -> pa.Table:
    """Return each contest's top ``depth`` currencies in a tile by ascending ``standing``. ``best`` is unrounded."""
    days, regime = days.sort_by(
        [("currency", "ascending"), ("day", "ascending")]
    ), pc.field("regime")
    regimes = contests["regime"].unique().drop_null().to_pylist()
    per_regime = (
        _top_currencies(contests.filter(regime == name), days.filter(regime == name))
        for name in regimes
    )
    return pa.concat_tables(
        [_top_currencies(contests.filter(regime.is_null()), days), *per_regime]
    )


def _compute_rank_cutoffs(candidates: DataFrame, contests: DataFrame) -> DataFrame:
    """Compute each contest's ``best`` value and the ``last_band`` preceded by fewer than ``depth`` candidates."""
    by_band = candidates.groupBy("contest", expr(_BAND).alias("band"))
    band_counts = by_band.agg(count("*").alias("n"), F.min("best").alias("best")).join(
        contests, "contest"
    )
    cumulative_counts = band_counts.selectExpr(
        "*", "sum(n) over (partition by contest order by band) - n as ahead"
    )
    last_band = expr("max(if(ahead < depth, band, null)) as last_band")
    return cumulative_counts.groupBy(contests.columns).agg(
        F.min("best").alias("best"), last_band
    )


def compute_rankings(requests: DataFrame, history: History) -> DataFrame:
    """Rank currencies for requests that have a ``period``.

    Returns ``question_id``, ``position``, ``currency``, ``value`` and the ``extreme`` value. Currencies with a defined
    value are ordered by it at four decimal places, with ties broken by currency code, and limited to ``top_n`` (no
    limit if null). Each contest is computed once, however many requests share it.
    """
    key_cols = ["period", "measure", "side"]
    requests = requests.select(
        "question_id", *key_cols, coalesce("top_n", lit(2**63 - 1)).alias("top_n")
    )
    contests = requests.groupBy(*key_cols).agg(
        F.min("question_id").alias("contest"), F.max("top_n").alias("depth")
    )
    contests = contests.withColumn("sign", expr("if(side = 'highest', -1, 1)"))
    contests, n_contests = materialize_with_metric(contests, count("*"))
    n_currencies = history.days.select("currency").distinct().count()
    n_tiles = {
        "contest": 1 + (n_contests or 0) // CONTESTS_PER_TILE,
        "currency": 1 + n_currencies // SERIES_PER_TILE,
    }

    series_cols = [
        unix_date("rate_date").alias("day"),
        "rate",
        ticks("change_pct").alias("ticks"),
    ]
    days = history.days.select("currency", "regime", *series_cols)
    period_bounds = [
        unix_date(f"period.{bound}").alias(bound) for bound in ("start", "stop")
    ]
    queries = contests.select(
        "contest", "measure", "sign", "depth", "period.regime", *period_bounds
    )
    candidates = materialize(
        cogroup_tiles(queries, days, n_tiles, _TILES_PER_TASK).applyInArrow(
            _top_currencies_in_tile, _CANDIDATES
        )
    )

    extreme = expr("best * sign + 0D as extreme")
    cutoffs = materialize(
        _compute_rank_cutoffs(candidates, contests).select(
            "contest", *key_cols, "depth", "last_band", extreme
        )
    )
    with_cutoff = lookup_join(
        candidates, cutoffs.select("contest", "last_band"), ["contest"]
    )
    pruned = materialize(
        with_cutoff.filter(f"{_BAND} <= last_band").drop("best", "last_band")
    )
    ranked = with_position_within(
        pruned, ["contest"], ["standing", "currency"], "position"
    )
    top_ranked = materialize(
        lookup_join(ranked, cutoffs, ["contest"], demand=pruned).filter(
            "position <= depth"
        )
    )
    results = lookup_join(
        requests, top_ranked, key_cols, condition=col("position") <= col("top_n")
    )
    return results.select("question_id", "position", "currency", "value", "extreme")
