"""Pairwise currency correlations, computed by tiled matrix multiplication.

A self-join on date would shuffle one row per pair per day. Instead, each currency is shuffled as one row
of arrays with at most one element per day, and each task multiplies two tiles of these rows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct, unix_date

from fxloom.functions.statistics import MOMENT_TOLERANCE, ticks
from fxloom.operators.partitioning import lookup_join, assign_tile_pairs

TILE_SIZE = 256
PAIR_SCHEMA = "currency_a string, currency_b string, bloc string, correlation double, n_days bigint"


class Tile(NamedTuple):
    """Dense matrix for a tile pair, with one row per currency (sorted by code) and one column per date."""

    currencies: pa.Array
    ticks: np.ndarray
    present: np.ndarray
    owns_pair: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "Tile":
        members = members.sort_by("currency").combine_chunks()
        row_idx = pc.list_parent_indices(members["days"]).to_numpy()
        unique_days, col_idx = np.unique(
            pc.list_flatten(members["days"]).to_numpy(), return_inverse=True
        )
        values, present = np.zeros((2, len(members), len(unique_days)))
        values[row_idx, col_idx] = pc.list_flatten(members["ticks"]).to_numpy()
        present[row_idx, col_idx] = 1.0
        tile_ids = members["tile"].to_numpy()
        pair_mask = (tile_ids[:, None] != tile_ids) | (
            members["tile_a"][0] == members["tile_b"][0]
        )
        return cls(members["currency"].chunk(0), values, present, np.triu(pair_mask, 1))


def pack_change_series(changes: DataFrame) -> DataFrame:
    """Collect each currency's changes into one row with two arrays: epoch ``days`` and integer ``ticks``."""
    point = struct(
        unix_date("rate_date").alias("days"), ticks("change_pct").alias("ticks")
    )
    packed = changes.groupBy("currency").agg(collect_list(point).alias("points"))
    return packed.select("currency", "points.days", "points.ticks")


def pearson_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Pearson correlation of two aligned series, or NaN if they are empty or either is constant."""
    return (
        np.corrcoef(x, y)[0, 1]
        if len(x) and np.ptp(x) > 0 and np.ptp(y) > 0
        else np.nan
    )


def tile_correlations(members: pa.Table) -> pa.Table:
    """Compute the correlation of each currency pair in a tile over their overlapping dates.

    Sums of integer ticks are exact, so a constant series has exactly zero variance. The rare pairs with sums
    too large to be exact and a comparatively small variance are recomputed directly to avoid precision loss.
    """
    tile = Tile.of(members)
    n_shared = tile.present @ tile.present.T
    a, b = np.nonzero(tile.owns_pair & (n_shared > 0))
    with np.errstate(all="ignore"):
        sums = tile.ticks @ tile.present.T
        scaled_sum_sq = n_shared * (tile.ticks**2 @ tile.present.T)
        scaled_var = scaled_sum_sq - sums**2
        scaled_cov = n_shared * (tile.ticks @ tile.ticks.T) - sums * sums.T
        denominator = np.sqrt(scaled_var[a, b] * scaled_var[b, a])
        corr = np.where(denominator > 0, scaled_cov[a, b] / denominator, np.nan)
        is_unstable = ~((scaled_sum_sq < 2.0**53) | (scaled_var > scaled_sum_sq * 1e-3))
        for pair in np.flatnonzero(is_unstable[a, b] | is_unstable[b, a]):
            overlap = (tile.present[a[pair]] * tile.present[b[pair]]) > 0
            corr[pair] = pearson_correlation(
                tile.ticks[a[pair], overlap], tile.ticks[b[pair], overlap]
            )
    rounded = np.rint(corr * 1e4 * (1 + MOMENT_TOLERANCE)) / 1e4 + 0.0
    return pa.table(
        {
            "currency_a": tile.currencies.take(a),
            "currency_b": tile.currencies.take(b),
            "bloc": pa.repeat(members["bloc"][0], len(a)),
            "correlation": pa.array(rounded, mask=np.isnan(rounded)),
            "n_days": n_shared[a, b].astype(np.int64),
        }
    )


def count_bloc_members(currency_map: DataFrame) -> DataFrame:
    return (
        currency_map.filter("bloc is not null")
        .groupBy("bloc")
        .agg(expr("count(*) as group_size"))
    )


def map_bloc_tiles(
    changes: DataFrame,
    currency_map: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Apply ``kernel`` to every tile pair in each bloc. Each call gets at most two tiles, regardless of bloc size."""
    members = lookup_join(
        currency_map.select("currency", "bloc"),
        count_bloc_members(currency_map),
        ["bloc"],
    )
    tiles = assign_tile_pairs(
        pack_change_series(changes).join(members, "currency"),
        ["bloc"],
        "currency",
        tile_size,
    )
    return tiles.groupBy("bloc", "tile_a", "tile_b").applyInArrow(kernel, schema)


def compute_bloc_correlations(
    changes: DataFrame, currency_map: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute each peer bloc's correlation matrix, with one row per currency pair that has overlapping dates."""
    return map_bloc_tiles(
        changes, currency_map, tile_correlations, PAIR_SCHEMA, tile_size
    )
