"""Finding the links between followers of one leader that comparing each with the leader has left open.

A *follower* row has its ``leader``, its ``id``, the ``size`` of its set, how many of its elements are ``common`` to
any other set, its ``overlap`` with the leader and the ``difference``: the elements that only one of the two has.
Two followers differ exactly where their differences do, and for near copies those are short.

A link that would join two components involves an *outsider*, a follower outside the component that most of its
leader's followers are in. Outsiders meet the followers tile by tile, and no pair becomes a row unless it is a link.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from fxloom.llm.arrays import Ragged, find_sorted_indices
from fxloom.llm.components import min_reachable_nodes
from fxloom.llm.lookups import Narrow
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize, materialize_with_metric

# The size of a tile in elements, where every row also counts as ``_ROW_WEIGHT``: about 128 by 4,096 rows at most.
OUTSIDER_TILE = 1 << 14
FOLLOWER_TILE = 1 << 19

_ROW_WEIGHT = 128
_ELEMENTS_AT_ONCE = 512
_COUNTS = ("size", "common", "overlap")


def meets_jaccard_threshold(overlap, size_a, size_b, threshold: Fraction):
    """Whether the Jaccard similarity reaches the threshold, for columns and arrays alike."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def with_component(
    rows: DataFrame, components: Narrow, of: str, name: str
) -> DataFrame:
    """Add, as ``name``, the component of the id in column ``of``."""
    found = components._replace(rows=components.rows.toDF(of, "_component")).attach(
        rows, of, "left"
    )
    return found.withColumn(name, coalesce("_component", of)).drop("_component")


def find_candidate_outliers(followers: DataFrame, threshold: Fraction) -> DataFrame:
    """The outsiders, with their leader's ``main`` component, whose counts leave room for a link to another component.

    That is decided once for all followers that are alike in their counts.
    """
    camps = followers.groupBy("leader", "component").count().groupBy("leader")
    largest = camps.agg(
        F.max(struct("count", "component"))["component"].alias("main"),
        F.count("*").alias("camps"),
    )
    divided = lookup_join(
        followers, materialize(largest.filter("camps > 1").drop("camps")), ["leader"]
    )
    kinds = divided.groupBy(
        "leader", *(col(name).alias(f"their_{name}") for name in _COUNTS)
    )
    kinds = materialize(
        kinds.agg(
            F.min("component").alias("lowest"), F.max("component").alias("highest")
        )
    )
    most_overlap = expr(
        "least(overlap, their_overlap) + least(common - overlap, their_common - their_overlap)"
    )
    has_room = meets_jaccard_threshold(
        most_overlap, col("size"), col("their_size"), threshold
    )
    is_apart = expr("component != lowest or component != highest")
    outsiders = divided.filter("component != main")
    return lookup_join(
        outsiders, kinds, ["leader"], "left_semi", condition=has_room & is_apart
    )


def _tile_counts(rows: DataFrame, capacity: int, name: str) -> DataFrame:
    return rows.groupBy("leader").agg(
        ceil(F.sum(size("difference") + _ROW_WEIGHT) / capacity).alias(name)
    )


def build_tile_grid(
    outsiders: DataFrame, followers: DataFrame
) -> tuple[DataFrame, int]:
    """For each leader with outsiders, how many tiles each side makes; and the most tiles of followers."""
    own = _tile_counts(outsiders, OUTSIDER_TILE, "outsider_tiles")
    grid = own.join(_tile_counts(followers, FOLLOWER_TILE, "follower_tiles"), "leader")
    grid, most = materialize_with_metric(grid, F.max("follower_tiles"))
    return grid, most or 0


def find_edges_in_tiles(
    outsiders: DataFrame,
    followers: DataFrame,
    grid: DataFrame,
    tiles: range,
    threshold: Fraction,
    every_link: bool,
) -> DataFrame:
    """Links from outsiders to the followers in some ``tiles``: all, or just enough to join the same components."""

    def own_tile(count: str) -> Column:
        return pmod(xxhash64("id"), col(count))

    def copied(rows: DataFrame, name: str, first: int, stop: Column) -> DataFrame:
        return rows.withColumn(
            name, explode(sequence(lit(first).cast("bigint"), stop - 1))
        )

    grid = grid.filter(col("follower_tiles") > tiles.start)
    left = lookup_join(outsiders, grid, ["leader"]).withColumn(
        "outsider_tile", own_tile("outsider_tiles")
    )
    left = copied(
        left, "follower_tile", tiles.start, least("follower_tiles", lit(tiles.stop))
    )
    right = lookup_join(followers, grid, ["leader"]).withColumn(
        "follower_tile", own_tile("follower_tiles")
    )
    right = right.filter(col("follower_tile").between(tiles.start, tiles.stop - 1))
    right = copied(right, "outsider_tile", 0, col("outsider_tiles"))
    key = ("leader", "outsider_tile", "follower_tile")
    columns = (*key, "id", "size", "component", "difference")
    both = left.selectExpr(*columns, "true as is_left").union(
        right.selectExpr(*columns, "false")
    )
    schema = "id_a bigint, id_b bigint, similarity double"
    return both.groupBy(*key).applyInArrow(
        lambda tile: _compare_tile(tile, threshold, every_link), schema
    )


def _hamming_distances(left: Ragged, right: Ragged) -> np.ndarray:
    """In how many elements each left set differs from each right one."""
    both = np.intersect1d(left.values, right.values)
    sides = [
        (len(side), side.owners(), find_sorted_indices(both, side.values))
        for side in (left, right)
    ]
    distances = left.lengths[:, None] + right.lengths
    for start in range(0, len(both), _ELEMENTS_AT_ONCE):
        slabs = [
            np.zeros((height, min(len(both) - start, _ELEMENTS_AT_ONCE)), np.float32)
            for height, _, _ in sides
        ]
        for slab, (_, rows, columns) in zip(slabs, sides):
            inside = (columns >= start) & (columns < start + _ELEMENTS_AT_ONCE)
            slab[rows[inside], columns[inside] - start] = 1
        distances -= 2 * (slabs[0] @ slabs[1].T).astype(np.int64)
    return distances


def _select_spanning_edges(
    linked: np.ndarray, left_components: np.ndarray, right_components: np.ndarray
) -> np.ndarray:
    """Thin a matrix of links: every row takes one link out of its component, until none is left."""
    names, labels = np.unique(
        np.concatenate((left_components, right_components)), return_inverse=True
    )
    left, right = np.split(labels, [len(left_components)])
    kept = np.zeros_like(linked)
    while (leaving := linked & (left[:, None] != right)).any():
        rows = np.flatnonzero(leaving.any(axis=1))
        columns = leaving[rows].argmax(axis=1)
        kept[rows, columns] = True
        merged = min_reachable_nodes(np.stack((left[rows], right[columns])), len(names))
        left, right = merged[left], merged[right]
    return kept


def _compare_tile(tile: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    is_left = tile["is_left"].to_numpy()
    left = tile.filter(is_left)
    right = tile.filter(~is_left)
    ids, sizes, components = (
        [side[name].to_numpy() for side in (left, right)]
        for name in ("id", "size", "component")
    )
    distances = _hamming_distances(
        *(
            Ragged.from_arrow(side["difference"].combine_chunks())
            for side in (left, right)
        )
    )
    overlaps = (sizes[0][:, None] + sizes[1] - distances) // 2
    linked = meets_jaccard_threshold(
        overlaps, sizes[0][:, None], sizes[1], threshold
    ) & (ids[0][:, None] != ids[1])
    a, b = pairs = np.nonzero(
        linked if every_link else _select_spanning_edges(linked, *components)
    )
    ends = {
        "id_a": np.minimum(ids[0][a], ids[1][b]),
        "id_b": np.maximum(ids[0][a], ids[1][b]),
    }
    return pa.table(
        {**ends, "similarity": overlaps[pairs] / (overlaps[pairs] + distances[pairs])}
    )
