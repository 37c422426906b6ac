"""Maximum spanning forest and connected components of each bloc's correlation graph.

The weakest edge of a cycle within a tile cannot be in the global forest, so each task emits only its tile's
local forest. For a single-tile bloc this is the final result. For larger blocs, the local forests are merged
with a join-based implementation of Boruvka's algorithm, so no bloc has to fit in a single task.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from fxloom.operators.correlation import (
    TILE_SIZE,
    count_bloc_members,
    map_bloc_tiles,
    tile_correlations,
)
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize, materialize_with_metric

MIN_SHARED_DAYS = 60

_EDGE_COLUMNS = ["currency_a", "currency_b", "bloc", "correlation"]
_FOREST_SCHEMA = "currency_a string, currency_b string, bloc string, correlation double, group_code string"


def _build_max_spanning_forest(edges: pa.Table) -> pa.Table:
    """Run Kruskal's algorithm on one tile, labelling each forest edge with the smallest currency code in its tree."""
    edges = edges.sort_by(
        [
            ("correlation", "descending"),
            ("currency_a", "ascending"),
            ("currency_b", "ascending"),
        ]
    )
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    is_forest_edge = []
    for endpoints in zip(
        edges["currency_a"].to_pylist(), edges["currency_b"].to_pylist()
    ):
        min_root, max_root = sorted(map(find_root, endpoints))
        parent[max_root] = min_root
        is_forest_edge.append(min_root != max_root)
    forest = edges.select(_EDGE_COLUMNS).filter(pa.array(is_forest_edge, pa.bool_()))
    return forest.append_column(
        "group_code",
        pa.array(map(find_root, forest["currency_a"].to_pylist()), pa.string()),
    )


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``tree`` to its root ``target`` by pointer jumping, doubling the distance on each iteration."""
    while True:
        next_hops = pointers.selectExpr("tree as target", "target as next_target")
        joined = lookup_join(pointers, next_hops, ["target"])
        pointers, n_updated = materialize_with_metric(
            joined, expr("count_if(target != next_target)")
        )
        pointers = pointers.selectExpr("tree", "next_target as target")
        if not n_updated:
            return pointers


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.withColumnRenamed("tree", column), [column], "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _merge_forests(edges: DataFrame) -> DataFrame:
    """Merge trees along their strongest outgoing edges, at least halving the number of unfinished trees per round."""
    cross_edges, n_cross_edges = materialize_with_metric(
        edges.selectExpr(
            *_EDGE_COLUMNS, "currency_a as tree_a", "currency_b as tree_b"
        ),
        count("*"),
    )
    forest = cross_edges.selectExpr(*_EDGE_COLUMNS, "tree_a as tree").limit(0)
    while n_cross_edges:
        directed = cross_edges.selectExpr(
            *_EDGE_COLUMNS, "stack(2, tree_a, tree_b, tree_b, tree_a) as (tree, other)"
        )
        best_edge_expr = F.min(
            struct(expr("0 - correlation as weakness"), *_EDGE_COLUMNS, "other")
        ).alias("link")
        best_edges = materialize(
            directed.groupBy("tree").agg(best_edge_expr).select("tree", "link.*")
        )
        # Two trees that select each other have selected the same edge; the smaller ID becomes the root.
        paired = lookup_join(
            best_edges,
            best_edges.selectExpr("tree as other", "other as back"),
            ["other"],
        )
        pointers = materialize(
            paired.withColumn(
                "target", expr("if(back = tree and tree < other, tree, other)")
            )
        )
        roots = _find_roots(pointers.select("tree", "target"))
        forest = materialize(
            _relabel(
                forest.union(pointers.filter("tree != target").select(forest.columns)),
                "tree",
                roots,
            )
        )
        relabelled = reduce(
            lambda df, column: _relabel(df, column, roots),
            ["tree_a", "tree_b"],
            cross_edges,
        )
        cross_edges, n_cross_edges = materialize_with_metric(
            relabelled.filter("tree_a != tree_b"), count("*")
        )
    group_codes = forest.groupBy("tree").agg(F.min("currency_a").alias("group_code"))
    return lookup_join(forest, group_codes, ["tree"]).drop("tree")


def build_correlation_forest(
    changes: DataFrame,
    currency_map: DataFrame,
    min_correlation: float = -1.0,
    min_shared_days: int = MIN_SHARED_DAYS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each bloc's maximum spanning forest edges, with their tree's smallest currency code as ``group_code``.

    Ties in correlation are broken by currency code.
    """

    def build_tile_forest(members: pa.Table) -> pa.Table:
        edge_filter = (pc.field("n_days") >= min_shared_days) & (
            pc.field("correlation") >= min_correlation
        )
        return _build_max_spanning_forest(
            tile_correlations(members).filter(edge_filter)
        )

    forests = map_bloc_tiles(
        changes, currency_map, build_tile_forest, _FOREST_SCHEMA, tile_size
    )
    large_blocs = count_bloc_members(currency_map).filter(col("group_size") > tile_size)
    if large_blocs.isEmpty():
        return forests
    flagged = lookup_join(materialize(forests), large_blocs, ["bloc"], "left")
    single_tile_forests = flagged.filter("group_size is null").drop("group_size")
    return single_tile_forests.unionByName(
        _merge_forests(flagged.filter("group_size is not null"))
    )


def find_comovement_groups(
    changes: DataFrame,
    currency_map: DataFrame,
    min_correlation: float = 0.5,
    min_shared_days: int = MIN_SHARED_DAYS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Label each tracked currency with its connected component (smallest code and size) in the correlation forest."""
    forest = build_correlation_forest(
        changes, currency_map, min_correlation, min_shared_days, tile_size
    )
    connected = forest.selectExpr(
        "explode(array(currency_a, currency_b)) as currency", "group_code"
    )
    singletons = currency_map.selectExpr("currency", "currency as group_code")
    members = materialize(
        connected.union(singletons)
        .groupBy("currency")
        .agg(F.min("group_code").alias("group_code"))
    )
    return lookup_join(
        members,
        members.groupBy("group_code").agg(expr("count(*) as group_size")),
        ["group_code"],
    )
