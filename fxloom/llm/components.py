"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, spark_partition_id

from fxloom.llm.lookups import Narrow
from fxloom.runtime import materialize_with_metric

LINKS_PER_TASK = 1_000_000

_STARS = "id bigint, component bigint"


def connected_components(edges: DataFrame, max_edges: int) -> Narrow:
    """Label each node ``id`` with its ``component``, the smallest reachable id. Root nodes are omitted.

    ``edges`` has two id columns and at most ``max_edges`` rows. Each task reduces its partition of the edges to
    star graphs. Nodes are then relinked to their parent's parent and repartitioned, until convergence. These are
    the small-star and large-star steps of Kiveris et al. (2014), which shorten long paths geometrically.
    """
    n_tasks = max(1, -(-max_edges // LINKS_PER_TASK))
    partitioned = edges.toDF("id", "component").repartition(n_tasks)
    while True:
        reduced = partitioned.mapInArrow(_reduce_to_stars, _STARS).withColumn(
            "task", spark_partition_id()
        )
        materialized, metrics = materialize_with_metric(
            reduced, array(count("*"), F.max("task") - F.min("task"))
        )
        n_rows, spans_partitions = metrics or (0, False)
        stars = Narrow(materialized.drop("task"), n_rows)
        if not spans_partitions:
            return stars
        parents = Narrow.store(
            stars.rows.groupBy("id").agg(F.min("component")).toDF("component", "centre")
        )
        joined, n_updated = materialize_with_metric(
            parents.attach(stars.rows, "component", "left"), count("centre")
        )
        if not n_updated and parents.n_rows == stars.n_rows:
            return stars
        partitioned = joined.select(
            "id", coalesce("centre", "component").alias("component")
        ).repartition(n_tasks, "id")


def min_reachable_nodes(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node, given a ``(2, n_edges)`` array of zero-based endpoints."""
    parents = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def _reduce_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [np.stack((batch["id"], batch["component"])) for batch in batches]
    if not edge_batches:
        return
    ids, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    roots = min_reachable_nodes(endpoints.reshape(2, -1), len(ids))
    yield pa.record_batch({"id": ids, "component": ids[roots]}).filter(
        ids != ids[roots]
    )
