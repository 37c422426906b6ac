"""K-means clustering of currencies by behaviour, such as pegged, managed, floating and crawling."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit

from fxloom.operators.ranking import with_position
from fxloom.runtime import materialize_with_metric

SHARE_COLUMNS = ("flat_share", "up_share", "big_share")

# Differences in squared distance below this threshold are rounding error from computing a mean.
_EPSILON = 1e-18
_GRID_STEPS = 50
_MAX_HISTOGRAM_ITERATIONS = 100


def compute_behaviour_shares(
    changes: DataFrame, min_days: int = 30, big_pct: float = 0.5
) -> DataFrame:
    """Compute the fractions of zero, positive and large changes per currency with at least ``min_days`` changes."""
    change = col("change_pct")
    conditions = (change == 0, change > 0, F.abs(change) > big_pct)
    shares = [
        avg(condition.cast("double")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    currency_stats = changes.groupBy("currency").agg(
        expr("count(*) as n_days"), *shares
    )
    return currency_stats.filter(col("n_days") >= min_days).drop("n_days")


def _with_nearest_centroid(
    points: DataFrame, centroids: dict[int, list[float]], output_column: str
) -> DataFrame:
    """Add the squared ``distances`` to each centroid, and the nearest cluster's number as ``output_column``."""
    distance_exprs = {
        cluster_no: " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for cluster_no, centroid in centroids.items()
    }
    distances = ", ".join(
        distance_exprs.get(cluster_no, "null")
        for cluster_no in range(1, max(centroids) + 1)
    )
    with_distances = points.withColumn("distances", expr(f"array({distances})"))
    return with_distances.withColumn(
        output_column, expr("int(array_position(distances, array_min(distances)))")
    )


def _equal_frequency_bucket(n_points: int, n_buckets: int) -> Column:
    """Return the zero-based equal-frequency bucket for ``position``. Larger buckets come first."""
    size, remainder = divmod(n_points, n_buckets)
    ends = accumulate(size + (bucket < remainder) for bucket in range(n_buckets))
    return expr(" + ".join(f"int(position > {end})" for end in ends))


def _centroid() -> Column:
    return array(*(avg(share) for share in SHARE_COLUMNS))


def _initialize_centroids(
    points: DataFrame, n_points: int, n_clusters: int
) -> dict[int, list[float]]:
    """Compute nearly converged centroids from a histogram of the points, whose size is bounded by the grid.

    Bins start in equal-frequency buckets by ``big_share`` and are reassigned whole to the nearest centroid, so the
    within-cluster variance never increases. An empty cluster is reseeded with the bin farthest from its centroid.
    """
    bucket = _equal_frequency_bucket(n_points, n_clusters).alias("group")
    grid = [floor(col(share) * _GRID_STEPS) for share in SHARE_COLUMNS]
    bins = with_position(points, ["big_share", "currency"]).groupBy(bucket, *grid)
    histogram = bins.agg(count("*").alias("n"), _centroid().alias("mean")).select(
        "group", "n", "mean"
    )
    labels, counts, means = map(np.array, zip(*histogram.collect()))
    for _ in range(_MAX_HISTOGRAM_ITERATIONS):
        active_labels = np.unique(labels)
        centroids = np.array(
            [
                np.average(means, axis=0, weights=counts * (labels == label))
                for label in active_labels
            ]
        )
        distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
        labels, min_distances = active_labels[distances.argmin(axis=1)], distances.min(
            axis=1
        )
        empty_clusters = np.setdiff1d(np.arange(n_clusters), labels)
        if len(empty_clusters) and min_distances.max() > _EPSILON:
            labels[min_distances.argmax()] = empty_clusters[0]
    return dict(
        enumerate(sorted(centroids.tolist(), key=lambda centroid: centroid[::-1]), 1)
    )


def assign_risk_clusters(
    points: DataFrame, n_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Add ``cluster_no``, starting at 1 for the cluster with the lowest share of large changes.

    Initialization is deterministic and never worse than equal-frequency buckets by ``big_share``. Lloyd's algorithm
    then runs on all points, one aggregation per iteration, until the fraction that is strictly closer to another
    cluster's centroid than to its own is at most ``tolerance``.
    """
    points, n_points = materialize_with_metric(points, count("*"))
    if not n_points:
        return points.withColumn("cluster_no", lit(1))
    assigned = _with_nearest_centroid(
        points, _initialize_centroids(points, n_points, n_clusters), "cluster_no"
    )
    centroids = dict(assigned.groupBy("cluster_no").agg(_centroid()).collect())
    reassigned_count = expr(
        f"count_if(element_at(distances, cluster_no) > array_min(distances) + {_EPSILON})"
    )
    while True:
        clusters = (
            _with_nearest_centroid(assigned, centroids, "next")
            .groupBy("next")
            .agg(_centroid(), reassigned_count)
            .collect()
        )
        if sum(n_reassigned for _, _, n_reassigned in clusters) <= tolerance * n_points:
            return assigned.drop("distances")
        assigned = _with_nearest_centroid(points, centroids, "cluster_no")
        centroids = {cluster_no: mean for cluster_no, mean, _ in clusters}
