"""Approximate top-k search over an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Spherical k-means clusters all chunks into about sqrt(n) cells. Each cell stores the mean of its unit vectors
and their maximum distance from it (the radius), which gives an upper bound on their scores. Each question probes
only the cells whose bound reaches the mean score of its best cells: one or two when the embeddings cluster
around the question, and most cells when they do not.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, pmod, size, xxhash64

from fxloom.config import CONCEPTUAL_HITS
from fxloom.runtime import materialize
from fxloom.search.exact import select_embeddings, rank_hits, score_cells
from fxloom.search.scoring import dense_scores, matrices

# Fraction of a cell's radius used in its score upper bound. At 1 the bound is guaranteed to hold.
REACH = 0.5

_KMEANS_ITERATIONS = 2
_ASSIGNMENT_BATCH_SIZE = 1024
_CELL_SUMMARY_SCHEMA = "cell int, size bigint, radius double, total array<double>"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ASSIGNMENT_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ASSIGNMENT_BATCH_SIZE)
    )


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics of the unit vectors: count, maximum distance from the centroid, and sum."""

    sizes: np.ndarray
    radii: np.ndarray
    totals: np.ndarray

    @classmethod
    def empty(cls, n_cells: int, dim: int) -> "_Cells":
        return cls(
            np.zeros(n_cells, np.int64), np.zeros(n_cells), np.zeros((n_cells, dim))
        )

    @property
    def means(self) -> np.ndarray:
        return self.totals / np.maximum(self.sizes, 1)[:, None]

    def add(
        self,
        cell_ids: np.ndarray,
        sizes: np.ndarray | int,
        radii: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        np.add.at(self.sizes, cell_ids, sizes)
        np.maximum.at(self.radii, cell_ids, radii)
        np.add.at(self.totals, cell_ids, totals)

    def add_rows(self, batches: Iterator[pa.RecordBatch]) -> "_Cells":
        for batch in batches:
            totals = (
                batch["total"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), self.totals.shape[1])
            )
            self.add(
                batch["cell"].to_numpy(),
                batch["size"].to_numpy(),
                batch["radius"].to_numpy(),
                totals,
            )
        return self

    def rows(self) -> pa.RecordBatch:
        cell_ids = np.flatnonzero(self.sizes).astype(np.int32)
        offsets = np.arange(len(cell_ids) + 1, dtype=np.int32) * self.totals.shape[1]
        totals = pa.ListArray.from_arrays(offsets, self.totals[cell_ids].ravel())
        return pa.record_batch(
            {
                "cell": cell_ids,
                "size": self.sizes[cell_ids],
                "radius": self.radii[cell_ids],
                "total": totals,
            }
        )


def _run_kmeans_iteration(vectors: DataFrame, centroids: np.ndarray) -> _Cells:
    """Run one k-means iteration on vectors of the centroids' dimension, aggregating per partition and then by cell."""
    shape = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_stats = _Cells.empty(*shape)
        unit_centroids = _l2_normalize(centroids)
        for matrices_by_dim in map(matrices, _slice_batches(batches)):
            if shape[1] in matrices_by_dim:
                points = _l2_normalize(matrices_by_dim[shape[1]][1])
                cell_ids = (points @ unit_centroids.T).argmax(axis=1)
                cell_stats.add(
                    cell_ids,
                    1,
                    np.linalg.norm(points - centroids[cell_ids], axis=1),
                    points,
                )
        yield cell_stats.rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _Cells.empty(*shape).add_rows(batches).rows()

    merged = (
        vectors.mapInArrow(aggregate_partition, _CELL_SUMMARY_SCHEMA)
        .repartition("cell")
        .mapInArrow(merge, _CELL_SUMMARY_SCHEMA)
    )
    return _Cells.empty(*shape).add_rows(merged.toArrow().to_batches())


def _init_centroids(vectors: DataFrame) -> np.ndarray:
    """Sample about sqrt(n) vectors of the most common dimension by ID hash as the initial k-means centroids."""
    most_common = (
        vectors.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    dim, count = most_common or (0, 1)
    sampled = vectors.filter(
        (size("vector") == dim) & (pmod(xxhash64("id"), lit(math.isqrt(count))) == 0)
    )
    matrices_by_dim = matrices(sampled.toArrow().sort_by("id"))
    return (
        _l2_normalize(matrices_by_dim[dim][1])
        if dim in matrices_by_dim
        else np.zeros((1, dim))
    )


def _assign_to_cells(
    vectors: DataFrame, dim: int, select_cells: Callable[[np.ndarray], tuple]
) -> DataFrame:
    """Return one row per vector and assigned cell, where ``select_cells(matrix)`` returns (row indices, cell IDs).

    Vectors whose dimension differs from the centroids' get one negative cell ID per dimension and are searched exactly.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            for vector_dim, (indices, matrix) in matrices(batch).items():
                rows, cell_ids = (
                    select_cells(matrix)
                    if vector_dim == dim
                    else (slice(None), np.full(len(indices), -1 - vector_dim))
                )
                yield batch.take(indices[rows]).append_column(
                    "cell", pa.array(cell_ids, pa.int32())
                )

    return vectors.mapInArrow(assign, "id bigint, vector array<float>, cell int")


@dataclass(frozen=True)
class CellIndex:
    """An IVF index of chunk vectors stored by cell. Build it once and reuse it across question batches."""

    centres: np.ndarray
    cells: _Cells
    vectors: DataFrame

    @classmethod
    def build(cls, chunks: DataFrame) -> "CellIndex":
        vectors = select_embeddings(chunks, "chunk_id")
        centroids = _init_centroids(vectors)
        for _ in range(_KMEANS_ITERATIONS):
            centroids = _run_kmeans_iteration(vectors, centroids).means
        unit_centroids = _l2_normalize(centroids)
        assigned = _assign_to_cells(
            vectors,
            centroids.shape[1],
            lambda matrix: (slice(None), (matrix @ unit_centroids.T).argmax(axis=1)),
        )
        materialized = materialize(
            assigned.hint("rebalance", "cell").sortWithinPartitions("cell")
        )
        return cls(centroids, _run_kmeans_iteration(vectors, centroids), materialized)

    def probes(
        self,
        questions: DataFrame,
        k: int = CONCEPTUAL_HITS,
        radius_factor: float = REACH,
    ) -> DataFrame:
        """Return one row per question (``id``, ``vector``) and ``cell`` to probe."""
        centroids, cell_stats = self.centres, self.cells

        def select_candidate_cells(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            query_vectors = _l2_normalize(matrix)
            rows = np.arange(len(matrix))
            mean_scores = np.where(
                cell_stats.sizes > 0, query_vectors @ cell_stats.means.T, -np.inf
            )
            ranked_cells = np.argsort(-mean_scores, axis=1, kind="stable")
            has_k_candidates = cell_stats.sizes[ranked_cells].cumsum(axis=1) >= min(
                k, cell_stats.sizes.sum()
            )
            thresholds = mean_scores[
                rows, ranked_cells[rows, has_k_candidates.argmax(axis=1)], None
            ]
            upper_bounds = np.maximum(
                query_vectors @ centroids.T + radius_factor * cell_stats.radii,
                mean_scores,
            )
            return np.nonzero((cell_stats.sizes > 0) & (upper_bounds >= thresholds))

        return _assign_to_cells(
            select_embeddings(questions, "question_id"),
            centroids.shape[1],
            select_candidate_cells,
        )

    def search(
        self,
        questions: DataFrame,
        k: int = CONCEPTUAL_HITS,
        radius_factor: float = REACH,
    ) -> DataFrame:
        """Return the top ``k`` chunks for each question from its probed cells."""
        return rank_hits(
            score_cells(
                self.probes(questions, k, radius_factor), self.vectors, dense_scores, k
            ),
            k,
        )


def approx_top_k(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = CONCEPTUAL_HITS,
    radius_factor: float = REACH,
) -> DataFrame:
    """Return the approximate top ``k`` chunks for each question, with their exact scores."""
    return CellIndex.build(chunks).search(questions, k, radius_factor)
