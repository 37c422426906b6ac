"""Similarity search for currency pairs using random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, size

from fxloom.operators.correlation import Tile, pack_change_series
from fxloom.operators.partitioning import lookup_join, assign_tile_pairs
from fxloom.runtime import materialize, materialize_with_metric

BUCKET_TILE_SIZE = 512

_TARGET_BUCKET_SIZE = 16
_MIN_BITS_PER_BAND = 6
_RESOLUTION = 1 << 14


def choose_lsh_params(
    n_vectors: int, min_similarity: float, miss_rate: float
) -> tuple[int, int]:
    """Return ``(bands, bits)`` so that the false negative rate at ``min_similarity`` is at most ``miss_rate``.

    The number of bits per band grows with ``n_vectors``, which keeps random collisions per bucket constant.
    """
    bits = max(
        _MIN_BITS_PER_BAND,
        math.ceil(math.log2(max(n_vectors, 1) / _TARGET_BUCKET_SIZE)),
    )
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** bits
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    ), bits


def _compute_bucket_keys(
    vectors: pa.Table | pa.RecordBatch, bands: int, bits: int, seed: int
) -> np.ndarray:
    """Return each vector's bucket key per band. All sums are integer-valued, so keys are deterministic across tasks."""
    days, day_indices = np.unique(
        pc.list_flatten(vectors["days"]).to_numpy(), return_inverse=True
    )
    dense = np.zeros((len(vectors), len(days)))
    dense[pc.list_parent_indices(vectors["days"]).to_numpy(), day_indices] = (
        pc.list_flatten(vectors["ticks"]).to_numpy()
    )
    dense = np.nan_to_num(dense)
    quantized = np.rint(dense / np.abs(dense).max(axis=1, keepdims=True) * _RESOLUTION)
    # Seed by date so that every task generates the same hyperplanes, regardless of which dates are in its batch.
    planes = [
        np.random.default_rng([seed, int(day) % 2**32]).standard_normal(bands * bits)
        for day in days
    ]
    sign_bits = (quantized @ np.rint(np.array(planes) * _RESOLUTION) > 0).reshape(
        len(vectors), bands, bits
    )
    return sign_bits @ (1 << np.arange(bits)) + (np.arange(bands) << bits)


def _with_lsh_buckets(
    vectors: DataFrame, bands: int, bits: int, seed: int
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * bands
            buckets = pa.ListArray.from_arrays(
                offsets, _compute_bucket_keys(batch, bands, bits, seed).ravel()
            )
            yield batch.append_column("buckets", buckets)

    return vectors.mapInArrow(
        hash_vectors, f"{vectors.schema.toDDL()}, buckets array<bigint>"
    )


def find_similar_pairs(
    changes: DataFrame,
    min_similarity: float = 0.9,
    min_moves: int = 30,
    miss_rate: float = 0.005,
    tile_size: int = BUCKET_TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return currency pairs whose change vectors have a cosine similarity of at least ``min_similarity``.

    Missing changes count as 0, and each currency needs at least ``min_moves`` nonzero changes. Only currencies
    that share an LSH bucket are compared. Candidates are verified within the task, and each match is emitted only
    from the first band in which it collides. Oversized buckets are split into tiles. The false negative rate is at
    most ``miss_rate`` at the threshold, and lower for more similar pairs.
    """
    packed = pack_change_series(changes.filter("change_pct != 0")).filter(
        size("days") >= min_moves
    )
    vectors, n_vectors = materialize_with_metric(packed, count("*"))
    bands, bits = choose_lsh_params(n_vectors or 0, min_similarity, miss_rate)
    hashed = materialize(_with_lsh_buckets(vectors, bands, bits, seed))
    members = hashed.select(*vectors.columns, explode("buckets").alias("bucket"))
    oversized = (
        members.groupBy("bucket")
        .agg(expr("count(*) as group_size"))
        .filter(col("group_size") > tile_size)
    )
    members_with_size = lookup_join(
        members, materialize(oversized), ["bucket"], "left"
    ).fillna(1, ["group_size"])

    def find_matches(bucket: pa.Table) -> pa.Table:
        tile = Tile.of(bucket)
        with np.errstate(all="ignore"):
            dot_products = tile.ticks @ tile.ticks.T
            norms = np.sqrt(dot_products.diagonal())
            similarity = dot_products / np.outer(norms, norms)
        a, b = np.nonzero(tile.owns_pair & (similarity >= min_similarity))
        band = bucket["bucket"][0].as_py() >> bits
        if len(a) and band:
            # Deduplicate across bands. Rehashing on a match is cheaper than shuffling all bucket keys with every row.
            prior_keys = _compute_bucket_keys(
                bucket.sort_by("currency").combine_chunks(), bands, bits, seed
            )[:, :band]
            is_first_collision = ~(prior_keys[a] == prior_keys[b]).any(axis=1)
            a = a[is_first_collision]
            b = b[is_first_collision]
        codes = tile.currencies
        return pa.table(
            {
                "currency_a": codes.take(a),
                "currency_b": codes.take(b),
                "similarity": similarity[a, b],
            }
        )

    tiles = assign_tile_pairs(
        members_with_size, ["bucket"], "currency", tile_size
    ).groupBy("bucket", "tile_a", "tile_b")
    return tiles.applyInArrow(
        find_matches, "currency_a string, currency_b string, similarity double"
    )
