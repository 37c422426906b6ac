"""Count the token hashes each row shares with other rows, shuffling only a few bytes per hash.

Hashes are shuffled in blocks, one per input slice and bucket. A large corpus has so many buckets that a block would
hold a single hash and cost ten times its size. In that case the shuffle runs in two stages, each with a fan-out of
only the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from fxloom.llm.arrays import Ragged, find_sorted_indices, mix64, iter_slices

TOKENS_PER_BUCKET = 1_000_000
# Approximate point at which the overhead of small blocks exceeds the cost of a second shuffle.
MAX_DIRECT_BUCKETS = 32_768

_BLOCK = "bucket int, lone array<{0}>, holders array<bigint>, repeated array<{0}>, known array<bigint>"
_BLOCKS = {np.uint32: _BLOCK.format("int"), np.uint64: _BLOCK.format("bigint")}


def count_shared_tokens(
    rows: DataFrame, tokenize: Callable[[pa.Array], Ragged], n_tokens: int
) -> DataFrame:
    """Count, per ``id``, the tokens that are ``shared`` with another row. Ids with no shared tokens are omitted.

    ``rows`` has ``id`` and ``value``, and ``tokenize`` converts values to 64-bit hashes, about ``n_tokens`` in total.
    Only 32 bits are compared within a bucket, so collisions can cause a slight overcount, but never an undercount.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(-(-n_tokens // TOKENS_PER_BUCKET), 2 * parallelism)

    def rebucket(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_Tally.of_blocks(blocks).dealt(n_buckets, np.uint32)]
        )

    def get_matched_ids(blocks: pa.Table) -> pa.Table:
        return pa.table({"id": _Tally.of_blocks(blocks).known})

    if n_buckets <= MAX_DIRECT_BUCKETS:
        fine_df = _bucket_tokens(rows, tokenize, n_buckets, np.uint32)
    else:
        # Salt each coarse bucket with "lane" so that each group is about the size of a fine bucket.
        fan_out = math.isqrt(n_buckets)
        coarse_df = _bucket_tokens(rows, tokenize, fan_out, np.uint64).withColumn(
            "lane", spark_partition_id() % fan_out
        )
        fine_df = coarse_df.groupBy("bucket", "lane").applyInArrow(
            rebucket, _BLOCKS[np.uint32]
        )
    return (
        fine_df.groupBy("bucket")
        .applyInArrow(get_matched_ids, "id bigint")
        .groupBy("id")
        .agg(count("*").alias("shared"))
    )


def _bucket_tokens(
    rows: DataFrame, tokenize: Callable[[pa.Array], Ragged], n_buckets: int, dtype: type
) -> DataFrame:
    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["value"]):
                tally = _Tally.of_rows(
                    tokenize(batch["value"][row_slice]),
                    batch["id"][row_slice].to_numpy(),
                )
                yield tally.dealt(n_buckets, dtype)

    # Sort so that a retried task produces the same slices and therefore emits the same blocks.
    return rows.sortWithinPartitions("id").mapInArrow(build_blocks, _BLOCKS[dtype])


def _duplicate_masks(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over a sorted array: values equal to the previous value, and values equal to the next."""
    is_equal = np.zeros(len(sorted_values) + 1, bool)
    is_equal[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return is_equal[:-1], is_equal[1:]


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[~_duplicate_masks(sorted_values)[0]]


class _Tally(NamedTuple):
    """A partial aggregate of token occurrences. ``lone`` holds tokens seen once, and ``holders`` their row ids.

    ``repeated`` lists each duplicate token only once, so frequent tokens do not skew a bucket. ``known`` holds the
    ids of the rows containing those tokens, with one entry per occurrence.
    """

    lone: np.ndarray
    holders: np.ndarray
    repeated: np.ndarray
    known: np.ndarray

    @classmethod
    def of_rows(cls, tokens: Ragged, ids: np.ndarray) -> "_Tally":
        return cls(
            tokens.values, tokens.spread(ids), tokens.values[:0], ids[:0]
        ).settled()

    @classmethod
    def of_blocks(cls, blocks: pa.Table) -> "_Tally":
        singletons, row_ids, repeated, matched_ids = (
            blocks[name].combine_chunks().flatten().to_numpy() for name in cls._fields
        )
        unsigned_dtype = f"u{singletons.itemsize}"
        return cls(
            singletons.view(unsigned_dtype),
            row_ids,
            repeated.view(unsigned_dtype),
            matched_ids,
        ).settled()

    def settled(self) -> "_Tally":
        """Return a copy with tokens sorted and any duplicates moved from ``lone`` to ``repeated``."""
        order = np.argsort(self.lone)
        tokens = self.lone[order]
        row_ids = self.holders[order]
        equals_prev, equals_next = _duplicate_masks(tokens)
        is_unique = ~(equals_prev | equals_next) & (
            find_sorted_indices(np.sort(self.repeated), tokens) < 0
        )
        repeated = _deduplicate_sorted(
            np.sort(np.concatenate((self.repeated, tokens[equals_next & ~equals_prev])))
        )
        return _Tally(
            tokens[is_unique],
            row_ids[is_unique],
            repeated,
            np.concatenate((self.known, row_ids[~is_unique])),
        )

    def dealt(self, n_buckets: int, dtype: type) -> pa.RecordBatch:
        """Partition tokens by their high bits into one block per bucket, keeping the low bits that fit in ``dtype``."""

        def get_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)

        matched_ids = self.known[np.argsort(mix64(self.known.view(np.uint64)))]
        singleton_buckets, repeated_buckets, matched_buckets = map(
            get_buckets, (self.lone, self.repeated, mix64(matched_ids.view(np.uint64)))
        )
        buckets = np.unique(
            np.concatenate(
                [
                    _deduplicate_sorted(ids)
                    for ids in (singleton_buckets, repeated_buckets, matched_buckets)
                ]
            )
        )

        def group_by_bucket(values: np.ndarray, bucket_ids: np.ndarray) -> pa.ListArray:
            return Ragged(
                values, np.append(np.searchsorted(bucket_ids, buckets), len(values))
            ).to_arrow()

        return pa.record_batch(
            {
                "bucket": buckets,
                "lone": group_by_bucket(self.lone.astype(dtype), singleton_buckets),
                "holders": group_by_bucket(self.holders, singleton_buckets),
                "repeated": group_by_bucket(
                    self.repeated.astype(dtype), repeated_buckets
                ),
                "known": group_by_bucket(matched_ids, matched_buckets),
            }
        )
