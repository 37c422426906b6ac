"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table has to be stored. Going
from n to n + 1 shards moves about 1 / (n + 1) of the rows, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from fxloom.operators.ranking import with_position_within

# The multiplier of the linear congruential generator in the published algorithm.
_JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each uint64 key. The vectorized loop drops each key once it jumps past the last shard."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _JUMP_MULTIPLIER + 1
        next_shards = (
            (shards[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shards < n_shards
        keys = keys[in_range]
        active_indices = active_indices[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def stable_key_hash(key: Column | str) -> Column:
    """Hash the key's string form to 64 bits, so widening an integer column moves no rows. Null is a valid key."""
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key, from 0 to ``n_shards - 1``."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy().view(np.uint64), n_shards))

    return jump(stable_key_hash(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots are ordered by key hash, giving a reproducible pseudo-random order, and each shard is numbered by multiple
    tasks in parallel. Rows with equal keys get adjacent slots. Existing ``shard`` or ``slot`` columns are replaced.
    """
    keyed_df = df.select(
        struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
        shard_for_key(key, n_shards).alias("shard"),
        stable_key_hash(key).alias("order"),
    )
    ranked_df = with_position_within(keyed_df, ["shard"], ["order"], "position")
    return ranked_df.select("row.*", "shard", (col("position") - 1).alias("slot"))


def plan_shard_moves(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the key, ``from_shard`` and ``to_shard`` of each row that must move when the shard count changes."""
    shards_df = df.select(
        key,
        shard_for_key(key, n_shards).alias("from_shard"),
        shard_for_key(key, new_n_shards).alias("to_shard"),
    )
    return shards_df.filter(col("from_shard") != col("to_shard"))


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across multiple write tasks."""
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
