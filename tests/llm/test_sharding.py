from collections import defaultdict

import numpy as np
import pytest

from fxloom.llm.sharding import (
    assign_shards,
    jump_hash,
    plan_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.support import TEXTS_SCHEMA, with_conflicting_columns
from tests.support import make_df, collect_sorted


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1_000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    keys = [
        0,
        1,
        2**64 - 1,
        *np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64).tolist(),
    ]
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys
    ]


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moves = collect_sorted(plan_shard_moves(spark.range(26_000), 24, 26, "id"))
    assert {target for _, _, target in moves} == {24, 25} and {
        source for _, source, _ in moves
    } == set(range(24))
    assert len(moves) == pytest.approx(2_000, rel=0.1)


def test_slots_are_contiguous_with_null_and_hot_keys(spark, as_if_huge):
    rows = [(n, "x") for n in range(200)] + [(7, "x")] * 100 + [(None, None)] * 3
    docs_df = with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA)).selectExpr(
        "*", "'old' as shard", "'own' as position"
    )
    assigned_df = assign_shards(docs_df.repartition(5), 6)
    assert assigned_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for shard, slot, key in collect_sorted(assigned_df, "shard", "slot", "doc_id"):
        slots_by_shard[shard].append(slot)
        shards_by_key[key].add(shard)
    assert sorted(slots_by_shard) == list(range(6)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(rows) and all(
        len(shards) == 1 for shards in shards_by_key.values()
    )


def test_assignment_is_independent_of_partitioning_and_integer_width(spark):
    bigint_df = spark.range(0, 300, 1, 7)
    int_df = spark.range(0, 300, 1, 2).selectExpr("int(id) as id")
    assert collect_sorted(assign_shards(bigint_df, 5, "id")) == collect_sorted(
        assign_shards(int_df, 5, "id")
    )


def test_writes_rows_to_their_assigned_shards(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 4, "id")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted(spark.range(100).select("id", shard_for_key("id", 4)))
    with pytest.raises(ValueError):
        shard_for_key("id", 0)
