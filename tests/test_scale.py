"""Tests for cluster performance and reliability: query plans, skew handling and the shared directory."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from fxloom.operators import partitioning
from fxloom.operators.changes import daily_change, get_recent_changes
from fxloom.operators.feed import filter_backfill_window, extract_valid_rates
from fxloom.operators.metrics import with_rolling_stats
from fxloom.operators.partitioning import lookup_join, spread, assign_tile_pairs
from fxloom.operators.ranking import with_position, with_position_within, with_rank
from fxloom.queries import catalog
from fxloom.runtime import CHECKPOINT_DIR_SETTING, run_concurrently, get_shared_dir
from fxloom.sources.inputs import read_table, read_tables
from tests.support import (
    RATES_SCHEMA,
    make_df,
    get_test_data_dir,
    get_executed_plan,
    collect_sorted,
    make_series,
    session_settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def count_shuffles(df):
    return get_executed_plan(df).count("Exchange hashpartitioning")


@pytest.fixture
def rates(spark):
    return read_table(spark, get_test_data_dir("sf0.001"), "daily_rates")


@pytest.mark.parametrize(
    "name",
    [
        "daily_change",
        "extreme_days",
        "max_drawdown",
        "volatility_episodes",
        "move_alert_history",
        "garch_volatility",
    ],
)
def test_series_jobs_shuffle_once_and_read_three_columns(spark, name):
    result = catalog()[name](spark, get_test_data_dir("sf0.001"))
    assert count_shuffles(
        result
    ) == 1 and "ReadSchema: struct<currency:string,rate_date:date,rate:double>" in get_executed_plan(
        result
    )


def test_daily_change_rolling_stats_and_repartition_share_one_shuffle(rates):
    assert (
        count_shuffles(with_rolling_stats(daily_change(rates)).repartition("currency"))
        == 1
    )


def test_recent_changes_scan_older_history_only_for_currencies_missing_previous_rate(
    spark, tmp_path
):
    rows = make_series("DAILY", range(1, 400)) + make_series(
        "PAUSED", [1, *[None] * 390, 2]
    )
    make_df(spark, rows, RATES_SCHEMA).write.parquet(str(tmp_path / "rates"))
    rates = spark.read.parquet(str(tmp_path / "rates"))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(currency,PAUSED)" in get_executed_plan(
            get_recent_changes(rates)
        )
        assert (
            get_executed_plan(
                get_recent_changes(rates.filter("currency = 'DAILY'"))
            ).count("FileScan")
            == 1
        )


def test_filters_are_pushed_down_to_scan(spark, rates):
    data_dir = get_test_data_dir("sf0.001")
    history = filter_backfill_window(
        extract_valid_rates(*read_tables(spark, data_dir, "rate_feed", "currency_map"))
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(currency,BRL)" in get_executed_plan(
            catalog()["volatility_series"](spark, data_dir)
        )
        assert "GreaterThanOrEqual(rate_date," in get_executed_plan(
            get_recent_changes(rates)
        )
        assert (
            "GreaterThanOrEqual(ref_date,2015-01-01)" in get_executed_plan(history)
            and count_shuffles(history) == 0
        )


@pytest.mark.parametrize(
    ("how", "hot"), [("inner", "0"), ("left", "0"), ("left", "null")]
)
def test_lookup_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how, hot
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 100)
    key_expr = f"case when id % 3 = 0 then {hot} when id % 50 > 0 then id end as key"
    skewed_df = spark.range(30_000, numPartitions=100).selectExpr(key_expr)
    lookup = spark.range(25_000).selectExpr("id as key", "id * 2 as value")
    with session_settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": "1000"}
    ):
        joined = lookup_join(skewed_df, lookup, ["key"], how)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined.select(spark_partition_id()).collect()
        )
        assert collect_sorted(joined) == collect_sorted(
            skewed_df.join(lookup, "key", how), *joined.columns
        )
    assert (
        len(partition_sizes) == 16
        and max(partition_sizes.values()) < 2 * partition_sizes.total() / 16
    )


def test_spread_repartitions_only_medium_sized_inputs(spark):
    assert [
        count_shuffles(spread(spark.range(size), "id")) for size in (10, 100_000, 10**9)
    ] == [0, 1, 0]


def test_each_member_pair_is_covered_by_exactly_one_bounded_tile_pair(spark):
    members = spark.range(60).selectExpr("'g' as crowd", "id", "60 as group_size")
    tiles = assign_tile_pairs(members, ["crowd"], "id", 10)
    tile_pairs = tiles.groupBy("tile_a", "tile_b").agg(
        collect_list(struct("id", "tile"))
    )
    pair_counts = Counter()
    for tile_a, tile_b, rows in tile_pairs.collect():
        assert len(rows) < 35
        pair_counts.update(
            (a.id, b.id)
            for a, b in combinations(sorted(rows), 2)
            if tile_a == tile_b or a.tile != b.tile
        )
    assert pair_counts == Counter(combinations(range(60), 2))


def test_distributed_positions_and_ranks_match_window_functions(spark):
    rng = random.Random(6)
    rows = [
        (
            i,
            rng.choice("aab"),
            rng.choice([0.0, 0.0, float("inf"), rng.randint(-9, 9) / 2]),
        )
        for i in range(3000)
    ]
    df = make_df(spark, rows, "id int, team string, score double")
    duplicates_df = df.drop("id")
    team_window = Window.partitionBy("team")
    with session_settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": "1000"}
    ):
        cases = [
            (
                with_position(df, ["score", "id"]),
                df,
                row_number().over(Window.orderBy("score", "id")),
            ),
            (
                with_rank(df, "score", "n", key="id"),
                df,
                rank().over(Window.orderBy("score")),
            ),
            (
                with_position_within(duplicates_df, ["team"], ["score"], "n"),
                duplicates_df,
                row_number().over(team_window.orderBy("score")),
            ),
            (
                with_rank(df, "score", "n", key="id", descending=True, within=["team"]),
                df,
                rank().over(team_window.orderBy(desc("score"))),
            ),
        ]
        for result, source, expected in cases:
            assert "Window" not in get_executed_plan(result) and collect_sorted(
                result
            ) == collect_sorted(source.select("*", expected))
        assert cases[0][0].rdd.getNumPartitions() == 16


def fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = fake_session(
        "yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    session, checkpoint_dirs = fake_session("local[2]", {})
    assert [get_shared_dir(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(fake_session("yarn", {})[0])


def test_run_concurrently_preserves_result_order_and_waits_for_all_steps_before_raising(
    spark,
):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(3).count]) == [
        5,
        3,
    ]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(4).count())]
        )
    assert finished == [4]
