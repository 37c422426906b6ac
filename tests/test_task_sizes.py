"""Tests that sort and aggregation task counts scale with input size, regardless of spark.sql.shuffle.partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fxloom import tables
from fxloom.operators import partitioning
from fxloom.operators.changes import daily_change
from fxloom.operators.metrics import recompute_rolling_stats, with_rolling_stats
from fxloom.operators.quality import feed_revisions
from fxloom.operators.regimes import with_regime
from fxloom.plans.gold import build_gold_rows, refresh_gold, refresh_rolling
from fxloom.runtime import materialize
from fxloom.sources.lake import Table
from fxloom.streaming.history import WEEKLY_BARS, revise_bars
from tests.support import (
    RATES_SCHEMA,
    day,
    make_df,
    get_executed_plan,
    collect_sorted,
    make_series,
    session_settings,
)

N_CURRENCIES, N_DAYS = 400, 14
N_RATES = N_CURRENCIES * N_DAYS


@pytest.fixture
def rates(spark, monkeypatch):
    """Return two weeks of rates from one load, lowering bytes per task so they need many tasks once materialized."""
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", 1_000, raising=False)
    return spark.range(N_RATES, numPartitions=1).selectExpr(
        f"concat('C', id % {N_CURRENCIES}) as currency",
        f"date'2021-03-01' + int(id div {N_CURRENCIES}) as rate_date",
        "double(id + 1) as rate",
        "timestamp_ntz'2021-04-01' as landed_at",
    )


def get_max_rows_per_file(table) -> int:
    return (
        table.read()
        .groupBy(col("_metadata.file_path"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_feed_revisions_bounds_task_size(rates):
    revised_rates = rates.withColumns(
        {
            "landed_at": expr("timestamp_ntz'2021-04-08'"),
            "rate": expr("greatest(rate, 2)"),
        }
    )
    revisions = feed_revisions(
        materialize(rates.union(rates).union(revised_rates).coalesce(1))
    )
    assert collect_sorted(revisions.drop("rate_date")) == [("C0", 1.0, 2.0, 2, 2)]
    assert (
        get_executed_plan(revisions).count("Exchange hashpartitioning") == 2
        and revisions.rdd.getNumPartitions() >= 16
    )


def test_revise_bars_bounds_task_size_for_batch_of_unknown_size(rates, lake):
    revise_bars(lake, rates)
    assert collect_sorted(lake.read(WEEKLY_BARS).groupBy("n_days").count()) == [
        (7, N_RATES // 7)
    ]
    assert get_max_rows_per_file(lake.table(WEEKLY_BARS)) < N_RATES / 7 / 8


def test_rolling_stats_use_bounded_tasks_and_one_shuffle(rates, lake, run):
    facts = with_regime(materialize(rates))
    refresh_gold(lake, facts, run, specs=[tables.ROLLING])
    assert lake.read(tables.ROLLING).count() == N_RATES - N_CURRENCIES
    assert get_max_rows_per_file(lake.table(tables.ROLLING)) < N_RATES / 8
    rolling_stats = build_gold_rows(tables.ROLLING, facts, None)
    assert rolling_stats.rdd.getNumPartitions() >= 16
    assert (
        get_executed_plan(
            partitioning.repartition_by_key(rolling_stats, "currency")
        ).count("Exchange hashpartitioning")
        == 1
    )


def test_recompute_rolling_stats_sorts_only_in_bounded_tasks(rates):
    start_dates = materialize(
        rates.groupBy("currency").agg(F.max("rate_date").alias("start"))
    )
    rolling_stats = recompute_rolling_stats(materialize(rates), start_dates, 3)
    assert (
        get_executed_plan(rolling_stats).count("Sort [")
        == get_executed_plan(rolling_stats).count("Exchange hashpartitioning")
        == 1
    )
    assert (
        rolling_stats.rdd.getNumPartitions() >= 16
        and rolling_stats.count() == N_CURRENCIES
    )


def test_recompute_rolling_stats_extends_lookback_as_needed_per_series(spark):
    history = [3, 1, 4, 1, 5, 9, 2, 6]
    series = {f"GAP{gap}": [*history, *[None] * gap, 7, 8] for gap in range(9)}
    series |= {"ZEROS": [*history, *[0] * 6, 7, 8], "SHORT": [5, 7, 8], "NEW": [7, 8]}
    rates = materialize(
        make_df(
            spark,
            [
                row
                for name, values in series.items()
                for row in make_series(name, values)
            ],
            RATES_SCHEMA,
        )
    )
    start_dates = materialize(
        rates.filter("rate = 7").selectExpr("currency", "rate_date as start")
    )
    expected = with_rolling_stats(daily_change(rates), 3).filter("rate in (7, 8)")
    assert collect_sorted(
        recompute_rolling_stats(rates, start_dates, 3)
    ) == collect_sorted(expected)


@pytest.mark.parametrize("step", ["stage", "append"])
def test_full_history_refresh_diffs_and_merges_in_bounded_tasks(
    spark, rates, lake, run, monkeypatch, step
):
    facts = with_regime(materialize(rates))
    is_late = expr("rate_date = date'2021-03-02'")
    refresh_gold(lake, facts.filter(~is_late), run, specs=[tables.ROLLING])
    plans, original_method = [], getattr(Table, step)

    def capture_plan(table, df, **options):
        plans.append(get_executed_plan(df))
        return original_method(table, df, **options)

    monkeypatch.setattr(Table, step, capture_plan)
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", 10_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refresh_rolling(lake, facts, facts.filter(is_late), run)
    partition_counts = re.findall(
        r"hashpartitioning\(currency#\d+, rate_date#\d+, (\d+)\)", plans[0]
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 16
    merged = lake.read(tables.ROLLING).drop("_updated_at")
    assert collect_sorted(merged) == collect_sorted(
        build_gold_rows(tables.ROLLING, facts, None), *merged.columns
    )


@pytest.fixture
def one_month(rates):
    """Return a materialized feed whose rows all fall in one month, and its currency map."""
    feed = rates.selectExpr(
        "currency as country",
        "string(rate_date) as ref_date",
        "string(rate / 7) as exchange_rate",
    )
    currency_map = rates.selectExpr(
        "currency as country", "currency", "false as inverted"
    ).distinct()
    return materialize(feed), materialize(currency_map)


@pytest.fixture
def pegged(spark, monkeypatch):
    """Return constant rates that need many tasks by row count but compress far below the per-task byte target."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200, raising=False)
    df = spark.range(N_RATES, numPartitions=1).selectExpr(
        f"concat('C', id div {N_DAYS}) as currency",
        f"date'2021-03-01' + int(id % {N_DAYS}) as rate_date",
        "7.8D as rate",
        "'USD' as base",
        "timestamp_ntz'2021-04-01' as processed_at",
    )
    return materialize(df)


def test_rolling_stats_on_compressible_rates_use_bounded_tasks_and_one_shuffle(
    pegged, lake, run, monkeypatch
):
    plans = []
    original_sort = type(pegged).sortWithinPartitions

    def capture_plan(df, *columns):
        plans.append(get_executed_plan(df))
        return original_sort(df, *columns)

    monkeypatch.setattr(type(pegged), "sortWithinPartitions", capture_plan)
    refresh_gold(lake, with_regime(pegged), run, specs=[tables.ROLLING])
    assert collect_sorted(lake.read(tables.ROLLING).groupBy("change_pct").count()) == [
        (0.0, N_RATES - N_CURRENCIES)
    ]
    assert get_max_rows_per_file(lake.table(tables.ROLLING)) < N_RATES / 8
    assert re.findall(
        r"Exchange hashpartitioning\(currency#\d+, (\d+)\)", plans[0]
    ) == ["32"]
