"""Test gold metrics and reports on a fact table small enough to verify by hand."""

import random
from datetime import timedelta

import pytest

from fxloom import tables
from fxloom.config import Settings
from fxloom.operators import metrics, reports
from fxloom.operators.changes import daily_change, get_recent_changes
from fxloom.operators.pricing import price_from_history
from fxloom.operators.regimes import with_regime
from fxloom.operators.series import (
    cross_rate,
    get_latest_quote,
    pivot_rates_by_regime,
    resample_series,
)
from fxloom.plans.gold import refresh_gold, refresh_rolling
from fxloom.runtime import EmptyInputError
from fxloom.sources.lake import Lake
from tests.support import RATES_SCHEMA, day, make_df, collect_sorted, make_series

DATES = [
    day(text)
    for text in (
        "2020-01-31",
        "2020-02-02",
        "2020-02-03",
        "2020-02-29",
        "2020-03-01",
        "2020-03-04",
    )
]
RATES_BY_CURRENCY = {
    "BRL": [4.0, 5.0, 4.0, 4.4, 4.268, 4.268],
    "EUR": [1.0, 1.1, 0.99, None, 1.089, 1.14345],
    "CNY": [None, None, None, 7.0, 7.0, 7.0],
    "JPY": [None, None, None, None, 100.0, 100.0],
    "KRW": [None, None, None, None, 0.0, 1200.0],
}


@pytest.fixture
def facts(spark):
    rows = [
        (code, d, rate)
        for code, rates in RATES_BY_CURRENCY.items()
        for d, rate in zip(DATES, rates)
        if rate is not None
    ]
    return with_regime(make_df(spark, rows, RATES_SCHEMA))


def of(currency, df):
    return df.filter(df.currency == currency).drop("currency")


def test_daily_change_spans_date_gaps_and_skips_first_and_zero_rates(facts):
    changes = daily_change(facts)
    assert changes.count() == 12
    assert [
        change
        for _, change in collect_sorted(of("EUR", changes), "rate_date", "change_pct")
    ] == [10, -10, 10, 5]


def test_recent_summary_and_rank(facts):
    summary = metrics.recent_summary(get_recent_changes(facts))
    assert collect_sorted(
        summary,
        "currency",
        "latest_rate",
        "mean_pct",
        "max_pct",
        "min_pct",
        "volatility",
        "n_days",
    ) == [
        ("BRL", 4.268, -3.25, 10, -20, 12.4733, 4),
        ("CNY", 7, 0, 0, 0, 0, 2),
        ("EUR", 1.14345, 1.6667, 10, -10, 10.4083, 3),
        ("JPY", 100, 0, 0, 0, None, 1),
    ]
    report_rows = [
        tuple(row)[:3]
        for row in reports.rank_report(metrics.change_rank(summary)).collect()
    ]
    assert report_rows == [
        (1, "BRL", 4.268),
        (2, "CNY", 7),
        (2, "JPY", 100),
        (4, "EUR", 1.1435),
    ]
    assert collect_sorted(
        of("EUR", metrics.change_rank(summary, weakest_first=True)), "change_rank"
    ) == [(1,)]


def test_ranking_sorts_by_volatility_descending_with_nulls_last(facts):
    ranking = reports.rank_by_volatility_and_trend(
        metrics.recent_summary(get_recent_changes(facts))
    )
    assert [
        (row.currency, row.trend, row.trend_position) for row in ranking.collect()
    ] == [
        ("BRL", "appreciated", 4),
        ("EUR", "devalued", 1),
        ("CNY", "stable", 2),
        ("JPY", "stable", 3),
    ]


def test_rolling_stats_use_partial_windows_at_series_start(facts):
    rolling = collect_sorted(of("BRL", metrics.with_rolling_stats(daily_change(facts))))
    assert [row[-2] for row in rolling] == [None, 31.8198, 22.9129, 19.1311, 16.6223]
    assert [row[-1] for row in rolling] == [25, 2.5, 5, 3, 2.4]


def test_regime_summary(facts):
    summary = of("BRL", metrics.regime_summary(daily_change(facts)))
    assert collect_sorted(summary, "regime", "mean_pct", "volatility", "n_days") == [
        ("pandemic", -1.5, 2.1213, 2),
        ("pre_pandemic", 5, 22.9129, 3),
    ]


def test_correlations_are_null_for_constant_and_single_row_series(facts):
    changes = daily_change(facts)
    report_rows = [
        tuple(row)
        for row in reports.build_correlation_report(
            metrics.compute_anchor_correlation(changes)
        ).collect()
    ]
    assert report_rows == [
        ("EUR", 0.7829, 4, 1),
        ("CNY", None, 2, 2),
        ("JPY", None, 1, 3),
    ]
    assert collect_sorted(of("EUR", metrics.regime_correlation(changes))) == [
        ("pandemic", -1, 2),
        ("pre_pandemic", 1, 2),
    ]


def test_alert_threshold_is_exclusive_and_its_sign_sets_direction(facts):
    recent = of("BRL", get_recent_changes(facts))
    assert collect_sorted(
        metrics.flag_threshold_alerts(recent), "rate_date", "flag"
    ) == [(day("2020-02-03"), "FX_ALERT")]
    assert collect_sorted(metrics.flag_threshold_alerts(recent, 3.0), "rate_date") == [
        (day("2020-02-29"),)
    ]


def test_extreme_days_break_ties_by_earliest_date(facts):
    assert collect_sorted(of("EUR", metrics.extreme_days(daily_change(facts)))) == [
        (DATES[1], 10, DATES[2], -10)
    ]


def test_series_views(facts):
    assert collect_sorted(of("BRL", pivot_rates_by_regime(facts))) == [
        (4.35, 4.268, None)
    ]
    cross_rates = collect_sorted(cross_rate(facts, "BRL", "EUR"))
    assert len(cross_rates) == 5 and cross_rates[:2] == [
        (DATES[0], 4.0),
        (DATES[1], 5 / 1.1),
    ]
    assert collect_sorted(get_latest_quote(facts)) == [("BRL", DATES[-1], 4.268)]
    assert collect_sorted(
        of("BRL", resample_series(facts, ["month"])), "mean_rate"
    ) == [(4,), (4.268,), (4.4667,)]
    with pytest.raises(ValueError):
        resample_series(facts, ["decade"])


def test_as_of_pricing_uses_latest_common_date_with_unbounded_lookback(spark):
    rng, start = random.Random(9), day("1969-06-01")
    series = {
        code: [rng.uniform(1, 2) if rng.random() < 0.06 else None for _ in range(900)]
        for code in "ABC"
    }
    rates = make_df(
        spark,
        [row for code in series for row in make_series(code, series[code], start)],
        RATES_SCHEMA,
    )
    request_params = [
        (i, rng.choice("ABC"), rng.choice("ABC"), rng.randint(-70, 1000))
        for i in range(600)
    ]
    requests = make_df(
        spark,
        [
            (i, a, b, start + timedelta(days=offset))
            for i, a, b, offset in request_params
        ],
        "request_id bigint, currency string, per_currency string, price_date date",
    )
    expected = []
    for i, a, b, offset in request_params:
        latest_common = [
            d for d in range(min(offset + 1, 900)) if series[a][d] and series[b][d]
        ][-1:]
        matches = [
            (start + timedelta(days=d), series[a][d] / series[b][d])
            for d in latest_common
        ]
        expected.append((i, *(matches[0] if matches else (None, None))))
    assert (
        collect_sorted(
            price_from_history(requests, rates), "request_id", "rate_date", "cross_rate"
        )
        == expected
    )


def test_currency_parameter_is_safe_from_sql_injection(facts):
    for view in (reports.rate_series, reports.volatility_series):
        assert collect_sorted(view(facts, "BRL' OR '1' = '1")) == []
        assert [row.position for row in view(facts, "CNY").collect()][:2] == [1, 2]


def test_gold_tables_match_when_built_together_or_individually(
    spark, lake, tmp_path, facts, run
):
    refresh_gold(lake, facts, run)
    separate_lake = Lake(spark, str(tmp_path / "alone"))
    for spec in tables.GOLD_TABLES:
        refresh_gold(separate_lake, facts, run, specs=[spec])
        assert (
            collect_sorted(lake.read(spec))
            == collect_sorted(separate_lake.read(spec))
            != []
        )
        assert spec is tables.ALERTS or set(
            collect_sorted(lake.read(spec), "_updated_at")
        ) == {(run.started_at,)}


def test_empty_result_overwrites_table_but_empty_input_raises(lake, facts, run):
    refresh_gold(lake, facts, run)
    with pytest.raises(EmptyInputError):
        refresh_gold(lake, facts.limit(0), run)
    assert {lake.table(spec).version() for spec in tables.GOLD_TABLES} == {1}
    refresh_gold(lake, facts.filter("currency = 'KRW'"), run)
    assert {lake.read(spec).count() for spec in tables.GOLD_TABLES} == {0}


def test_incremental_rolling_refresh_matches_full_rebuild(spark, lake, run):
    rng = random.Random(2)
    settings = Settings(frame_rows=5)
    rows = [
        row
        for code in "ABCD"
        for row in make_series(
            code, [rng.uniform(4, 5) for _ in range(60)], day("2020-12-01")
        )
    ]
    late_rows = [
        rows[0],
        rows[60 + 33],
        rows[60 + 59],
        rows[120 + 59],
        ("E", day("2021-01-01"), 1.0),
    ]
    existing_df, late_df = (
        with_regime(make_df(spark, batch, RATES_SCHEMA))
        for batch in (set(rows) - set(late_rows), late_rows)
    )
    refresh_gold(lake, existing_df, run, settings, [tables.ROLLING])
    changed_df = refresh_rolling(
        lake, existing_df.union(late_df), late_df, run, settings
    )
    assert dict(changed_df.groupBy("currency").count().collect()) == {
        "A": 5,
        "B": 7,
        "C": 1,
    }
    assert refresh_rolling(
        lake, existing_df.union(late_df), late_df, run, settings
    ).isEmpty()
    refreshed = collect_sorted(lake.read(tables.ROLLING))
    refresh_gold(lake, existing_df.union(late_df), run, settings, [tables.ROLLING])
    assert refreshed == collect_sorted(lake.read(tables.ROLLING))
