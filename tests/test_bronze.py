"""Tests for ingesting, reading and cleaning the feeds. The malformed rows and payloads are synthetic."""

import os
from datetime import datetime

import pytest

from fxloom.config import Settings
from fxloom.operators.feed import (
    select_incremental_window,
    extract_valid_rates,
    with_rejection_reason,
)
from fxloom.operators.quality import (
    estimate_feed_volume,
    check_freshness,
    missing_countries,
    find_unmapped_countries,
)
from fxloom.sources.inputs import default_currency_map, read_table, read_tables
from tests.support import (
    day,
    connect_duckdb,
    make_df,
    get_test_data_dir,
    collect_sorted,
)

NOW = datetime(2020, 3, 9, 12)
FEED_LINES = [
    ("Brazil", "2020-03-02", "4.5"),
    ("Brazil", "2020-03-02", "4.6"),
    ("Euro", "2020-03-02", "1.25"),
    ("United Kingdom", "2020-02-28", "1.3"),
    ("Japan", "2020-03-02", ""),
    ("Mexico", "2020-03-02", "ND"),
    ("Canada", "2020-03-02", "0"),
    ("China", "2020-03-02", "-7"),
    ("India", "2020-03-02", "nan"),
    ("Norway", "2020-03-03", "9.3"),
    ("Brazil", "2020-02-30", "4.4"),
    ("Brazil", "2014-12-31", "2.6"),
]


@pytest.fixture
def feed(spark):
    return make_df(spark, [(*row, NOW) for row in FEED_LINES], "rate_feed")


@pytest.fixture
def tracked(spark):
    return default_currency_map(spark)


def make_payloads_df(spark, *payloads, base_currency="USD"):
    return make_df(
        spark,
        [(i, base_currency, NOW, payload) for i, payload in enumerate(payloads)],
        "snapshot_payloads",
    )


def test_incremental_window_skips_dates_without_valid_rates(spark, tracked):
    rows = [("Brazil", f"2020-01-{n:02}", "4", NOW) for n in range(1, 6)]
    rows += [
        (country, f"2020-03-{n:02}", rate, NOW)
        for n in range(1, 32)
        for country, rate in (("Brazil", "ND"), ("Oz", "1"))
    ]
    rates_df, start_date = select_incremental_window(
        make_df(spark, rows, "rate_feed"), tracked, 3
    )
    assert start_date == day("2020-01-03") and collect_sorted(rates_df, "ref_date") == [
        (f"2020-01-0{n}",) for n in (3, 4, 5)
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"mode": "weekly"},
        {"incremental_dates": 0},
        {"frame_rows": 0},
        {"recent_days": -1},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        Settings(**bad)


def test_detects_missing_and_unmapped_countries(feed, tracked):
    assert collect_sorted(missing_countries(feed, tracked), "currency") == [
        ("AUD",),
        ("CHF",),
        ("KRW",),
    ]
    assert collect_sorted(find_unmapped_countries(feed, tracked)) == [("Norway", 1)]


def test_freshness_check_includes_rows_dropped_by_cleaning(spark, feed):
    for latest_stored_date, expected_status in (
        ("2020-03-02", "out_of_sync"),
        ("2020-03-03", "in_sync"),
    ):
        stored_df = make_df(
            spark, [("BRL", day(latest_stored_date), 4.5, "USD", NOW)], "daily_rates"
        )
        assert collect_sorted(check_freshness(feed, stored_df)) == [
            (day("2020-03-03"), day(latest_stored_date), NOW, expected_status)
        ]


def test_quarantine_and_cleaning_accept_same_rows(spark, awkward_dir):
    inputs = read_tables(spark, awkward_dir, "rate_feed", "currency_map")
    accepted_df = with_rejection_reason(*inputs).filter("reason is null")
    assert collect_sorted(accepted_df, "ref_date", "landed_at") == collect_sorted(
        extract_valid_rates(*inputs), "ref_date", "landed_at"
    )


def test_volume_estimates_are_close_to_exact_counts(spark):
    data_dir = get_test_data_dir("sf0.01")
    exact_counts = connect_duckdb(data_dir).sql("""
        WITH lines AS (SELECT *, landed_at::DATE AS day, country || ref_date IS NOT NULL AS whole FROM rate_feed)
        SELECT day, count(*), count(DISTINCT country) FILTER (whole),
               count(DISTINCT (country, ref_date)) FILTER (whole),
               (SELECT count(DISTINCT (country, ref_date)) FROM lines e WHERE e.whole AND e.day <= l.day)
        FROM lines l GROUP BY 1 ORDER BY 1""")
    estimates = collect_sorted(
        estimate_feed_volume(read_table(spark, data_dir, "rate_feed"))
    )
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.03, abs=1
        )
