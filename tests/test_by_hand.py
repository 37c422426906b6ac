"""Tests for built-in jobs on small synthetic tables, with hand-computed results for ties, nulls and boundaries."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from fxloom.config import DEFAULT_REGIMES, OPEN_END_DATE
from fxloom.queries import catalog
from tests.awkward_tables import write_tables
from tests.support import collect_sorted, make_series

LOOKUPS = {
    "currency_map": [
        ("Brazil", "BRL", False, None),
        ("Euro", "EUR", True, None),
        ("Japan", "JPY", False, None),
    ],
    "regime_ranges": [
        (name, index, start_date, end_date)
        for index, (name, start_date, end_date) in enumerate(DEFAULT_REGIMES)
    ],
}


def jan(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2021-01-01, the default start of ``make_series``."""
    return date(2021, 1, 1) + timedelta(days=day_number - 1)


def jan_at(day_number: int, hour: int = 0) -> datetime:
    return datetime(2021, 1, day_number, hour)


def rates(start_date: date = jan(1), **rates_by_currency) -> dict:
    return {
        "daily_rates": [
            (*row, "USD", jan_at(1))
            for currency, values in rates_by_currency.items()
            for row in make_series(currency, values, start_date)
        ]
    }


def make_fetch(
    fetch_id: int, base_currency: str, fetched_at: datetime, **quotes
) -> tuple:
    return fetch_id, base_currency, fetched_at, json.dumps({"rates": quotes})


def version(
    currency: str, rate: float, start_day: int, end_date: date = OPEN_END_DATE
) -> tuple:
    return (
        currency,
        rate,
        "USD",
        jan(start_day),
        jan(start_day),
        end_date,
        end_date == OPEN_END_DATE,
    )


def near(value: float):
    return pytest.approx(value, rel=1e-12)


FEED = {
    "rate_feed": [
        ("Brazil", "2014-12-31", "2", jan_at(11)),
        ("Brazil", "2015-01-01", "4", jan_at(11)),
        ("Brazil", "2021-01-04", "5", jan_at(11)),
        ("Brazil", "2021-01-04", "4", jan_at(11)),
        ("Brazil", "2021-01-04", "3", jan_at(18)),
        ("Brazil", "2021-01-05", "4.0002", jan_at(18)),
        ("Brazil", "2021-01-05", "4.0001", jan_at(18)),
        ("Euro", "2021-01-04", "0.25", jan_at(11)),
        ("Euro", "2021-01-04", " 25e-2 ", jan_at(18)),
        ("Japan", "2021-01-06", "ND", jan_at(18)),
        ("7", None, "-1", jan_at(18)),
    ]
}
FETCHES = {
    "snapshot_payloads": [
        *[make_fetch(1, "USD", jan_at(4, 9), BRL=9, EUR=0.25)] * 2,
        make_fetch(2, "USD", jan_at(4, 12), BRL=5),
        (3, "USD", jan_at(4, 13), None),
        make_fetch(4, "EUR", jan_at(4, 9), BRL=20.25, JPY=130, EUR=1),
        make_fetch(5, "USD", jan_at(5, 9), BRL=4, EUR=0.5),
        make_fetch(6, "EUR", jan_at(5, 9), BRL=9),
        (7, "USD", jan_at(6, 9), "<html>"),
    ]
}
VERSIONS = {
    "rate_versions": [
        *[version("BRL", 2.00005, 1, jan(2))] * 2,
        version("BRL", 5, 2),
        version("BRL", 4, 2),
        version("JPY", 100, 1),
    ]
}
SPIKES = rates(
    ONE=[1, 1, 10, 1], EDGE=[2, 2, 4, 2, 1], PAIR=[1, 100], EVEN=[1, 3, 5, 8]
)
REQUESTS = {
    "quote_requests": [
        (1, jan_at(3), " jpy", "BRL", None, 2.0),
        (2, jan_at(3), None, "", jan(1), None),
        (3, jan_at(3), "XXX", "JPY", None, 1.0),
    ]
}


def make_request(
    question_id: int,
    measure: str,
    *currencies: str,
    first=None,
    regime=None,
    days=None,
    side=None,
    n=None,
    grain=None,
):
    return (
        question_id,
        jan_at(1),
        "",
        "numeric",
        measure,
        list(currencies),
        first,
        None,
        regime,
        days,
        side,
        n,
        grain,
    )


CASES = {
    "volatility_series": (
        rates(BRL=[100, 110, None, 99, 0]),
        [(jan(2), 110, None, 1), (jan(4), 99, 14.1421, 2)],
    ),
    "alert_report": (
        rates(BRL=[100, 97, 48.50005, 24.250025]),
        [(jan(3), 48.5001, -49.9999, 2), (jan(4), 24.25, -50, 1)],
    ),
    "chart_numeric_coercion": (
        {"rate_feed": FEED["rate_feed"][7:]},
        [
            (None, 7, -1, 3),
            ("2021-01-04", None, 0.25, 1),
            ("2021-01-04", None, 0.25, 1),
            ("2021-01-06", None, None, 2),
        ],
    ),
    "snapshot_counts": (
        FETCHES,
        [
            ("EUR", jan(4), 2, 1, 0),
            ("EUR", jan(5), 1, 1, 0),
            ("USD", jan(4), 2, 3, 1),
            ("USD", jan(5), 2, 1, 0),
            ("USD", jan(6), 0, 1, 1),
        ],
    ),
    "history_volume": (FEED, [(8, 2, 3)]),
    "history_profile": (
        FEED,
        [
            ("BRL", 6, date(2015, 1, 1), jan(5), 4.0001, 1),
            ("EUR", 2, jan(4), jan(4), 4, 2),
        ],
    ),
    "load_coverage": (
        FEED,
        [
            ("backfill", date(2014, 12, 31), jan(5), date(2015, 1, 1), jan(5), 3),
            ("incremental", date(2014, 12, 31), jan(5), date(2014, 12, 31), jan(5), 4),
        ],
    ),
    "partition_listing": (
        FEED | VERSIONS,
        [
            ("currency_dim", "is_current=false", 2),
            ("currency_dim", "is_current=true", 3),
            ("history", "year_month=2015-01", 1),
            ("history", "year_month=2021-01", 7),
        ],
    ),
    "trading_calendar": (
        FEED,
        [
            (date(2014, 12, 31), 1, 1),
            (date(2015, 1, 1), 2, 1),
            (jan(4), 3, 2),
            (jan(5), 4, 1),
        ],
    ),
    "feed_revisions": (FEED, [("BRL", jan(4), 5, 3, 2, 2)]),
    "dimension_history": (
        VERSIONS,
        [
            ("BRL", 1, 2.0001, jan(1), jan(2), False),
            ("BRL", 2, 2.0001, jan(1), jan(2), False),
            ("BRL", 3, 4, jan(2), OPEN_END_DATE, True),
            ("BRL", 4, 5, jan(2), OPEN_END_DATE, True),
            ("JPY", 1, 100, jan(1), OPEN_END_DATE, True),
        ],
    ),
    "dimension_pending_changes": (
        {
            "rate_versions": [*VERSIONS["rate_versions"], version("OLD", 1, 1)],
            "snapshot_payloads": [
                *FETCHES["snapshot_payloads"],
                make_fetch(8, "USD", jan_at(7), JPY=102),
            ],
        },
        [
            ("BRL", 5, 4, 20, "changed"),
            ("EUR", None, 0.5, None, "no_version"),
            ("JPY", 100, 102, 2, "steady"),
            ("OLD", 1, None, None, "no_quote"),
        ],
    ),
    "snapshot_history_reconciliation": (
        FEED | FETCHES,
        [("BRL", 2, 0, 0), ("EUR", 1, 1, 1)],
    ),
    "snapshot_cross_consistency": (
        FETCHES,
        [
            ("BRL", jan(4), 20.25, 20, True),
            ("BRL", jan(5), 9, 8, False),
            ("JPY", jan(4), 130, None, None),
        ],
    ),
    "snapshot_failures": (
        FETCHES,
        [
            (3, "USD", jan_at(4, 13), "no_response"),
            (7, "USD", jan_at(6, 9), "no_rates"),
        ],
    ),
    "max_drawdown": (
        rates(BACK=[3, 2, 2, 4, 2, 4], DOWN=[1, 4, 2], UP=[3, 2, 2]),
        [
            ("BACK", 50, jan(3), jan(4), jan(5)),
            ("DOWN", 75, jan(1), jan(2), None),
            ("UP", 0, None, None, None),
        ],
    ),
    "volatility_episodes": (
        rates(JUMP=[1] * 70 + [2] * 40, PEG=[1] * 40),
        [("JUMP", jan(71), jan(100), 30, 18.2574)],
    ),
    "regime_impact": (
        rates(
            date(2020, 2, 27),
            A=[1, 2, 2, 4, 4],
            B=[2, 4, 4, 4, 8],
            CALM=[1, 2, 2, 2, 2],
            PEG=[1, 1, 1, 2, 2],
            FEW=[1, 2, 2, 4],
        ),
        [("A", 1, None, 1), ("B", 1, None, 1), ("CALM", 0, None, 3)],
    ),
    "yearly_devaluation_rank": (
        rates(
            date(2020, 12, 30), A=[1, 2, 3], B=[2, 4, 2], GAP=[1, *[None] * 366, 5, 10]
        ),
        [
            ("A", 2020, 1, 2, 100, 1),
            ("A", 2021, 2, 3, 50, 1),
            ("B", 2020, 2, 4, 100, 1),
            ("B", 2021, 4, 2, -50, 2),
            ("GAP", 2020, 1, 1, 0, 3),
            ("GAP", 2022, 5, 10, 100, 1),
        ],
    ),
    "most_volatile_by_regime": (
        rates(**{code: [1, 1, 1] for code in "ABCDE"}, WILD=[1, 2, 2], ONCE=[1, 9]),
        [
            *(
                ("pandemic", "least", rank, code, 0, 2)
                for rank, code in enumerate("ABCDE", 1)
            ),
            ("pandemic", "most", 1, "WILD", 70.7107, 2),
            *(
                ("pandemic", "most", rank, code, 0, 2)
                for rank, code in enumerate("ABCD", 2)
            ),
        ],
    ),
    "move_alert_history": (
        rates(EDGE=[100, 103, 99.91], WILD=[1, 2, 1, 1]),
        [("EDGE", "pandemic", 2, 0, 0, None), ("WILD", "pandemic", 3, 1, 1, jan(3))],
    ),
    "fact_gap_report": (
        rates(
            FULL=[1, 1, None, 1, 1],
            HOLE=[1, 0, None, None, 1],
            LATE=[None, None, None, 1],
        ),
        [("HOLE", jan(2), jan(4), 2, False), ("LATE", jan(5), jan(5), 1, True)],
    ),
    "rate_spike_detection": (
        SPIKES,
        [("EVEN", jan(1), 1, 4, 0.25), ("ONE", jan(3), 10, 1, 10)],
    ),
    "calendar_filled_rates": (
        rates(A=[1, 0, None, 2, 0]),
        [
            ("A", jan(1), 1, jan(1), False),
            ("A", jan(2), 1, jan(1), True),
            ("A", jan(3), 1, jan(1), True),
            ("A", jan(4), 2, jan(4), False),
        ],
    ),
    "rolling_anchor_correlation": (
        rates(BRL=[1, 2, 1, 2], MIRROR=[2, 1, 2, None, 1], PEG=[1, 1, 1]),
        [
            ("MIRROR", jan(2), None, 1),
            ("MIRROR", jan(3), -1, 2),
            ("PEG", jan(2), None, 1),
            ("PEG", jan(3), None, 2),
        ],
    ),
    "gold_recent_summary": (
        rates(
            PAUSED=[1, *[None] * 1_000, 2],
            EDGE=[*[None] * 969, 1, 1, 3],
            NEW=[*[None] * 1_000, 5],
            GONE=[1, 2],
        ),
        [("EDGE", 3, 200, 200, 200, None, 1), ("PAUSED", 2, 100, 100, 100, None, 1)],
    ),
    "hybrid_context": (
        rates(BRL=[4, 5, 0])
        | {
            "chunk_index": [
                (3, "c.md", "far", [0, 1]),
                (2, "b.md", "twin", [1, 0]),
                (1, "a.md", "near", [1, 0]),
            ],
            "search_questions": [(1, "", " ", [1, 0]), (2, "", " xxx", None)],
        },
        [
            (1, "BRL", jan(2), 5, "[a.md] near\n[b.md] twin"),
            (2, "XXX", None, None, None),
        ],
    ),
    "daily_market_digest": (
        rates(A=[1, 2, 2], B=[2, 4], BRL=[100, 97], C=[2, 1]),
        [
            (jan(2), 4, 2, 2, 1, 48.5, "A", 100, "C", -50, 97, -3),
            (jan(3), 1, 0, 0, 0, 0, "A", 0, "A", 0, None, None),
        ],
    ),
    "pair_rate_series": (
        rates(BRL=[4, 5, 0, 2], JPY=[None, 100, 100, 100]) | REQUESTS,
        [("JPY", "BRL", jan(2), 20, 1), ("JPY", "BRL", jan(4), 50, 2)],
    ),
    "value_at_risk_backtest": (
        rates(A=[1, 4, 8, *[16] * 248, 32, 96], SHORT=[1] * 251),
        [
            ("A", jan(252), 100, 100, near(500 / 3), False),
            ("A", jan(253), 200, 100, 100, True),
        ],
    ),
    "answer_tables": (
        rates(A=[1, 2, 2], B=[1, 1, 2.0000001], C=[None, None, 1])
        | {
            "reviewed_questions": [
                make_request(1, "move", side="highest", n=2),
                make_request(2, "volatility", days=0, side="lowest"),
                make_request(
                    3, "mean_change", "A", "a", "A", first=jan(2), regime="pandemic"
                ),
            ]
        },
        [
            (1, 1, "A", 100),
            (1, 2, "B", near(100.00001)),
            (3, 1, "A", 50),
            (3, 2, "a", None),
            (3, 3, "A", 50),
        ],
    ),
    "answer_series": (
        rates(A=[1, 2, 2, 4], B=[None, 4, None, 2])
        | {
            "reviewed_questions": [
                make_request(1, "rate", "A", "A", first=jan(2), grain="week"),
                make_request(2, "cross_rate", "A", "B", grain="year"),
                make_request(3, "volatility", "A", days=0, grain="day"),
                make_request(4, "rate", "A", regime="crisis", grain="day"),
            ]
        },
        [
            (1, "A", date(2020, 12, 28), 2, 2),
            (1, "A", jan(4), 4, 1),
            (2, "A", jan(1), 1.25, 2),
            (3, "A", jan(4), 57.735, 1),
        ],
    ),
    "stream_fact_ingest": (
        FEED,
        [
            ("BRL", date(2015, 1, 1), 4, "pre_pandemic", jan_at(11)),
            ("BRL", jan(4), 5, "pandemic", jan_at(11)),
            ("BRL", jan(5), 4.0002, "pandemic", jan_at(18)),
            ("EUR", jan(4), 4, "pandemic", jan_at(11)),
        ],
    ),
    "stream_weekly_bars": (
        FEED,
        [
            ("BRL", date(2014, 12, 29), 2, 4, 2, 4, 2),
            ("BRL", jan(4), 3, 4.0002, 3, 4.0002, 2),
            ("EUR", jan(4), 4, 4, 4, 4, 1),
        ],
    ),
    "stream_load_monitor": (
        FEED,
        [(jan(11), 5, 5, 2, jan(4), 7), (jan(18), 6, 4, 4, jan(5), 13)],
    ),
    "stream_dimension_versions": (
        FETCHES,
        [
            ("BRL", 1, 9, jan(4), jan(4), False),
            ("BRL", 2, 5, jan(4), jan(5), False),
            ("BRL", 3, 4, jan(5), OPEN_END_DATE, True),
            ("EUR", 1, 0.25, jan(4), jan(5), False),
            ("EUR", 2, 0.5, jan(5), OPEN_END_DATE, True),
        ],
    ),
    "stream_move_alerts": (FETCHES, [("BRL", jan(5), 4, 5, -20, "FX_ALERT")]),
    "stream_request_pricing": (
        REQUESTS | VERSIONS,
        [
            (1, "JPY", "BRL", jan(3), 20),
            (2, "BRL", "USD", jan(1), 2.00005),
            (3, "XXX", "JPY", jan(3), None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    jobs = catalog()

    def run_job(name: str, data_dir: str) -> list[tuple]:
        return collect_sorted(jobs[name](spark, data_dir))

    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), LOOKUPS | tables)
        for name, (tables, _) in CASES.items()
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, name, input_dir)
            for name, input_dir in input_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]
