"""Small input tables that cover the edge cases their schemas allow.

All rows, payloads, documents and questions are synthetic test data, and many are deliberately malformed.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fxloom.config import OPEN_END_DATE
from fxloom.sources.inputs import SCHEMAS
from tests.support import make_arrow_table

CURRENCY_MAP = [
    ("Brazil", "BRL", False, "south"),
    ("Euro", "EUR", True, "north"),
    ("Japan", "JPY", False, "north"),
    ("China", "CNY", False, "north"),
    ('São "Tomé", East', "ÅB", True, "south"),
    (" padded ", "a'b", False, "south"),
    ("two\nlines", "Z/=%", False, "south"),
    ("back\\slash", "😀", False, None),
    ("", "PEG", False, "north"),
    ("Dollarland", "USD", False, ""),
    ("Nowhere", "NIL", False, "empty"),
]
CURRENCY_CODES = [code for _, code, _, _ in CURRENCY_MAP[:-1]]

REGIMES = [
    ("post_pandemic", 7, date(2022, 1, 1), OPEN_END_DATE),
    ("pandemic", 2, date(2020, 3, 1), date(2022, 1, 20)),
    ("pre_pandemic", 5, date(2015, 1, 1), date(2020, 6, 30)),
    ("it's a/b=c", 1, date(2020, 2, 3), date(2020, 2, 6)),
    ("backwards", 0, date(2021, 1, 1), date(2020, 1, 1)),
]

INVALID_RATES = [None, "", " ", "ND", " ND ", "nd", "nan", "inf", "-1", "0", "-0"]
INVALID_RATES += ["1,5", "4f", "4d", "0x1p3", "1e999", "\t4"]
INVALID_RATES += ["4\n", "1_0", "٤", ".", "1e", 'see "note", line\ntwo', "1e-999"]
EDGE_CASE_RATES = [
    "+4.5",
    " 4.25 ",
    "425e-2",
    ".5",
    "5.",
    "1E1",
    "0.0000004",
    "1.0000005",
    "004.5",
]
INVALID_DATES = [None, "", "2021-02-30", "2021-2-3", "2021-02", "20210203"]
INVALID_DATES += ["2021-02-03T00:00", " 2021-02-03", "2021-02-03\n"]
INVALID_DATES += ["0000-01-01", "+021-02-03", "Date"]


def _weekdays(start: date, n_days: int) -> list[date]:
    return [
        day
        for day in (start + timedelta(days=i) for i in range(n_days))
        if day.weekday() < 5
    ]


def _generate_daily_rates(rng: random.Random) -> list[tuple]:
    days = [date(1969, 12, 30), date(1970, 1, 2)]
    for start, n_days in (
        (date(2014, 12, 22), 20),
        (date(2020, 1, 15), 90),
        (date(2021, 12, 1), 100),
    ):
        days += _weekdays(start, n_days)
    market_returns = {day: rng.gauss(0, 0.02) for day in days}
    rows = []
    for code in [*CURRENCY_CODES, "UNMAPPED"]:
        true_rate = rng.choice([0.8, 5.0, 1300.0])
        for day in days[: 100 if code == "a'b" else None]:
            true_rate *= (
                1 if code == "PEG" else 1 + market_returns[day] + rng.gauss(0, 0.015)
            )
            rate = (
                rng.choice([0.0, -1.0, math.nan, math.inf, true_rate * 1000])
                if rng.random() < 0.03
                else true_rate
            )
            is_late = rng.random() < 0.02 or day > date(2022, 3, 4)
            if rng.random() > 0.08:
                rows.append(
                    (
                        code,
                        day,
                        round(rate, 6),
                        "USD",
                        datetime(2022, 3, 14 if is_late else 7, 3, 0, 0, 7),
                    )
                )
    timestamp = datetime(2022, 3, 7)
    rows += [
        ("EVEN" if i % 2 else "ODD", day, 2.0 + i % 3, "USD", timestamp)
        for i, day in enumerate(days)
    ]
    return rows + [
        ("EVEN", days[0], 1.0, "USD", timestamp),
        ("ONCE", date(2022, 3, 5), 1.23455, "USD", timestamp),
    ]


def _generate_rate_feed(rng: random.Random) -> list[tuple]:
    countries = [country for country, *_ in CURRENCY_MAP[:-1]] + [
        None,
        "brazil",
        "Brazil ",
        "Norway",
        "#hash",
        "12",
    ]
    loads = {
        datetime(2022, 3, 14, 8): _weekdays(date(2014, 12, 29), 8)
        + _weekdays(date(2021, 12, 20), 85),
        datetime(2022, 3, 14, 8, 0, 0, 1): _weekdays(date(2022, 3, 7), 7),
        datetime(2022, 3, 21): [
            date(1500, 3, 1),
            *_weekdays(date(2021, 12, 20), 9),
            *_weekdays(date(2022, 3, 7), 14),
        ],
        datetime(2022, 3, 28, 23, 59, 59, 999999): _weekdays(date(2022, 3, 10), 18),
    }
    rows = []
    for landed_at, days in loads.items():
        for day in days:
            for country in rng.choices(countries, k=14):
                rate = (
                    rng.choice(INVALID_RATES + EDGE_CASE_RATES)
                    if rng.random() < 0.2
                    else f"{rng.uniform(4.8, 5.2):.4f}"
                )
                ref_date = (
                    rng.choice(INVALID_DATES)
                    if rng.random() < 0.05
                    else day.isoformat()
                )
                rows += [(country, ref_date, rate, landed_at)] * rng.choice(
                    [1, 1, 1, 2]
                )
    invalid_load_time = datetime(2022, 3, 24)
    return rows + [
        (None, None, None, invalid_load_time),
        ("Country", "Date", "Exchange rate", invalid_load_time),
    ]


def _generate_snapshot_payloads(rng: random.Random) -> list[tuple]:
    malformed = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"rates":null}',
        '{"rates":[1]}',
        '{"rates":{"BRL":5}',
        '{"rates":{}}',
    ]
    malformed += [
        '{"rates":{"BRL":5}} x',
        "{'rates':{'BRL':5}}",
        '[{"rates":{"BRL":5}}]',
        '{"x":{"rates":{"BRL":5}}}',
    ]
    malformed += [
        '{"rates":{"BRL":5,"BRL":"n/a","JPY":"n/a","JPY":5.1}}',
        '{"Rates":{"BRL":5}}',
    ]
    rows = []
    for fetch_id in range(120):
        edge_cases = [
            None,
            "n/a",
            "5.1",
            "5f",
            0,
            -2,
            True,
            [5],
            {"a": 1},
            5,
            1e-7,
            "1e999",
        ]
        rates = {
            code: (
                rng.choice(edge_cases)
                if rng.random() < 0.2
                else round(rng.uniform(4.8, 5.2), 4)
            )
            for code in rng.sample([*CURRENCY_CODES, "NOK", "brl"], 7)
        }
        payload = json.dumps(
            {"rates": rates},
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        fetched_at = datetime(
            2022, 3, rng.randint(14, 28), rng.choice([6, 18]), 0, 0, rng.choice([0, 1])
        )
        payload = malformed[fetch_id] if fetch_id < len(malformed) else payload
        row = (fetch_id, rng.choice(["USD", "USD", "EUR"]), fetched_at, payload)
        rows += [row] * rng.choice([1, 1, 2])
    return rows + [
        (999, "USD", datetime(2022, 4, 2), None),
        (998, "USD", datetime(2022, 4, 1), '{"rates":{"BRL":4}}'),
    ]


def _generate_rate_versions(rng: random.Random) -> list[tuple]:
    rows = []
    for code in [*CURRENCY_CODES[:-2], "USD", "GONE"]:
        for _ in range(7):
            start = date(2021, 12, 1) + timedelta(days=10 * rng.randint(0, 9))
            valid_end = start + timedelta(days=10 * rng.randint(1, 4))
            end = rng.choice(
                [OPEN_END_DATE, start, start - timedelta(days=3), valid_end]
            )
            rate = rng.choice(
                [0.0, -5.0, math.nan, math.inf, 5.00005, 5.0, 4.9, 5.3, 5.12345]
            )
            is_current = end == OPEN_END_DATE or rng.random() < 0.1
            rows += [(code, rate, "USD", start, start, end, is_current)] * rng.choice(
                [1, 1, 3]
            )
    return rows


def _generate_quote_requests(rng: random.Random) -> list[tuple]:
    codes = [
        *CURRENCY_CODES,
        None,
        "",
        "  ",
        " eur ",
        "åb",
        "usd",
        "XXX",
        "ODD",
        "EVEN",
        "ONCE",
        "BRL",
        "BRL",
        None,
    ]
    days = [None, date(1960, 1, 1), date(1969, 12, 31), date(2018, 5, 5), OPEN_END_DATE]
    rows = []
    for request_id in range(500):
        on_date = rng.choice(
            [
                *days,
                *(
                    date(2021, 11, 25) + timedelta(days=rng.randint(0, 120))
                    for _ in range(6)
                ),
            ]
        )
        asked_at = datetime(2022, 1, 15) + timedelta(hours=rng.randint(0, 1500))
        amounts = [None, 0.0, -2.5, 100.0]
        row = (
            request_id,
            asked_at,
            rng.choice(codes),
            rng.choice(codes),
            on_date,
            rng.choice(amounts),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows + [(-1, datetime(2022, 3, 1), "ODD", "EVEN", None, 1.0)]


def _generate_knowledge_files(rng: random.Random) -> list[tuple]:
    def generate_document() -> str:
        lengths = rng.choices(
            [3, 120, 297, 298, 299, 300, 599, 600, 601, 602, 900], k=rng.randint(1, 9)
        )
        separators = [
            "\n\n",
            "\r\n\r\n",
            "\r\r",
            "\n\u00a0\t\n",
            " \n\n\n\u3000",
            "\n",
            "\u2028\u2028",
        ]
        return " \n" + "".join(
            rng.choice(["a", "😀", "é"]) * length + rng.choice(separators)
            for length in lengths
        )

    names = ["a.md", "_b.md", "c d+%41.md", "e:[f]*.md", "ü.md"]
    names += [".hidden.md", "sub/g.md", "h.MD", "i.md.bak", "../j.md"]
    rows = [
        (name, datetime(2022, 1, version), generate_document())
        for name in names
        for version in range(1, rng.randint(2, 4))
    ]
    edits = {
        "gone.md": ["text", None],
        "new.md": [None, "text"],
        "blank.md": ["", " \n\u00a0"],
        "never.md": [None],
    }
    edits["repeats.md"] = [
        "\n\n".join(letter * 700 for letter in letters) for letters in ("xxy", "zzyy")
    ]
    rows += [
        (name, datetime(2022, 2, i + 1), text)
        for name, texts in edits.items()
        for i, text in enumerate(texts)
    ]
    return rows + rows[:3]


def _generate_vector(rng: random.Random) -> list | None:
    edge_cases = [
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan, 1.0, 1.0, 1.0],
        [math.inf] * 4,
    ]
    edge_cases += [[1.0, 2.0], [], [0.1, 0.2, 0.3, 0.4]]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.4
        else [rng.gauss(0, 1) for _ in range(4)]
    )


def _words(rng: random.Random) -> str:
    words = ["the", "The", "rate", "câmbio", "汇率", "2020", "peg,", "?!", "é"]
    return " ".join(rng.choices(words, k=rng.randint(0, 6)))


def _generate_reviewed_questions(rng: random.Random) -> list[tuple]:
    days = [
        None,
        None,
        None,
        date(1, 1, 1),
        date(2020, 2, 4),
        date(2022, 1, 10),
        OPEN_END_DATE,
    ]
    label_choices = [
        ["numeric", "hybrid", "?"],
        [
            "volatility",
            "volatility",
            "mean_change",
            "move",
            "rate",
            "cross_rate",
            "best_day",
            None,
        ],
        [
            rng.choices([*CURRENCY_CODES, "XXX", "ONCE", "brl", None], k=i % 5)
            for i in range(40)
        ],
        days,
        days,
        [*[None] * 8, "crisis", *(name for name, *_ in REGIMES)],
        [*[None] * 6, 0, 30, 900, -5, 2**62],
        [None, None, "highest", "lowest", "middle"],
        [None, 0, 1, 3, 1000],
        [None, None, None, "day", "week", "year", "month"],
    ]
    rows = [
        (
            i,
            datetime(2025, 12, 10 + i % 9),
            _words(rng),
            *map(rng.choice, label_choices),
        )
        for i in range(10, 500)
    ]
    return rows + rows[:20]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    questions = [
        (
            i,
            _words(rng),
            rng.choice([None, "", " eur", "XXX", "ONCE"]),
            _generate_vector(rng),
        )
        for i in range(30)
    ]
    return {
        "currency_map": CURRENCY_MAP,
        "regime_ranges": REGIMES,
        "daily_rates": _generate_daily_rates(rng),
        "rate_feed": _generate_rate_feed(rng),
        "snapshot_payloads": _generate_snapshot_payloads(rng),
        "rate_versions": _generate_rate_versions(rng),
        "quote_requests": _generate_quote_requests(rng),
        "knowledge_files": _generate_knowledge_files(rng),
        "chunk_index": [
            (
                50 - i,
                rng.choice(["a.md", "B.md", "é.md"]),
                _words(rng),
                _generate_vector(rng),
            )
            for i in range(90)
        ],
        "search_questions": [
            *questions,
            (98, "rate", None, None),
            (99, "peg", "BRL", [1.0] * 9),
        ],
        "chat_questions": [
            (
                i,
                datetime(2025, 12, 10 + i % 9),
                _words(rng),
                rng.choice([None, "?", "hybrid"]),
            )
            for i in range(20)
        ],
        "reviewed_questions": _generate_reviewed_questions(rng),
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
