"""Tests that answering avoids shuffling one row per candidate pair. The queries and passages are synthetic."""

import random
from math import log1p

import pytest

from fxloom.answering import history, passages, rankings
from fxloom.answering.history import History
from tests.support import (
    RATES_SCHEMA,
    make_df,
    get_executed_plan,
    collect_sorted,
    make_series,
)

DATE_FILTERS_SCHEMA = "first_date date, last_date date, regime string, last_days bigint"


def spy_input_row_counts(monkeypatch, module, operator_name: str) -> list[int]:
    """Patch a module's operator and return a list that records the input row count of each subsequent call."""
    operator = getattr(module, operator_name)
    row_counts = []

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return operator(df, *args, **kwargs)

    monkeypatch.setattr(module, operator_name, spy)
    return row_counts


def test_bm25_emits_only_top_passages_per_tile(spark, monkeypatch):
    monkeypatch.setattr(passages, "SEARCHES_PER_TILE", 2, raising=False)
    monkeypatch.setattr(passages, "POSTINGS_PER_TILE", 150, raising=False)
    top_n_input_counts = spy_input_row_counts(monkeypatch, passages, "top_n")
    rng = random.Random(0)
    docs = [rng.choices(["peg", "band", "debt", "yield"], k=4) for _ in range(300)]
    queries = [
        ["peg"],
        ["peg", "unheard"],
        ["peg", "band"],
        ["debt", "band", "peg"],
        ["unheard"],
    ]

    def compute_bm25(query: list[str], doc: list[str]) -> float:
        idf = {
            term: log1p(300 / sum(term in other_doc for other_doc in docs))
            for term in query
            if term in doc
        }
        length_norm = 1.2 * (0.25 + 0.75 * 13 / 120)
        return round(
            sum(
                idf[term] * doc.count(term) / (doc.count(term) + length_norm)
                for term in idf
            ),
            9,
        )

    chunks_df = make_df(
        spark,
        [(i, str(i), " x ".join(doc), []) for i, doc in enumerate(docs)],
        "chunk_index",
    )
    queries_df = make_df(
        spark,
        list(enumerate(map(" ".join, queries))),
        "question_id bigint, text string",
    )
    assert collect_sorted(
        passages.search_passages_bm25(queries_df, chunks_df, 3),
        "question_id",
        "hit_rank",
        "source",
        "score",
    ) == [
        (n, rank, str(i), pytest.approx(-neg_score))
        for n, query in enumerate(queries)
        for rank, (neg_score, i) in enumerate(
            sorted((-compute_bm25(query, doc), i) for i, doc in enumerate(docs))[:3], 1
        )
    ]
    assert max(top_n_input_counts) < 60


def test_hot_key_series_is_broadcast_on_either_side_of_pair_join(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(history, "BROADCAST_SERIES", 1, raising=False)
    rates = {"A": (1.0, 2.0), "B": (4.0, 6.0), "C": (8.0, 10.0), "D": (5.0, 4.0)}
    rate_history = History.of(
        make_df(
            spark,
            [row for code in rates for row in make_series(code, rates[code])],
            RATES_SCHEMA,
        )
    )
    pairs = [("A", "A"), ("A", "B"), ("C", "A"), ("C", "D")]
    periods_df = rate_history.with_period(
        make_df(
            spark,
            [*pairs, ("A", "Z")],
            f"currency string, other string, {DATE_FILTERS_SCHEMA}",
        )
    )
    paired_rates_df = rate_history.paired_days_within(periods_df)
    change_pct = {"A": 100.0, "B": 50.0, "C": 25.0, "D": -20.0}
    assert collect_sorted(
        paired_rates_df,
        "currency",
        "other",
        "rate",
        "other_rate",
        "change_pct",
        "other_pct",
    ) == [
        (a, b, rates[a][i], rates[b][i], *changes)
        for a, b in pairs
        for i, changes in enumerate([(None, None), (change_pct[a], change_pct[b])])
    ]
    assert any(
        "BroadcastHashJoin [other" in line and "rate_date" in line
        for line in get_executed_plan(paired_rates_df).splitlines()
    )


def test_rankings_prune_candidates_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(rankings, "SERIES_PER_TILE", 4)
    sort_input_counts = spy_input_row_counts(
        monkeypatch, rankings, "with_position_within"
    )
    rate_history = History.of(
        make_df(
            spark,
            [
                row
                for i in range(40)
                for row in make_series(f"C{i:02}", [1, 1 + i // 2])
            ],
            RATES_SCHEMA,
        )
    )
    requests = [(1, "move", "lowest", 3), (2, "move", "highest", 3)]
    requests_df = make_df(
        spark,
        requests,
        f"question_id bigint, measure string, side string, top_n bigint, {DATE_FILTERS_SCHEMA}",
    )
    assert collect_sorted(
        rankings.compute_rankings(
            rate_history.with_period(requests_df), rate_history
        ).drop("extreme")
    ) == [
        (1, 1, "C00", 0.0),
        (1, 2, "C01", 0.0),
        (1, 3, "C02", 100.0),
        (2, 1, "C38", 1900.0),
        (2, 2, "C39", 1900.0),
        (2, 3, "C36", 1800.0),
    ]
    assert sort_input_counts == [8]
