"""Tests for question routing and answering. The chat questions and passages defined here are synthetic."""

from math import log1p
from statistics import correlation, stdev
from types import SimpleNamespace

import pytest

from fxloom.answering.intents import LABELS, QuestionReader
from fxloom.answering.passages import search_passages_semantic, search_passages_bm25
from fxloom.answering.replies import (
    ANSWER_POINTS,
    ANSWER_ROWS,
    NO_PASSAGE,
    NO_QUESTION,
    Knowledge,
    answer_questions,
    tag_and_deduplicate_questions,
)
from fxloom.models.router import QuestionRouter
from fxloom.queries.chat import HOLD_OUT_FROM, question_answering_batch, question_router
from fxloom.search.encoders import HashingEncoder, embed_texts
from fxloom.sources.inputs import read_table
from fxloom.sources.lake import Lake
from tests.support import RATES_SCHEMA, day, make_df, get_test_data_dir, collect_sorted


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_router_is_accurate_on_held_out_questions(spark, scale):
    labels_df = read_table(spark, get_test_data_dir(scale), "chat_questions").distinct()
    routed_pdf = (
        question_router(spark, get_test_data_dir(scale))
        .join(labels_df, "question_id")
        .toArrow()
        .to_pandas()
    )
    assert len(routed_pdf) == labels_df.count()
    holdout_pdf = routed_pdf[routed_pdf.held_out & routed_pdf.route.notna()]
    is_correct = holdout_pdf.predicted_route == holdout_pdf.route
    assert (
        is_correct.mean() >= 0.85
        and is_correct.groupby(holdout_pdf.route).mean().min() >= 0.75
    )


def test_saved_router_ignores_case_and_whitespace_and_routes_blanks_to_numeric(
    spark, lake
):
    examples = [
        ("why is it so", "conceptual"),
        ("quote now and why", "hybrid"),
        ("", "hybrid"),
        ("quote", "other"),
    ]
    QuestionRouter.train(
        make_df(spark, examples * 3, "text string, route string")
    ).save(lake)
    questions_df = make_df(
        spark, [("  WHY is it so\n",), (" \t",), ("quote now and why",)], "text string"
    )
    routed_df = QuestionRouter.load(lake).route(questions_df)
    assert [route for _, route in collect_sorted(routed_df)] == [
        "numeric",
        "conceptual",
        "hybrid",
    ]


@pytest.mark.parametrize(
    ("label", "expected"),
    [(None, "numeric"), ("numeric", "numeric"), ("hybrid", "hybrid")],
)
def test_router_handles_single_class_or_unlabeled_training_data(spark, label, expected):
    examples_df = make_df(spark, [("why", label)], "text string, route string")
    assert collect_sorted(
        QuestionRouter.train(examples_df).route(examples_df), "predicted_route"
    ) == [(expected,)]


# Two dates before the pandemic, three during it and two after. Percentage changes are 25, -20, 50, 0, -50 and 100
# for BRL; 10, 0, 10, 0, 0 and 200 for KRW; and 0, 100, -50, 100, 0 and 0 for EUR.
DATES = [
    "2020-02-27",
    "2020-02-28",
    "2020-03-13",
    "2020-03-16",
    "2020-12-30",
    "2022-01-03",
    "2022-03-01",
]
RATES_BY_CURRENCY = {
    "BRL": [4, 5, 4, 6, 6, 3, 6],
    "KRW": [1000, 1100, 1100, 1210, 1210, 1210, 3630],
    "EUR": [1, 1, 2, 1, 2, 2, 2],
    "TRY": [7] * 7,
    "PEG": [2] * 7,
    "ALL": [9] * 7,
}
PASSAGES = [
    ("c.md", "Why?"),
    ("a.md", "Reserves."),
    ("b.md", "Reserves fell."),
    ("a.md", "Gold bars are in reserves."),
]
THREE_PASSAGES = "[a.md] Reserves.\n\n---\n[b.md] Reserves fell.\n\n---\n[a.md] Gold bars are in reserves."
EXPECTED = {
    "BRL quote now": ("rate", 6, "BRL 6.0000 on 2022-03-01"),
    "  brl QUOTE now??": ("rate", 6, "BRL 6.0000 on 2022-03-01"),
    "what is the rate": ("rate", 6, "BRL"),
    "BRL rate on 2020-03-16": ("rate", 6, "on 2020-03-16"),
    "the real rate on 15 March 2020": ("rate", 4, "on 2020-03-13"),
    "TRY quote now": ("rate", 7, "TRY 7.0000"),
    "ALL quote now": ("rate", 9, "ALL 9.0000"),
    "BRL rate on 2020-02-30": ("rate", 6, "Not understood: 2020-02-30"),
    "average BRL rate before the pandemic": ("mean_rate", 4.5, "pre_pandemic"),
    "what was the average KRW rate in February 2020?": (
        "mean_rate",
        1050,
        "KRW 1050.0000",
    ),
    "how much did South Korea money move in 2020": (
        "move",
        21,
        "KRW 21.0000 from 2020-02-27 to 2020-12-30",
    ),
    "how much did Korea money move in 2020": ("move", None, "KPW has no data"),
    "how did BRL do in 1999": ("move", None, "BRL has no data"),
    "compare BRL and RL over 10 weeks": ("move", 100, "RL has no data"),
    "compare EUR, KRW and BRL over 520 weeks": (
        "move",
        100,
        "last 3640 days: EUR 100.0000",
    ),
    "which day was the best for BRL": ("best_day", 100, "on 2022-03-01"),
    "which day was the worst for Brazil": ("worst_day", -50, "on 2022-01-03"),
    "average daily change of BRL from 2020 to 2021": (
        "mean_change",
        13.75,
        "up to 2021-12-31",
    ),
    "BRL volatility over the last 90 days": (
        "volatility",
        stdev([-50, 100]),
        "the last 90 days",
    ),
    "what is the BRL volatility": (
        "volatility",
        None,
        "the last 30 days: BRL has no data",
    ),
    "most volatile currency in the pandemic": (
        "volatility",
        stdev([100, -50, 100]),
        "pandemic: EUR 86.6025.",
    ),
    "list the 3 least volatile currencies since 2020": (
        "volatility",
        0,
        ": ALL 0.0000, PEG 0.0000, TRY 0.0000.",
    ),
    "rank the top 1000 by mean change": (
        "mean_change",
        200,
        "KRW 200.0000, BRL 100.0000, ALL 0.0000, EUR",
    ),
    "how many KRW buy one PEG today": ("cross_rate", 1815, "KRW/PEG 1815.0000"),
    "price of PEG in the real": ("cross_rate", 3, "BRL/PEG 3.0000"),
    "correlation of EUR with BRL in 2020": (
        "correlation",
        correlation([0, 100, -50, 100], [25, -20, 50, 0]),
        "EUR/BRL",
    ),
    "chart BRL by year": ("rate", 6, "charted by year"),
    "explain how reserves work": (None, None, THREE_PASSAGES),
    "BRL quote now and why did reserves weaken in 2020": (
        "rate",
        6,
        "03-01.\n\n[a.md] Reserves.\n[b.md] Reserves fell.",
    ),
    "why": (None, None, NO_PASSAGE),
    " ?? ": ("rate", 6, NO_QUESTION),
}


def make_chunks_df(spark):
    return make_df(
        spark, [(i, *passage, []) for i, passage in enumerate(PASSAGES)], "chunk_index"
    )


@pytest.fixture(scope="module")
def answered(spark, tmp_path_factory):
    """Answer the ``EXPECTED`` questions using a saved QuestionReader trained only on the built-in examples."""
    rates_df = make_df(
        spark,
        [
            (code, day(d), float(rate))
            for code in RATES_BY_CURRENCY
            for d, rate in zip(DATES, RATES_BY_CURRENCY[code])
        ],
        RATES_SCHEMA,
    )
    currency_mappings = [
        ("Brazil", "BRL"),
        ("South Korea", "KRW"),
        ("Korea", "KPW"),
        ("Nowland", "NOW"),
    ]
    knowledge_base = Knowledge(
        rates_df,
        make_df(
            spark,
            [(*mapping, False, None) for mapping in currency_mappings],
            "currency_map",
        ),
        make_chunks_df(spark),
    )
    raw_questions_df = make_df(
        spark,
        [(i, None, text) for i, text in enumerate(EXPECTED)],
        "reviewed_questions",
    )
    questions_df, distinct_questions_df = tag_and_deduplicate_questions(
        raw_questions_df, knowledge_base
    )
    lake = Lake(spark, str(tmp_path_factory.mktemp("answers")))
    QuestionReader.train(questions_df.limit(0)).save(lake)
    answers = sorted(
        answer_questions(
            lake,
            questions_df,
            distinct_questions_df,
            QuestionReader.load(lake),
            knowledge_base,
        ).collect()
    )

    def read_stored_rows(table_spec, text):
        return collect_sorted(
            lake.read(table_spec)
            .where(f"answer_id = {list(EXPECTED).index(text)}")
            .drop("answer_id")
        )

    return SimpleNamespace(
        by_text=dict(zip(EXPECTED, answers, strict=True)), stored=read_stored_rows
    )


@pytest.mark.parametrize("text", EXPECTED)
def test_each_question_type_returns_expected_value_and_passages(answered, text):
    answer, (measure, figure, reply_fragment) = answered.by_text[text], EXPECTED[text]
    assert (answer.measure, answer.figure) == (
        measure,
        pytest.approx(figure),
    ) and reply_fragment in answer.reply
    assert (
        len(answer.sources)
        == {"conceptual": 3, "hybrid": 2, "numeric": 0}[answer.route]
    )


def test_persists_all_answer_rows_and_chart_points(answered):
    comparison_rows = answered.stored(
        ANSWER_ROWS, "compare EUR, KRW and BRL over 520 weeks"
    )
    assert comparison_rows == [(1, "EUR", 100), (2, "KRW", 263), (3, "BRL", 50)]
    assert len(answered.stored(ANSWER_ROWS, "rank the top 1000 by mean change")) == len(
        RATES_BY_CURRENCY
    )
    chart_points = answered.stored(ANSWER_POINTS, "chart BRL by year")
    assert chart_points == [
        ("BRL", day("2020-01-01"), 5, 5),
        ("BRL", day("2022-01-01"), 4.5, 2),
    ]


def test_bm25_ranks_passage_matching_all_terms_above_single_term_matches(
    spark, as_if_huge
):
    texts = ["peg"] * 4 + ["brazil"] * 4 + ["brazil peg"]
    chunks_df = make_df(
        spark, [(i, f"{i}.md", text, []) for i, text in enumerate(texts)], "chunk_index"
    )
    queries_df = make_df(
        spark, [(n, "peg brazil") for n in range(2)], "question_id bigint, text string"
    )
    hits = collect_sorted(
        search_passages_bm25(queries_df, chunks_df, 3),
        "question_id",
        "hit_rank",
        "source",
        "score",
    )
    one_term_score, two_term_score = (
        n * log1p(9 / 5) / (1 + 1.2 * (0.25 + 0.75 * length / 120))
        for n, length in [(1, 1), (2, 3)]
    )
    expected_hits = [
        (1, "8.md", pytest.approx(two_term_score)),
        (2, "0.md", pytest.approx(one_term_score)),
        (3, "1.md", pytest.approx(one_term_score)),
    ]
    assert hits == [(n, *hit) for n in range(2) for hit in expected_hits]


def test_semantic_search_uses_embeddings_from_given_encoder(spark):
    encoder = HashingEncoder(256)
    queries_df = make_df(spark, [(1, "why")], "question_id bigint, text string")
    hits_df = search_passages_semantic(
        queries_df,
        embed_texts(make_chunks_df(spark).drop("embedding"), encoder),
        1,
        encoder,
    )
    assert collect_sorted(hits_df, "source", "score") == [("c.md", pytest.approx(1))]


def test_batch_answers_each_question_once_and_predicts_holdout_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = question_answering_batch(spark, data_dir).collect()
    answers = {row.question_id: row for row in rows}
    reviewed_rows, chat_rows = (
        read_table(spark, data_dir, name).collect()
        for name in ("reviewed_questions", "chat_questions")
    )
    assert len(rows) == len(answers) and answers.keys() == {
        row.question_id for row in reviewed_rows + chat_rows
    }
    assert all(
        row.reply and all(f"[{source}]" in row.reply for source in row.sources)
        for row in rows
    )
    assert sum(row.figure is not None for row in rows) > 0.8 * sum(
        row.measure is not None for row in rows
    )

    holdout_rows = [
        row for row in reviewed_rows if row.asked_at.date() >= HOLD_OUT_FROM
    ]
    correct_rows = [
        row
        for row in holdout_rows
        if all(row[label] == answers[row.question_id][label] for label in LABELS)
    ]
    assert len(correct_rows) >= 0.9 * len(holdout_rows)
    for measure in {row.measure for row in holdout_rows}:
        assert sum(row.measure == measure for row in correct_rows) >= 0.75 * sum(
            row.measure == measure for row in holdout_rows
        )
