import math
import re
from collections import Counter
from itertools import product

import pytest

from fxloom.llm.language import (
    count_features,
    filter_identified_documents,
    build_model_table,
    train_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "ka lo sch ür ei ng",
    "cc": "ra mi ção ez qu ll",
}
LABELLED_SCHEMA = "text string, lang string"


def features(word: str, size: int) -> list[str]:
    padded = word if size == 1 else f" {word} "
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_predict_language(training: list[tuple], text: str) -> tuple:
    """Return the predicted language and score using a word-by-word reference implementation of the model."""
    log_freqs = {}
    for size in (0, 4, 3, 2, 1):
        for lang in SYLLABLES:
            words = (
                word
                for training_text, label in training
                if label == lang
                for word in training_text.split()
            )
            counts = Counter(
                feature for word in words for feature in features(word, size)
            )
            log_freqs.setdefault(size, {})[lang] = {
                key: math.log(n / counts.total()) for key, n in counts.items()
            }
    words, log_scores, n_recognised = (
        re.findall(r"[^\W\d_]+", text.lower()),
        dict.fromkeys(SYLLABLES, 0.0),
        0,
    )
    for word in words:
        for size, tables in log_freqs.items():
            if known_features := [
                key
                for key in features(word, size)
                if any(key in table for table in tables.values())
            ]:
                unseen_log_freq = min(
                    min(table.values()) for table in tables.values()
                ) - math.log(2)
                n_recognised += 1
                for lang, table in tables.items():
                    log_scores[lang] += sum(
                        table.get(key, unseen_log_freq) for key in known_features
                    ) / len(known_features)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, n_recognised / len(words) / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    return [
        tuple(prediction)
        for _, prediction in collect_sorted(
            documents(spark, texts).select("doc_id", model.identify("text"))
        )
    ]


@pytest.fixture(scope="module")
def training():
    return [
        (generate_text(f"{lang}{n}", 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(6)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_model(
        with_conflicting_columns(
            make_df(
                spark,
                [*training, (None, "aa"), ("zzz", None), ("12", "dd")],
                LABELLED_SCHEMA,
            )
        )
    )


def test_scores_match_reference_implementation(spark, training, model):
    texts = [
        "ka",
        "KA, lo-mi!",
        "schürschürschür",
        "xqux",
        "xüx 漢字",
        "nuez ng7ll",
        "kalokalokalo ez",
    ]
    for text, (lang, score) in zip(texts, predict_languages(spark, model, texts)):
        expected_lang, expected_score = reference_predict_language(training, text)
        assert (lang, score) == (expected_lang, pytest.approx(expected_score, abs=1e-5))


def test_held_out_texts_are_identified(spark, model, as_if_huge):
    expected_langs = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(n, 12, SYLLABLES[lang]) for n, lang in enumerate(expected_langs)
    ]
    assert [
        lang for lang, _ in predict_languages(spark, model, texts)
    ] == expected_langs


def test_long_texts_are_scored_without_truncation(spark, model):
    text = f"{generate_text(1, 5_000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['cc'])}"
    assert [
        lang for lang, _ in predict_languages(spark, model, [text, "schür" * 50_000])
    ] == ["cc", "bb"]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "❤️",
        "漢字 ひらがな",
        generate_text(0, 9, SYLLABLES["bb"]),
    ]
    assert predict_languages(spark, model, texts)[:6] == [("und", 0.0)] * 5 + [
        ("aa", 0.0)
    ]
    docs_df = documents(spark, texts)
    identified_df = filter_identified_documents(docs_df, model)
    assert identified_df.columns == docs_df.columns and collect_sorted(
        identified_df, "doc_id"
    ) == [(6,)]


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = train_model(make_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, untrained_model, ["ka"]) == [("und", 0.0)]
    assert collect_sorted(
        filter_identified_documents(
            documents(spark, ["12", "ka", None]), untrained_model
        ),
        "doc_id",
    ) == [(1,)]


def test_max_entries_keeps_most_frequent_features_without_renormalizing(spark):
    counts_df = count_features(
        make_df(spark, [("a a a a b b b c c d d e", "aa")], LABELLED_SCHEMA)
    )
    word_log_freqs = collect_sorted(
        build_model_table(counts_df, max_entries=15).filter("size = 0"), "log_frequency"
    )
    assert [math.exp(value) for value, in word_log_freqs] == pytest.approx(
        [3 / 12, 4 / 12]
    )


@pytest.mark.parametrize("max_entries", [0, 300])
def test_scores_are_independent_of_max_entries(
    spark, training, as_if_huge, max_entries
):
    capped_model = train_model(
        make_df(spark, training, LABELLED_SCHEMA), max_entries=max_entries
    )
    vocabulary = sorted({word for text, _ in training for word in text.split()})
    texts = [
        *vocabulary,
        "KA, lo-mi!",
        "xqux xqux ka",
        "xüx 漢字 漢字",
        "nuez ng7ll",
        "kalokalokalo ez",
        None,
        "12",
    ]
    actual = [
        tuple(prediction)
        for _, prediction in collect_sorted(
            capped_model.identify_rows(documents(spark, texts), ["doc_id"])
        )
    ]
    expected = [reference_predict_language(training, text) for text in texts[:-2]] + [
        ("und", 0.0)
    ] * 2
    assert actual == [
        (lang, pytest.approx(score, abs=1e-5)) for lang, score in expected
    ]
    with pytest.raises(ValueError):
        capped_model.identify("text")


def test_rare_words_use_word_frequency_instead_of_ngram_backoff(spark):
    # A two-letter alphabet yields many words but few n-grams, so the in-memory table has all n-grams but only some words.
    rare_words = " ".join(map("".join, product("ab", repeat=9)))
    training = [
        (f"{rare_words} {'ab ' * 50}", "aa"),
        (f"ab bbbbbb {'aaaaaaaa ' * 50}", "bb"),
        ("bbbbb " * 50, "cc"),
    ]
    capped_model = train_model(
        make_df(spark, training, LABELLED_SCHEMA), max_entries=500
    )
    texts = [
        "aaaaaaaaa aaaaaaaaa",
        "bbbbbb",
        "bbbbbb",
        "ab",
        "abba abba bbbbbb",
        "漢字",
    ]
    docs_df = documents(spark, texts)
    actual = [
        tuple(prediction)
        for _, prediction in collect_sorted(
            capped_model.identify_rows(docs_df, ["doc_id"])
        )
    ]
    expected = [reference_predict_language(training, text) for text in texts]
    assert actual == [
        (lang, pytest.approx(score, abs=1e-5)) for lang, score in expected
    ]
    assert [lang for lang, _ in actual[:2]] == ["aa", "bb"]
    expected_ids = [
        (doc_id,) for doc_id, (_, score) in enumerate(expected) if score > 0.5
    ]
    assert (
        collect_sorted(filter_identified_documents(docs_df, capped_model), "doc_id")
        == expected_ids
    )


def test_filter_drops_unknown_languages_in_known_script_and_keeps_known_languages(
    spark,
):
    training = [
        (generate_text(lang, 5_000, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    # The sentences and the gibberish are synthetic test data.
    unknown_lang_texts = [
        "huomenna aamulla menemme junalla pohjoiseen katsomaan vanhaa puista kirkkoa järven rannalle",
        "kesho asubuhi tutakwenda sokoni kununua matunda mengi pamoja na mboga mbichi",
        "asdkj qwpeo zmxnc lkjhg poiuy mnbvc rtyui sdfgh kjhgf werty",
    ]
    known_lang_texts = [
        generate_text(n, n, syllables)
        for syllables in SYLLABLES.values()
        for n in (8, 40, 3_000)
    ] + ["schürschürschür"]
    identified_df = filter_identified_documents(
        documents(spark, known_lang_texts + unknown_lang_texts),
        train_model(make_df(spark, training, LABELLED_SCHEMA)),
    )
    assert collect_sorted(identified_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(known_lang_texts))
    ]
