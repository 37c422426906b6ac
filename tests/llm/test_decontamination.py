import random
import re

import pytest

from fxloom.llm.decontamination import Decontaminator
from fxloom.llm.inputs import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        for start in range(max(len(item) - window + 1, 1)):
            item_ids_by_ngram.setdefault(item[start : start + window], set()).add(
                item_id
            )
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(doc_words) - size + 1):
            if doc_words[start : start + size] in item_ids_by_ngram:
                hit_positions |= set(range(start, start + size))
                matched_ids |= item_ids_by_ngram[doc_words[start : start + size]]
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def assert_equals_brute_force(spark, texts, items, window=13):
    results = collect_sorted(
        Decontaminator(window).scan(
            documents(spark, texts), make_df(spark, items, SCHEMAS["benchmark"])
        )
    )
    assert len(results) == len(texts)
    for text, (_, n_words, n_hit, item_ids, spans, contaminated) in zip(texts, results):
        positions = [position for start, end in spans for position in range(start, end)]
        assert (
            n_words,
            positions,
            item_ids,
            contaminated,
        ) == brute_force_contamination(text, items, window) and n_hit == len(positions)


def test_scan_matches_brute_force_for_varied_passage_lengths_and_short_items(
    spark, as_if_huge
):
    item = generate_text("item", 40).split()
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[20:])),
        (9, "Ünï çÖdé"),
        (3, None),
        (4, "--"),
        (None, generate_text("nameless", 13)),
    ]
    items += [
        (100 + size, f"q{size} {generate_text(f'short{size}', size - 1)}")
        for size in range(1, 14)
    ] + items[:1]
    texts = [
        f"{generate_text(n, n % 7)} {', '.join(item[n % 11 :][:n]).upper()}! {generate_text(-n, n % 5)}"
        for n in range(8, 40)
    ]
    texts += [
        f"{generate_text(n, n % 3)} {text}" for n, (_, text) in enumerate(items) if text
    ] + [text[:-1] for _, text in items[6:]]
    texts += [
        f"{'x ' * n}{' '.join(item[:13])}" for n in (247, 248, 100_000)
    ] + EDGE_CASE_TEXTS
    assert_equals_brute_force(spark, texts, items)


@pytest.mark.parametrize("window", [6, 13])
def test_scan_handles_hash_ties_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices("aaab", k=n_words))

    items = [
        (n, generate_repetitive_text(rng.randint(window - 2, 30))) for n in range(12)
    ] + [(20, "a " * 20), (21, "a b " * 9)]
    assert_equals_brute_force(
        spark,
        [generate_repetitive_text(n % 70) for n in range(200)]
        + ["a " * 300, "b a " * 40],
        items,
        window,
    )


def test_drops_only_contaminated_and_null_id_rows(spark):
    item = generate_text("item", 20)
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [(1, item), (1, item), (2, "clean"), (2, "clean"), (3, None), (None, item)],
            TEXTS_SCHEMA,
        )
    )
    clean_df = Decontaminator().keep_clean(
        docs_df, make_df(spark, [(1, item)], SCHEMAS["benchmark"])
    )
    assert clean_df.columns == docs_df.columns and collect_sorted(
        clean_df, "doc_id"
    ) == [(2,), (2,), (3,)]
    assert (
        Decontaminator()
        .keep_clean(docs_df, make_df(spark, [], SCHEMAS["benchmark"]))
        .count()
        == 5
    )
