import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxloom.llm.arrays import Ragged
from fxloom.llm.components import connected_components
from fxloom.llm.jaccard import JaccardJoin
from fxloom.llm.partenum import PartEnum
from fxloom.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def shingles(text: str | None, width: int = 5) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def reference_component_labels(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str]:
    """Build a corpus of exact and near duplicates, a similarity chain, templated texts and threshold boundary cases."""
    base_text = generate_text("base", 120)
    chain_words = generate_text("long", 400).split()
    texts = [base_text] * 20 + [base_text.upper().replace(" ", "\n ")]
    texts += [edited(base_text, seed, seed % 5) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text('template', 60)} {generate_text(seed, seed % 20)}"
        for seed in range(50)
    ]
    texts += [
        generate_text(f"edge{size}", 4 + n)
        for size in (4, 32, 48, 108)
        for n in (size, size * 5 // 4)
    ]
    texts += [
        generate_text(f"over{size}", 4 + n)
        for size in (4, 32, 48, 108)
        for n in (size, size * 5 // 4 + 1)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b",
        "b a",
        "é",
        "É",
        *(generate_text(seed, 80) for seed in range(100, 130)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@given(
    st.lists(st.text("abAB é\t\n\x0b\x1c\xa0", max_size=30), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(19, 20), Fraction(1)]
)
@pytest.mark.parametrize("crowded", [False, True])
def test_sets_at_threshold_share_required_number_of_signatures(threshold, crowded):
    rng = np.random.default_rng(0)
    scheme = PartEnum(threshold)
    for overlap in [*range(1, 200), 5_000] * 3:
        n_differences = int(overlap / threshold) - overlap
        shared_tokens = rng.integers(1, 2**40 if crowded else 2**64, overlap, np.uint64)
        exclusive_tokens = np.split(
            rng.integers(1, 2**64, n_differences, np.uint64),
            [rng.integers(n_differences + 1)],
        )
        sets = [np.concatenate((shared_tokens, tokens)) for tokens in exclusive_tokens]
        result = scheme.sign(
            Ragged.of_lengths(np.concatenate(sets), [len(row) for row in sets])
        )
        bands = list(zip(result.sets, map(set, result.signatures), result.needed))
        assert any(
            a != b and len(x & y) >= max(m, n)
            for (a, x, m), (b, y, n) in combinations(bands, 2)
        )


def test_components_match_brute_force_on_large_input_code_paths(spark, as_if_huge):
    texts = make_near_duplicate_corpus()
    sets = [shingles(text) for text in texts]
    all_edges = brute_force_similar_pairs(sets, Fraction(4, 5))
    result = JaccardJoin().run(documents(spark, texts))
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    components = reference_component_labels(len(sets), all_edges)
    assert collect_sorted(result.documents) == list(
        zip(range(len(sets)), map(len, sets), canonical_ids, components)
    )
    actual_edges = collect_sorted(result.links, "id_a", "id_b")
    assert (
        set(actual_edges) <= set(all_edges) and len(actual_edges) < len(all_edges) / 2
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_join_matches_brute_force_for_small_sets_and_vocabulary(spark, every_link):
    rng = random.Random(5)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 9)))
        for _ in range(250)
    ]
    sets = [shingles(text, 1) for text in texts]
    all_edges = brute_force_similar_pairs(sets, Fraction(3, 5))
    result = JaccardJoin(0.6, width=1).run(
        documents(spark, texts), every_link=every_link
    )
    assert collect_sorted(result.documents, "id", "component_id") == list(
        enumerate(reference_component_labels(len(sets), all_edges))
    )
    if every_link:
        canonical_edges = [
            (a, b)
            for a, b in all_edges
            if (sets.index(sets[a]), sets.index(sets[b])) == (a, b)
        ]
        assert collect_sorted(result.links) == [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in canonical_edges
        ]


def test_finds_components_of_path_and_star_graphs_across_partitions(spark, as_if_huge):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((499, leaf) for leaf in range(300, 499)),
        (7, 7),
        (499, 300),
    ]
    components = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), len(edges)
    )
    assert collect_sorted(components.rows) == [
        (n, 0 if n < 300 else 300) for n in range(1, 500) if n != 300
    ]


def test_deduplicates_to_one_row_per_component(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (-3, f"{text} more"),
        (-3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (8, None),
        (9, "x"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA))
    deduplicated_df = JaccardJoin().keep_one_per_component(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(-3,), (7,), (8,), (9,)]
