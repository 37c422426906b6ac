import pytest
from pyspark.sql.functions import col

from fxloom.llm.fingerprints import (
    ScaledSketch,
    sketch_to_hex,
    sketch_from_hex,
    resemblance,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted

SKETCH = ScaledSketch()


def compare_sketches(spark, pairs, compare_fn, sketch=SKETCH) -> list:
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", sketch.of("a").alias("a"), sketch.of("b").alias("b")
    )
    return [
        value
        for _, value in collect_sorted(sketches_df.select("n", compare_fn("a", "b")))
    ]


def test_sketch_keeps_hashes_up_to_threshold_or_falls_back_to_min_hash(
    spark, as_if_huge
):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, n) for n in range(1, 60)),
            generate_text(0, 5_000),
        ],
    )
    sketches_df = docs_df.select(
        ScaledSketch(scale=1).of("text").alias("full"), SKETCH.of("text").alias("kept")
    )
    for all_hashes, sampled, decoded in sketches_df.withColumn(
        "reread", sketch_from_hex(sketch_to_hex("kept"))
    ).collect():
        assert (
            sampled
            == decoded
            == (
                [value for value in all_hashes if value <= SKETCH.threshold]
                or all_hashes[:1]
            )
        )


def test_containment_detects_excerpt_despite_low_resemblance(spark):
    paragraph = generate_text("paragraph", 2_000)
    unrelated = generate_text("other", 2_000)
    book = generate_text("book", 200_000)
    pairs = [
        (paragraph, f"{book} {paragraph}"),
        (f"{paragraph} {unrelated}", f"{book} {paragraph}"),
        (unrelated, book),
        (None, book),
    ]
    assert compare_sketches(spark, pairs, SKETCH.containment) == [
        1.0,
        pytest.approx(0.5, abs=0.07),
        pytest.approx(0, abs=0.01),
        None,
    ]
    assert compare_sketches(spark, pairs[:1], resemblance) == [
        pytest.approx(0.01, abs=0.003)
    ]


def test_short_and_empty_texts_match_only_when_equal_after_normalization(spark):
    pairs = [("one two", "One  two"), ("one two", "two one"), (None, ""), (None, "one")]
    assert compare_sketches(spark, pairs, resemblance) == [1.0, 0.0, 1.0, 0.0]


def test_merged_sketches_equal_the_sketch_of_the_union(spark):
    unigram_sketch = ScaledSketch(width=1)
    pairs = [(generate_text(n, n), generate_text(-n, 2 * n)) for n in range(40)]
    union_sketches = compare_sketches(
        spark,
        [(f"{a} {b}", "") for a, b in pairs],
        lambda union_col, _: col(union_col),
        unigram_sketch,
    )
    assert (
        compare_sketches(spark, pairs, unigram_sketch.merge, unigram_sketch)
        == union_sketches
    )


def test_estimates_document_containment_in_corpus(spark, as_if_huge):
    corpus_sketch = SKETCH.collection(
        documents(
            spark,
            [generate_text(1, 900), generate_text(2, 900), generate_text(2, 900), None],
        )
    )
    containment_df = SKETCH.contained_in(
        documents(
            spark,
            [
                generate_text(1, 300),
                f"{generate_text(2, 900)} {generate_text(3, 900)}",
                None,
            ],
        ),
        corpus_sketch,
    )
    assert collect_sorted(containment_df, "doc_id", "containment") == [
        (0, 1.0),
        (1, pytest.approx(0.5, abs=0.1)),
        (2, None),
    ]
