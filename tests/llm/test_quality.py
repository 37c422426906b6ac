import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fxloom.llm import quality
from fxloom.llm.quality_features import FEATURES
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted

FEATURES_SCHEMA = "id bigint, features array<float>"
LABELS_SCHEMA = "id bigint, label int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: all caps, a pipe-separated menu or a repeated phrase."""
    words = generate_text(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 30)][
        seed % 3
    ]


def collect_scores(features_df, model) -> list[float]:
    return [
        score
        for _, score in collect_sorted(
            features_df.select("id", model.score(col("features")))
        )
    ]


def make_single_feature_df(spark, values):
    return make_df(
        spark,
        [(n, [value] + [0.0] * (len(FEATURES) - 1)) for n, value in enumerate(values)],
        FEATURES_SCHEMA,
    )


def test_extracts_features_from_short_text(spark):
    (_, features), (_, null_features), (_, empty_features) = collect_sorted(
        quality.measure(documents(spark, ["Go go 7!\nGo go 7!", None, ""]))
    )
    features_by_name = dict(zip(FEATURES, features))
    expected = {
        "upper_share": 2 / 17,
        "digit_share": 2 / 17,
        "stutter_share": 2 / 6,
        "repeated_2_gram_share": 2 / 5,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert (
        features_by_name["repeated_line_share"],
        features_by_name["short_word_share"],
        null_features,
    ) == (0.5, 1.0, empty_features)


def test_classifies_held_out_documents_despite_label_shift(spark, as_if_huge):
    is_good = [seed % 2 == 0 if seed < 60 else seed % 5 != 0 for seed in range(180)]
    texts = [
        (
            f"{generate_text(seed, 30 + seed)}."
            if good
            else generate_low_quality_text(seed)
        )
        for seed, good in enumerate(is_good)
    ]
    labels = [
        *((n, int(good)) for n, good in enumerate(is_good[:60])),
        (0, 1),
        (61, None),
        (None, 0),
        (999, 1),
        (62, 7),
    ]
    features_df = quality.measure(documents(spark, texts + EDGE_CASE_TEXTS))
    scores = collect_scores(
        features_df,
        quality.fit_to_labels(
            features_df, make_df(spark, labels, LABELS_SCHEMA), max_per_class=25
        ),
    )
    assert [score >= 0.5 for score in scores[:180]] == is_good
    assert len(scores) == 180 + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )


def test_fit_recovers_weights_from_noisy_pairwise_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES)) / 3
    a, b = rng.integers(300, size=(2, 20_000))
    a_wins = rng.random(20_000) < 1 / (
        1 + np.exp((features[b] - features[a]) @ weights)
    )
    pairs = [
        *zip(np.where(a_wins, a, b).tolist(), np.where(a_wins, b, a).tolist()),
        (None, 1),
        (1, 999),
    ]
    model = quality.fit(
        make_df(spark, list(enumerate(features.tolist())), FEATURES_SCHEMA),
        make_df(spark, pairs, "winner long, loser long"),
    )
    assert model.weights == pytest.approx(weights, abs=0.06)


@pytest.mark.parametrize(
    "share, n_dropped", [(0.0, 0), (0.2, 2), (0.3, 2), (0.5, 6), (1.0, 10)]
)
def test_calibrates_threshold_to_quantile_without_splitting_ties(
    spark, share, n_dropped
):
    values = [1.0, 2.0, 3.0, 3.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    features_df = make_single_feature_df(spark, random.Random(0).sample(values, 10))
    model = quality.calibrate(
        quality.QualityModel((1.0,)), features_df, drop_share=share
    )
    assert sum(score < 0.5 for score in collect_scores(features_df, model)) == n_dropped


@pytest.mark.parametrize(
    "labels, kept", [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_predicts_constant_class_with_empty_or_single_class_labels(spark, labels, kept):
    features_df = make_single_feature_df(spark, [1.0, 2.0])
    model = quality.fit_to_labels(features_df, make_df(spark, labels, LABELS_SCHEMA))
    assert [score >= 0.5 for score in collect_scores(features_df, model)] == [
        kept,
        kept,
    ]
