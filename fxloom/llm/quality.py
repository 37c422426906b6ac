"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its features, and it is preferred to another document with probability
``sigmoid(strength - other strength)``. Preferences only define a ranking, so the filtering threshold is calibrated
separately, as a quantile of the strengths across the whole corpus.

Throughout this module, ``features_df`` is the output of ``measure``, with columns ``id`` and ``features``.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
    zip_with,
)

from fxloom.llm.quality_features import FEATURES, text_features
from fxloom.runtime import materialize

MAX_LABELLED_PER_CLASS = 10_000
MAX_PAIRS = 50_000

_PAIRS_PER_DOCUMENT = 4
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 100
# Strengths are counted in fixed histogram bins, which makes quantiles independent of partitioning.
_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 200


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per entry of ``FEATURES`` and a minimum strength for keeping a document."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def strength(self, features: Column) -> Column:
        return sum(
            features[index] * weight for index, weight in enumerate(self.weights)
        )

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a document at the threshold; 0.5 or more means keep."""
        return 1 / (1 + exp(self.threshold - self.strength(features)))


def measure(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Extract and materialize document features so that later steps do not re-read the text."""
    return materialize(
        docs_df.select(
            col(id_column).alias("id"), text_features(text_column).alias("features")
        )
    )


def preferences_from_labels(
    features_df: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_LABELLED_PER_CLASS,
) -> DataFrame:
    """Build pairs of ids in which the ``winner`` has ``label`` 1 and the ``loser`` has label 0.

    Samples up to ``max_per_class`` documents per class by a hash of their features. Each majority-class document is
    paired with a few minority-class documents, so the pair count grows linearly rather than quadratically.
    """
    labelled_df = features_df.join(labels, "id").select(
        "id", "label", xxhash64("features").alias("draw")
    )

    def sample_class(label: int) -> DataFrame:
        class_df = (
            labelled_df.filter(col("label") == label)
            .orderBy("draw", "id")
            .limit(max_per_class)
        )
        return class_df.withColumn(
            "seat",
            row_number().over(Window.partitionBy("label").orderBy("draw", "id")) - 1,
        )

    sampled_df = materialize(sample_class(1).unionByName(sample_class(0)))
    class_sizes = {0: 1, 1: 1} | dict(sampled_df.groupBy("label").count().collect())
    majority_label, minority_label = sorted(
        class_sizes, key=class_sizes.get, reverse=True
    )
    join_keys = [
        pmod(col("seat") * _PAIRS_PER_DOCUMENT + i, lit(class_sizes[minority_label]))
        for i in range(_PAIRS_PER_DOCUMENT)
    ]
    majority_df = sampled_df.filter(col("label") == majority_label).select(
        "id", explode(array(*join_keys)).alias("seat")
    )
    minority_df = sampled_df.filter(col("label") == minority_label).select(
        col("id").alias("rival"), "seat"
    )
    columns = ("winner", "loser") if majority_label == 1 else ("loser", "winner")
    return (
        majority_df.join(broadcast(minority_df), "seat")
        .select("id", "rival")
        .toDF(*columns)
        .select("winner", "loser")
    )


def fit(
    features_df: DataFrame, preferences_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit weights to pairs of ``winner`` and ``loser`` ids, using logistic loss on their feature differences.

    Samples at most ``max_pairs`` pairs by hash. Duplicate pairs count once per occurrence, and pairs with a null
    or unknown id are ignored. If no pairs remain, all weights are 0.
    """
    sample_key = xxhash64("winner", "loser")
    pairs_df = materialize(
        preferences_df.select("winner", "loser")
        .dropna()
        .orderBy(sample_key)
        .limit(max_pairs)
    )
    ids_df = pairs_df.select(explode(array("winner", "loser")).alias("id"))
    lookup_df = (
        features_df.join(broadcast(ids_df), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("features"))
    )
    joined_df = pairs_df.join(lookup_df.toDF("winner", "won"), "winner").join(
        lookup_df.toDF("loser", "lost"), "loser"
    )
    differences = joined_df.select(
        zip_with("won", "lost", lambda winner, loser: winner - loser)
    ).toArrow()[0]
    matrix = (
        differences.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURES))
    )
    return QualityModel(tuple(_minimise_loss(matrix[np.lexsort(matrix.T)]).tolist()))


def _minimise_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-difference . weights))`` plus a ridge penalty with damped Newton steps."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    scale = np.sqrt(np.mean(differences**2, axis=0))
    scale[scale == 0] = 1
    scaled = differences / scale

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).mean()
            + _RIDGE_PENALTY / 2 * candidate @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _RIDGE_PENALTY * weights - scaled.T @ error_prob / n_pairs
        hessian = (
            scaled.T * (error_prob * (1 - error_prob))
        ) @ scaled / n_pairs + _RIDGE_PENALTY * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights / scale


def calibrate(
    model: QualityModel,
    features_df: DataFrame,
    *,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Return the model with its threshold set to the ``drop_share`` quantile of all document strengths.

    If ``labels`` is given instead, the share is estimated. Labelled documents may not be representative, so a cutoff
    is placed with as many labelled documents below it as have label 0, and the share of the corpus below that cutoff
    is used. Documents whose strengths round to the same 1/256 fall on the same side of the threshold.
    """
    if (drop_share is None) == (labels is None):
        raise ValueError("give either the share to drop or labels to estimate it from")
    df = (
        features_df.withColumn("label", lit(None))
        if labels is None
        else features_df.join(labels, "id", "left")
    )
    strength = model.strength(col("features"))
    clipped = greatest(least(strength, lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    histogram_df = df.groupBy(F.round(clipped * _STEPS_PER_UNIT).alias("step")).agg(
        count("*"), count("label"), count_if(col("label") == 0)
    )
    bins, n_docs, n_labelled, n_negative = (
        column.to_numpy() for column in histogram_df.toArrow().sort_by("step").columns
    )
    if labels is not None:
        cutoff = (
            _histogram_quantile(bins, n_labelled, n_negative.sum() / n_labelled.sum())
            if n_negative.any()
            else -np.inf
        )
        drop_share = n_docs[bins < cutoff].sum() / max(n_docs.sum(), 1)
    return replace(
        model, threshold=_histogram_quantile(bins, n_docs, drop_share) / _STEPS_PER_UNIT
    )


def _histogram_quantile(bins: np.ndarray, counts: np.ndarray, quantile: float) -> float:
    """Return the midpoint between non-empty bins whose cumulative share of the counts is closest to ``quantile``."""
    bins = bins[counts > 0]
    counts = counts[counts > 0]
    if not len(bins):
        return 0.0
    edges = np.concatenate(([bins[0] - 1], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 1]))
    cumulative_counts = np.concatenate(([0], np.cumsum(counts)))
    return float(
        edges[np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()]
    )


def fit_to_labels(
    features_df: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_LABELLED_PER_CLASS,
) -> QualityModel:
    """Fit and calibrate a model from ``id`` and ``label``, where 1 means high quality and 0 means low quality.

    Other labels are ignored, and an id with both labels is treated as 0. If only one class is present, there is
    nothing to rank and every document is assigned that class. With no labels, all documents are kept.
    """
    labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    preferences_df = preferences_from_labels(features_df, labels, max_per_class)
    return calibrate(
        fit(features_df, preferences_df, _PAIRS_PER_DOCUMENT * max_per_class),
        features_df,
        labels=labels,
    )
