"""Bag-of-words classifier for short texts."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    element_at,
    expr,
    lit,
)

from fxloom.runtime import materialize_with_metric
from fxloom.sources.folders import Folder

_NUM_HASH_FEATURES = 1 << 13
_ITERATIONS = 30


def _add_hashed_features(df: DataFrame) -> DataFrame:
    """Hash the unigrams, bigrams and bucketed length of ``_words``. Length helps identify two-part questions."""
    bigrams = "transform(_words, (word, i) -> concat(word, ' ', coalesce(get(_words, i + 1), '')))"
    length_bucket = "concat('#', least(size(_words), 24) div 2)"
    tokenized = df.withColumn(
        "_tokens", expr(f"concat(_words, {bigrams}, array({length_bucket}))")
    )
    hasher = HashingTF(
        inputCol="_tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hasher.transform(tokenized)


@dataclass(frozen=True)
class WordClassifier:
    """Logistic regression on hashed unigrams and bigrams. ``model`` is None if there is only one label."""

    labels: tuple[str, ...]
    model: LogisticRegressionModel | None = None

    @classmethod
    def train(
        cls, df: DataFrame, tokens: Column, label: Column, default_label: str
    ) -> "WordClassifier":
        """Train on all labelled rows, using duplicate counts as sample weights. ``label`` must be low-cardinality."""
        labelled = df.select(tokens.alias("_words"), label.alias("name")).dropna()
        examples, labels = materialize_with_metric(
            labelled.groupBy("_words", "name").count(), collect_set("name")
        )
        labels = sorted(labels or [default_label])
        if len(labels) == 1:
            return cls(tuple(labels))
        indexed = examples.withColumn(
            "label", (array_position(lit(labels), col("name")) - 1).cast("double")
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=1e-4,
            standardization=False,
            maxIter=_ITERATIONS,
        )
        return cls(
            tuple(labels),
            estimator.fit(_add_hashed_features(indexed))
            .setRawPredictionCol("")
            .setPredictionCol(""),
        )

    def with_chances(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of class probabilities in ``labels`` order."""
        if self.model is None:
            return df.withColumn(output_col, array(lit(1.0)))
        scored = self.model.transform(
            _add_hashed_features(df.withColumn("_words", tokens))
        )
        return scored.select(
            *df.columns, vector_to_array("probability").alias(output_col)
        )

    def chance_of(self, label: str, prob_col: str) -> Column:
        return (
            col(prob_col)[self.labels.index(label)]
            if label in self.labels
            else lit(0.0)
        )

    def likeliest(self, prob_col: str) -> Column:
        return element_at(
            lit(list(self.labels)),
            array_position(prob_col, array_max(prob_col)).cast("int"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).publish_text("labels.json", json.dumps(self.labels))
        if self.model is not None:
            self.model.save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordClassifier":
        labels = tuple(json.loads(Folder(spark, path).read_text("labels.json")))
        return cls(
            labels,
            LogisticRegressionModel.load(f"{path}/model") if len(labels) > 1 else None,
        )
