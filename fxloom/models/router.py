"""Classify chat questions as numeric, conceptual or hybrid for routing."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, size, when

from fxloom.functions.text import terms
from fxloom.models.words import WordClassifier
from fxloom.sources.folders import Folder
from fxloom.sources.lake import Lake

NUMERIC, CONCEPTUAL, HYBRID = ROUTES = ("numeric", "conceptual", "hybrid")


def _router_model_folder(lake: Lake) -> Folder:
    return Folder(lake.spark, f"{lake.root}/models/question_router")


def _words_or_terms(tokens: Column | None) -> Column:
    return terms("text") if tokens is None else tokens


@dataclass(frozen=True)
class QuestionRouter:
    """Routes questions by tokenized ``text``, or by ``tokens`` if given. Always predicts numeric when untrained."""

    classifier: WordClassifier = WordClassifier((NUMERIC,))

    @classmethod
    def train(
        cls, questions: DataFrame, tokens: Column | None = None
    ) -> "QuestionRouter":
        """Train on the questions that have a valid ``route`` label."""
        label = when(col("route").isin(*ROUTES), col("route"))
        return cls(
            WordClassifier.train(questions, _words_or_terms(tokens), label, NUMERIC)
        )

    def route(self, questions: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Add ``predicted_route``, defaulting to numeric if there are no tokens or no probability exceeds 0.5."""
        tokens = _words_or_terms(tokens)
        scored = self.classifier.with_chances(questions, tokens, "_chances")
        is_confident = (size(tokens) > 0) & (array_max("_chances") > 0.5)
        prediction = when(
            is_confident, self.classifier.likeliest("_chances")
        ).otherwise(NUMERIC)
        return scored.select(*questions.columns, prediction.alias("predicted_route"))

    def save(self, lake: Lake) -> None:
        """Save the router to the lake as a new model version."""
        _router_model_folder(lake).publish_next(
            partial(self.classifier.save, lake.spark)
        )

    @classmethod
    def load(cls, lake: Lake) -> "QuestionRouter":
        model_folder = _router_model_folder(lake)
        versions = model_folder.names()
        return (
            cls(WordClassifier.load(lake.spark, f"{model_folder.path}/{versions[-1]}"))
            if versions
            else cls()
        )
