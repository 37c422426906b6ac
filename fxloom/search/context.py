"""Build the answer-generation context from ranked search hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr

from fxloom.config import ANCHOR_CURRENCY, HYBRID_HITS
from fxloom.functions.parsing import normalize_currency_code
from fxloom.operators.changes import get_latest_rates, filter_usable_rates
from fxloom.operators.partitioning import lookup_join, filter_by_keys
from fxloom.search.exact import cosine_top_k

# Separator between context passages for each route.
CONCEPTUAL_SEPARATOR = "\n\n---\n"
HYBRID_SEPARATOR = "\n"


def cited_sources() -> Column:
    """Aggregate the distinct sources of a question's hits into a sorted, comma-separated string."""
    return expr("array_join(sort_array(collect_set(source)), ', ')")


def assemble_context(
    hits: DataFrame, separator: str = CONCEPTUAL_SEPARATOR
) -> DataFrame:
    """Return each question's ``context`` (its hits in rank order, prefixed with their source) and ``sources``."""
    passages = expr(
        "sort_array(collect_list(struct(hit_rank, concat('[', source, '] ', text) as passage))).passage"
    )
    context = array_join(passages, separator).alias("context")
    return hits.groupBy("question_id").agg(context, cited_sources().alias("sources"))


def hybrid_context(
    questions: DataFrame, chunks: DataFrame, rates: DataFrame, k: int = HYBRID_HITS
) -> DataFrame:
    """Left-join each question to its currency's latest rate and its top-k passages; either may be null."""
    question_currencies = questions.select(
        "question_id",
        normalize_currency_code("currency", ANCHOR_CURRENCY).alias("currency"),
    )
    latest_rates = get_latest_rates(
        filter_by_keys(
            filter_usable_rates(rates),
            question_currencies.select("currency").distinct(),
        )
    )
    question_rates = lookup_join(
        question_currencies, latest_rates, ["currency"], "left"
    )
    contexts = assemble_context(cosine_top_k(questions, chunks, k), HYBRID_SEPARATOR)
    return question_rates.join(contexts.drop("sources"), "question_id", "left")
