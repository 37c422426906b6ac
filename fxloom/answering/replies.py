"""Answer questions: parse, compute, retrieve passages and format. Replies are templated and use only stored data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fxloom.answering.figures import (
    PAIR_MEASURES,
    answer_series,
    is_ranking,
    compute_requested_values,
)
from fxloom.answering.history import History
from fxloom.answering.intents import LABELS, QuestionReader
from fxloom.answering.passages import search_passages_semantic, search_passages_bm25
from fxloom.answering.rankings import compute_rankings
from fxloom.answering.wording import (
    build_entity_lookup,
    tag_questions,
    extract_tagged_values,
    normalize_text,
)
from fxloom.config import CONCEPTUAL_HITS, HYBRID_HITS
from fxloom.models.router import CONCEPTUAL, NUMERIC
from fxloom.operators.partitioning import lookup_join, spread
from fxloom.runtime import materialize, run_concurrently
from fxloom.search.context import CONCEPTUAL_SEPARATOR, HYBRID_SEPARATOR
from fxloom.search.encoders import Encoder
from fxloom.sources.lake import Lake, TableSpec

NO_QUESTION = "No question was understood."
NO_FIGURE = "no data"
NO_PASSAGE = "The documents do not explain that."

# Questions with the same normalized text share an ``answer_id``.
ANSWER_IDS = TableSpec("answers", "answer_ids", "question_id bigint, answer_id bigint")
ANSWER_ROWS = TableSpec(
    "answers",
    "answer_rows",
    "answer_id bigint, position bigint, currency string, value double",
)
ANSWER_POINTS = TableSpec(
    "answers",
    "answer_points",
    "answer_id bigint, currency string, period_start date, value double, n_days bigint",
)

_MEASURE_TITLES = {
    "rate": "Rate per US dollar",
    "cross_rate": "Cross rate",
    "mean_rate": "Mean rate per US dollar",
    "move": "Move of the rate in percent",
    "mean_change": "Mean daily change in percent",
    "volatility": "Daily volatility in percent",
    "worst_day": "Lowest daily change in percent",
    "best_day": "Highest daily change in percent",
    "correlation": "Correlation of daily changes",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Knowledge:
    """Source data for answers. Setting ``encoder`` enables semantic search; it must match the one used for ``chunks``."""

    rates: DataFrame
    currency_map: DataFrame
    chunks: DataFrame
    regimes: DataFrame | None = None
    encoder: Encoder | None = None


def tag_and_deduplicate_questions(
    questions: DataFrame, knowledge: Knowledge
) -> tuple[DataFrame, DataFrame]:
    """Return all questions with their ``answer_id`` and tagged ``line``, and the distinct questions keyed by that id."""
    normalized = questions.withColumn("text", normalize_text(coalesce("text", lit(""))))
    deduplicated = materialize(
        normalized.groupBy("text").agg(F.min("question_id").alias("question_id"))
    )
    entity_lookup = build_entity_lookup(
        knowledge.currency_map, knowledge.rates, knowledge.regimes
    )
    tagged = materialize(
        tag_questions(spread(deduplicated, "question_id"), entity_lookup)
    )
    answer_id_lookup = tagged.withColumnRenamed("question_id", "answer_id")
    return (
        materialize(lookup_join(normalized, answer_id_lookup, ["text"]).drop("text")),
        tagged,
    )


def _format_value(value: Column) -> Column:
    is_small = (value != 0) & (F.abs(value) < 0.01)
    return when(is_small, format_string("%.8f", value)).when(
        value.isNotNull(), format_string("%.4f", value)
    )


def _concat_phrase(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def _materialize_numeric_results(
    lake: Lake, requests: DataFrame, history: History
) -> DataFrame:
    """Write the answer detail tables and return each request's ``figure`` and formatted ``entries``."""
    numeric_requests = history.with_period(requests.dropna(subset="measure"))

    def overwrite_table(spec: TableSpec, df: DataFrame) -> None:
        lake.table(spec).replace(df.withColumnRenamed("question_id", "answer_id"))

    rankings, requested_values, _ = run_concurrently(
        lake.spark,
        [
            lambda: compute_rankings(numeric_requests.filter(is_ranking()), history),
            lambda: compute_requested_values(
                numeric_requests.filter(~is_ranking()), history
            ),
            lambda: overwrite_table(ANSWER_POINTS, answer_series(requests, history)),
        ],
    )
    answer_rows = materialize(
        requested_values.unionByName(rankings, allowMissingColumns=True)
    )
    overwrite_table(ANSWER_ROWS, answer_rows)

    start = col("first_day")
    end = col("last_day")
    value = col("value")
    period_text = when(start == end, _concat_phrase("on ", end)).otherwise(
        _concat_phrase("from ", start, " to ", end)
    )
    value_text = coalesce(_format_value(value), lit(f"has {NO_FIGURE}"))
    entry = concat_ws(
        " ", concat_ws("/", "currency", "other"), value_text, period_text
    ).alias("entry")
    return answer_rows.groupBy("question_id").agg(
        F.max(when(col("position") == 1, coalesce("extreme", value))).alias("figure"),
        array_join(
            sort_array(collect_list(struct("position", entry)))["entry"], ", "
        ).alias("entries"),
    )


def _retrieve_passages(requests: DataFrame, knowledge: Knowledge) -> DataFrame:
    """Return each request's top ``passages`` by rank, searching on its topic terms and its currencies' countries."""
    topic_text = normalize_text(regexp_replace("topic", r" #\S+", "")).alias("wording")
    codes = array_union(extract_tagged_values("topic", "@"), "currencies").alias(
        "codes"
    )
    request_topics = requests.dropna(subset="topic").select(
        "question_id", struct(topic_text, codes).alias("topic")
    )
    distinct_topics = materialize(
        request_topics.groupBy("topic").agg(F.min("question_id").alias("question_id"))
    )
    topic_currencies = distinct_topics.select(
        "question_id", explode("topic.codes").alias("currency")
    )
    with_country = lookup_join(
        topic_currencies,
        knowledge.currency_map.select("currency", "country"),
        ["currency"],
    )
    countries = with_country.groupBy("question_id").agg(
        sort_array(collect_list("country")).alias("countries")
    )
    query_text = concat_ws(" ", "topic.wording", "countries").alias("text")
    queries = distinct_topics.join(countries, "question_id", "left").select(
        "question_id", query_text
    )
    if knowledge.encoder is None:
        hits = search_passages_bm25(queries, knowledge.chunks, CONCEPTUAL_HITS)
    else:
        hits = search_passages_semantic(
            queries, knowledge.chunks, CONCEPTUAL_HITS, knowledge.encoder
        )
    sorted_hits = sort_array(
        collect_list(struct("hit_rank", "score", "source", "text"))
    )
    passages = hits.groupBy("question_id").agg(sorted_hits.alias("passages"))
    passages_by_topic = materialize(
        distinct_topics.join(passages, "question_id").drop("question_id")
    )
    return lookup_join(request_topics, passages_by_topic, ["topic"]).drop("topic")


def _format_reply() -> Column:
    """Build the reply text: numeric results with currencies and period, then passages, then unrecognized terms."""
    route = col("route")
    passages = col("passages")
    heading = concat_ws(
        " ",
        create_map(*(lit(part) for entry in _MEASURE_TITLES.items() for part in entry))[
            col("measure")
        ],
        _concat_phrase("(", col("side"), " first)"),
        _concat_phrase("in the regime ", col("regime")),
        _concat_phrase("from ", col("first_date")),
        _concat_phrase("up to ", col("last_date")),
        _concat_phrase("over the last ", col("last_days"), " days"),
    )
    citations = transform(
        passages, lambda hit: _concat_phrase("[", hit["source"], "] ", hit["text"])
    )
    conceptual_text, hybrid_text = (
        array_join(citations, sep) for sep in (CONCEPTUAL_SEPARATOR, HYBRID_SEPARATOR)
    )
    numeric_text = concat_ws(
        " ",
        _concat_phrase(heading, ": ", coalesce("entries", lit(NO_FIGURE)), "."),
        when(
            col("measure").isin(*PAIR_MEASURES) & (size("currencies") < 2),
            "Name a second currency.",
        ),
        when(
            isnotnull("figure"),
            _concat_phrase("The series is charted by ", col("grain"), "."),
        ),
    )
    return concat_ws(
        "\n\n",
        when(route != CONCEPTUAL, numeric_text),
        when(
            (route != NUMERIC) & ~(get(passages, 0)["score"] > 0).eqNullSafe(True),
            NO_PASSAGE,
        ),
        when(route == CONCEPTUAL, conceptual_text).otherwise(hybrid_text),
        when(col("text") == "", NO_QUESTION),
        when(
            size("unknown") > 0,
            _concat_phrase("Not understood: ", array_join("unknown", ", "), "."),
        ),
    )


def answer_questions(
    lake: Lake,
    questions: DataFrame,
    distinct_questions: DataFrame,
    reader: QuestionReader,
    knowledge: Knowledge,
) -> DataFrame:
    """Return one row per question with its labels, main ``figure``, ``reply`` and ``sources``.

    Expects the two DataFrames returned by ``tag_and_deduplicate_questions``. Numeric questions get computed values,
    conceptual questions get the top passages with their source files, and hybrid questions get both. Full
    comparisons and rankings are written to ``ANSWER_ROWS`` in the lake, and full time series to ``ANSWER_POINTS``.
    Each answer is computed once and shared by duplicate questions.
    """
    requests, history, _ = run_concurrently(
        lake.spark,
        [
            lambda: materialize(reader.read(distinct_questions)),
            lambda: History.of(knowledge.rates, knowledge.regimes),
            lambda: lake.table(ANSWER_IDS).replace(questions),
        ],
    )
    numeric_results, passages = run_concurrently(
        lake.spark,
        [
            lambda: _materialize_numeric_results(lake, requests, history),
            lambda: _retrieve_passages(requests, knowledge),
        ],
    )
    log.info("the rows behind the answers are under %s/answers", lake.root)
    n_passages = when(col("route") == CONCEPTUAL, CONCEPTUAL_HITS).otherwise(
        HYBRID_HITS
    )
    answers = (
        requests.join(distinct_questions.select("question_id", "text"), "question_id")
        .join(numeric_results, "question_id", "left")
        .join(passages, "question_id", "left")
        .withColumn("passages", F.slice("passages", 1, n_passages))
        .withColumns(
            {"reply": _format_reply(), "sources": coalesce("passages.source", array())}
        )
        .select(
            col("question_id").alias("answer_id"), *LABELS, "figure", "reply", "sources"
        )
    )
    return lookup_join(lake.read(ANSWER_IDS), materialize(answers), ["answer_id"]).drop(
        "answer_id"
    )
