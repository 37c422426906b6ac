"""Jobs that route and answer logged chat questions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fxloom.answering import figures
from fxloom.answering.history import History
from fxloom.answering.intents import LABELS, QuestionReader
from fxloom.answering.replies import (
    Knowledge,
    answer_questions,
    tag_and_deduplicate_questions,
)
from fxloom.functions.dates import date_literal
from fxloom.models.router import QuestionRouter
from fxloom.operators.partitioning import spread
from fxloom.plans.knowledge import embed_with_cache, get_vector_store
from fxloom.queries import shared_sql as sql
from fxloom.runtime import materialize
from fxloom.search.encoders import get_hosted_encoder
from fxloom.sources.inputs import read_table, read_tables
from fxloom.sources.lake import Lake

HOLD_OUT_FROM = date(2025, 12, 15)


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the question log and drop duplicate rows."""
    return spread(
        read_table(spark, data_dir, "chat_questions"), "question_id"
    ).distinct()


def question_router(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train the router on labelled questions asked before ``hold_out_from``, save it and route all questions."""
    is_held_out = col("asked_at").cast("date") >= date_literal(hold_out_from)
    questions = _read_questions(spark, data_dir).withColumn("held_out", is_held_out)
    router = QuestionRouter.train(questions.filter("not held_out"))
    router.save(Lake.scratch(spark))
    return router.route(questions.select("question_id", "held_out", "text")).drop(
        "text"
    )


def question_answering_batch(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each question's intent, compute its metrics, retrieve relevant passages and generate a reply.

    The intent model is trained on labelled questions asked before ``hold_out_from`` and uses only the text at
    inference time. A reviewed question takes precedence over a logged question with the same ID.
    """
    table_names = (
        "reviewed_questions",
        "daily_rates",
        "currency_map",
        "chunk_index",
        "regime_ranges",
    )
    reviewed, rates, currency_map, chunks, regimes = read_tables(
        spark, data_dir, *table_names
    )
    unreviewed = _read_questions(spark, data_dir).join(
        reviewed, "question_id", "left_anti"
    )
    encoder = get_hosted_encoder(spark)
    if encoder is not None:
        chunks = materialize(
            embed_with_cache(get_vector_store(spark), chunks.drop("embedding"), encoder)
        )
    knowledge_base = Knowledge(rates, currency_map, chunks, regimes, encoder)
    questions, distinct_texts = tag_and_deduplicate_questions(
        reviewed.distinct().unionByName(unreviewed, allowMissingColumns=True),
        knowledge_base,
    )
    intent_model = QuestionReader.train(
        questions.filter(col("asked_at").cast("date") < date_literal(hold_out_from))
    )
    return answer_questions(
        Lake.scratch(spark), questions, distinct_texts, intent_model, knowledge_base
    )


def _load_reviewed_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, History]:
    reviewed, rates, regimes = read_tables(
        spark, data_dir, "reviewed_questions", "daily_rates", "regime_ranges"
    )
    return materialize(reviewed.select("question_id", *LABELS).distinct()), History.of(
        rates, regimes
    )


_PERIOD_PREDICATE = """
    rate_date >= coalesce(first_date, rate_date) AND rate_date <= coalesce(last_date, rate_date)
    AND coalesce(q.regime = d.regime, true)
    AND coalesce((SELECT max(rate_date) FROM daily_rates) - rate_date <= last_days, true)"""
_DAYS_CTE = f"""{sql.CHANGES_CTE}, {sql.USABLE_RATES_CTE},
days AS (
    SELECT currency, rate_date, u.rate, ticks, {sql.REGIME_EXPR} AS regime
    FROM usable u LEFT JOIN changes USING (currency, rate_date)
),
requests AS (SELECT DISTINCT * FROM reviewed_questions)"""


def answer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute result rows for reviewed ranking and comparison questions: the top, bottom or named currencies."""
    return figures.answer_tables(*_load_reviewed_requests(spark, data_dir))


ANSWER_TABLES_SQL = f"""
WITH {_DAYS_CTE},
asked AS (
    SELECT *, coalesce(side IN ('highest', 'lowest'), false) AS ranks FROM requests
    WHERE grain IS NULL AND measure IN ('volatility', 'mean_change', 'move')
),
measured AS (
    SELECT question_id, currency, CASE measure
        WHEN 'move' THEN (arg_max(rate, rate_date) - arg_min(rate, rate_date)) / arg_min(rate, rate_date) * 100
        WHEN 'mean_change' THEN sum(ticks)::DOUBLE / (count(ticks) * 1e4)
        ELSE sqrt((count(ticks) * sum(ticks * ticks) - sum(ticks) * sum(ticks))::DOUBLE
                  / nullif(count(ticks) * (count(ticks) - 1), 0)) / 1e4 END AS value
    FROM asked q JOIN days d ON (ranks OR list_contains(currencies, currency)) WHERE {_PERIOD_PREDICATE}
    GROUP BY question_id, currency, measure
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id
                          ORDER BY if(side = 'highest', -1, 1) * {sql.round_half_away("value", 4)}, currency) AS position,
       currency, value
FROM asked JOIN measured USING (question_id) WHERE ranks AND value IS NOT NULL
QUALIFY position <= coalesce(top_n, position)
UNION ALL
SELECT question_id, position, currency, value
FROM (SELECT question_id, generate_subscripts(currencies, 1) AS position, unnest(currencies) AS currency
      FROM asked WHERE NOT ranks)
LEFT JOIN measured USING (question_id, currency)
"""


def answer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time series for reviewed chart questions: rates, cross rates or volatility by day, week or year."""
    return figures.answer_series(*_load_reviewed_requests(spark, data_dir))


ANSWER_SERIES_SQL = f"""
WITH {_DAYS_CTE},
charts AS (
    SELECT *, unnest(if(measure = 'cross_rate', currencies[:1], list_distinct(currencies))) AS currency,
           if(measure = 'cross_rate', currencies[2], '') AS other
    FROM requests WHERE grain IN ('day', 'week', 'year')
),
points AS (
    SELECT 'rate' AS measure, currency, '' AS other, rate_date, regime, rate AS value FROM days
    UNION ALL
    SELECT 'volatility', currency, '', rate_date, regime, {sql.volatility(sql.ROLLING_WINDOW)} FROM changes
    UNION ALL
    SELECT 'cross_rate', a.currency, b.currency, a.rate_date, a.regime, a.rate / b.rate
    FROM (SELECT DISTINCT currency, other FROM charts) p
    JOIN days a ON a.currency = p.currency JOIN days b ON b.currency = p.other AND b.rate_date = a.rate_date
)
SELECT question_id, currency, date_trunc(grain, rate_date)::DATE AS period_start,
       avg(value) AS value, count(*) AS n_days
FROM charts q JOIN points d USING (measure, currency, other) WHERE value IS NOT NULL AND {_PERIOD_PREDICATE} GROUP BY ALL
"""
