"""Parse a question's intent into a *request*: route, measure, currencies, period, side, count and grain.

Two classifiers, trained on reviewed questions, predict the route and the question kind. Currencies, dates and
numbers are extracted from the tagged line; for hybrid questions, only from the numeric clause.
"""

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from fxloom.answering import slots
from fxloom.answering.examples import NUMERIC_EXAMPLES, get_builtin_examples
from fxloom.answering.wording import (
    STOP_WORDS,
    AMBIGUOUS_CURRENCY_CODES,
    build_tagged_line,
    extract_tagged_values,
    split_tokens,
)
from fxloom.config import ANCHOR_CURRENCY, RECENT_DAYS
from fxloom.functions.arrays import empty_array
from fxloom.models.router import CONCEPTUAL, HYBRID, NUMERIC, QuestionRouter
from fxloom.models.words import WordClassifier
from fxloom.runtime import materialize, run_concurrently
from fxloom.sources.folders import Folder
from fxloom.sources.lake import Lake

LABELS = (
    "route",
    "measure",
    "currencies",
    "first_date",
    "last_date",
    "regime",
    "last_days",
    "side",
    "top_n",
    "grain",
)
DEFAULT_COUNT = 5
# Lexicon size limit. Out-of-vocabulary words still reach the classifiers, but the reply lists them as unrecognized.
LEXICON_ENTRIES = 5_000

_MIN_WORD_SHARE = 0.003
_DEFAULT_RECENT_MEASURES = ("volatility", "mean_change")
# Matches tokens up to a conjunction. An "and" between two currencies or two dates does not end a clause.
_CLAUSE_PATTERN = r"(?: [@#]\S++ and(?= [@#])| (?!(?:and|also|then) )\S++)++"


def _mask_slot_values(line: Column | str) -> Column:
    """Tokenize a line, replacing each tagged value with its tag."""
    return split_tokens(regexp_replace(line, r" ([@#%])\S+", " $1"))


def _token_context(tokens: Column, position: Column) -> Column:
    """Return the tokens around ``position``. A period or grain can follow any token, so it counts as end of line."""
    prev_token = get(tokens, position - 1)
    next_token = get(tokens, position + 1)
    return concat_ws(
        "",
        prev_token,
        lit("_"),
        when(
            ~_is_in(next_token, [*slots.LEAD_IN_WORDS, "%", "by", "weekly"]), next_token
        ),
    )


def _is_in(value: Column, options: list[str]) -> Column:
    return array_contains(split(lit(" ".join(options)), " "), value)


@dataclass(frozen=True)
class Lexicon:
    """Question vocabulary (``words``, most frequent first) and common token contexts of a currency (``settings``)."""

    words: list[str]
    settings: list[str]

    @classmethod
    def learn(cls, examples: DataFrame) -> "Lexicon":
        tokens = col("shapes")
        entries = transform(
            tokens,
            lambda token, i: when(token == "@", _token_context(tokens, i)).otherwise(
                token
            ),
        )
        exploded = examples.withColumn("shapes", _mask_slot_values("line")).select(
            "built_in", explode(array_distinct(entries))
        )
        counts = exploded.groupBy("col").agg(
            F.count("*").alias("n"), F.max("built_in").alias("built_in")
        )
        frequent = counts.filter(
            col("built_in") | (col("n") > 1 + _MIN_WORD_SHARE * examples.count())
        )
        top_entries = [
            row.col for row in frequent.orderBy(desc("n"), "col").take(LEXICON_ENTRIES)
        ]
        words = dict.fromkeys(
            [*filter(str.isalpha, top_entries), *STOP_WORDS, *slots.SLOT_WORDS]
        )
        return cls(list(words), [entry for entry in top_entries if "_" in entry])

    def tidy(self, questions: DataFrame) -> DataFrame:
        """Correct each ``line`` and list its remaining out-of-vocabulary words in ``unknown``.

        A short unknown word in a currency context is tagged as a currency code, so the reply can report that it has
        no rates. Otherwise, a vocabulary word with one letter missing is spell-corrected.
        """
        corrections = {
            word[:i] + word[i + 1 :]: word
            for word in reversed(self.words)
            for i in range(len(word))
        }
        correction_map = from_json(lit(json.dumps(corrections)), "map<string, string>")

        def is_unknown(word: Column) -> Column:
            return word.rlike(r"^\p{L}") & ~_is_in(word, self.words)

        def correct_word(word: Column, position: Column) -> Column:
            looks_like_code = (
                is_unknown(word)
                & correction_map[word].isNull()
                & word.rlike("^[a-z0-9]{2,5}$")
            )
            is_code = (looks_like_code | word.isin(*AMBIGUOUS_CURRENCY_CODES)) & _is_in(
                _token_context(col("shapes"), position), self.settings
            )
            corrected = when(is_code, concat(lit("@"), upper(word))).when(
                is_unknown(word), correction_map[word]
            )
            return coalesce(corrected, word)

        masked = questions.select(
            "*", explode(array(_mask_slot_values("line"))).alias("shapes")
        )
        lines = masked.withColumn(
            "line", build_tagged_line(transform(split_tokens("line"), correct_word))
        ).drop("shapes")
        return lines.withColumn(
            "unknown", array_distinct(F.filter(split_tokens("line"), is_unknown))
        )


def _reader_model_folder(lake: Lake) -> Folder:
    return Folder(lake.spark, f"{lake.root}/models/question_reader")


@dataclass(frozen=True)
class QuestionReader:
    lexicon: Lexicon
    router: QuestionRouter
    kinds: WordClassifier

    @classmethod
    def train(cls, reviewed: DataFrame) -> "QuestionReader":
        """Train on tagged lines, using whichever ``route``, ``measure``, ``side`` and ``grain`` labels are set."""
        spark = reviewed.sparkSession
        kind = concat_ws(" ", "measure", "side", when(isnotnull("grain"), "chart"))
        labelled = reviewed.select(
            "line", "route", when(kind.isin(*NUMERIC_EXAMPLES), kind).alias("kind")
        )
        built_in = spark.createDataFrame(
            pa.table(list(zip(*get_builtin_examples())), labelled.columns)
        )
        examples = labelled.selectExpr("*", "false as built_in").union(
            built_in.coalesce(1).selectExpr("*", "true")
        )
        words = slots.to_question_template("line")
        jobs = [
            lambda: Lexicon.learn(examples),
            lambda: QuestionRouter.train(examples, words),
            lambda: WordClassifier.train(examples, words, col("kind"), "rate"),
        ]
        return cls(*run_concurrently(spark, jobs))

    def read(self, questions: DataFrame, anchor: str = ANCHOR_CURRENCY) -> DataFrame:
        """Parse each ``question_id``'s tagged ``line`` into ``LABELS``, a ``topic`` to explain and ``unknown`` words.

        Questions that mention no currency default to the anchor currency, and those with no words default to its rate.
        """
        lines = materialize(self.lexicon.tidy(questions.select("question_id", "line")))
        routed = self.router.route(
            lines, slots.to_question_template("line")
        ).withColumnRenamed("predicted_route", "route")
        split_questions = materialize(self._with_halves(materialize(routed)))
        ask = col("ask")
        kind = when(
            size(slots.to_question_template(ask)) > 0, self.kinds.likeliest("chances")
        ).when(ask.isNotNull(), "rate")
        intent = struct(
            split(kind, " ").alias("kind"),
            slots.period(ask).alias("period"),
            extract_tagged_values(ask, "@").alias("codes"),
        )
        scored = self.kinds.with_chances(
            split_questions,
            slots.to_question_template(coalesce(ask, lit(""))),
            "chances",
        )
        return scored.select("*", inline(array(intent))).select(
            "question_id", *_label_columns(anchor), "topic", _unknown_tokens()
        )

    def _with_halves(self, routed: DataFrame) -> DataFrame:
        """Split each line into a numeric part (``ask``) and a conceptual part (``topic``); either may be null."""
        route = col("route")
        non_hybrid = routed.filter(route != HYBRID).withColumns(
            {
                "ask": when(route == NUMERIC, col("line")),
                "topic": when(route == CONCEPTUAL, col("line")),
            }
        )
        clause_cols = posexplode_outer(
            regexp_extract_all("line", lit(_CLAUSE_PATTERN), 0)
        ).alias("place", "clause")
        clauses = routed.filter(route == HYBRID).select("question_id", clause_cols)
        clauses = clauses.withColumn("clause", concat_ws("", "clause", lit(" ")))
        classifier = self.router.classifier
        scored = classifier.with_chances(
            clauses, slots.to_question_template("clause"), "chances"
        )
        conceptual_prob = when(
            size(slots.to_question_template("clause")) > 1,
            classifier.chance_of(CONCEPTUAL, "chances"),
        ).otherwise(1.0)
        ranked = scored.groupBy("question_id").agg(
            sort_array(collect_list(struct(conceptual_prob, "place", "clause")))[
                "clause"
            ].alias("clauses")
        )
        remaining_text = array_join(F.slice("clauses", 2, size("clauses")), "")
        hybrid = routed.join(ranked, "question_id").withColumns(
            {
                "ask": col("clauses")[0],
                "topic": when(size("clauses") > 1, remaining_text).otherwise(
                    col("line")
                ),
            }
        )
        return non_hybrid.unionByName(hybrid.drop("clauses"))

    def save(self, lake: Lake) -> None:
        """Save this reader to the lake as the latest model version."""

        def write(path: str) -> None:
            Folder(lake.spark, path).publish_text(
                "lexicon.json", json.dumps(vars(self.lexicon))
            )
            self.router.classifier.save(lake.spark, f"{path}/routes")
            self.kinds.save(lake.spark, f"{path}/kinds")

        _reader_model_folder(lake).publish_next(write)

    @classmethod
    def load(cls, lake: Lake) -> "QuestionReader | None":
        model_folder = _reader_model_folder(lake)
        if not (versions := model_folder.names()):
            return None
        latest = Folder(lake.spark, f"{model_folder.path}/{versions[-1]}")
        routes, kinds = (
            WordClassifier.load(lake.spark, f"{latest.path}/{name}")
            for name in ("routes", "kinds")
        )
        return cls(
            Lexicon(**json.loads(latest.read_text("lexicon.json"))),
            QuestionRouter(routes),
            kinds,
        )


def _label_columns(anchor: str) -> list[Column]:
    """Build the ``LABELS`` columns from the ``ask``, ``kind``, ``period`` and ``codes`` columns."""
    ask = col("ask")
    codes = col("codes")
    modifier = get("kind", 1)
    side = when(modifier != "chart", modifier)
    is_usd_rate = (get("kind", 0) == "cross_rate") & (size(codes) < 2)
    measure = when(is_usd_rate, "rate").otherwise(get("kind", 0))
    currencies = (
        when(ask.isNull() | side.isNotNull(), empty_array("string"))
        .when(size(codes) == 0, lit([anchor]))
        .when(
            (measure == "cross_rate") & ask.rlike(r" @\S+ (?:worth |cost )?in @"),
            reverse(codes),
        )
        .otherwise(codes)
    )
    defaults_to_recent = ~col("period.named") & (
        side.isNotNull() | modifier.isNull() & measure.isin(*_DEFAULT_RECENT_MEASURES)
    )
    count = coalesce(
        slots.count(ask), when(ask.contains(" currency "), 1), lit(DEFAULT_COUNT)
    )
    values = [
        col("route"),
        measure,
        currencies,
        *(col(f"period.{name}") for name in ("first_date", "last_date", "regime")),
        when(defaults_to_recent, RECENT_DAYS).otherwise(col("period.last_days")),
        side,
        when(side.isNotNull(), count),
        when(modifier == "chart", coalesce(slots.grain(ask), lit("day"))),
    ]
    return [value.alias(name) for name, value in zip(LABELS, values, strict=True)]


def _unknown_tokens() -> Column:
    invalid_dates = when(
        col("period.impossible"), extract_tagged_values("ask", "#")
    ).otherwise(array())
    return concat("unknown", invalid_dates).alias("unknown")
