"""Normalize question text into a line of tokens with currencies, regimes and dates tagged.

    How volatile was the Swiss franc before the pandemic?    ->    how volatile was @CHF %pre_pandemic
    Chart Brazil money from 3 May 2020 to 2021               ->    chart @BRL from #2020-may-3 to #2021

Every token has a space on either side, so regex patterns can use spaces as token boundaries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
)

from fxloom.config import (
    BASE_CURRENCY,
    CURRENCY_NICKNAMES,
    DEFAULT_REGIMES,
    REGIME_NICKNAMES,
)
from fxloom.functions.text import terms
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize_with_metric

# Currency codes that are also English words. They are treated as codes only where a currency is expected.
AMBIGUOUS_CURRENCY_CODES = (
    "all",
    "bob",
    "cup",
    "gel",
    "mad",
    "mop",
    "pen",
    "rub",
    "top",
    "try",
)
# Common question words that do not identify a currency or help passage retrieval.
STOP_WORDS = (
    "a about also an and are by can did do does explain for give hi how i in is it many me mean much now of "
    "on one or over please quick should since tell that the then to us was what which why with you"
).split()

MONTHS = "january february march april may june july august september october november december".split()
NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve".split()

_MONTH_PATTERN = f"({'|'.join(MONTHS)})"
_YEAR_PATTERN = r"((?:19|20)\d\d)"
_REWRITE_RULES = (
    (rf" (?:the )?@{BASE_CURRENCY}(?= )", " dollar"),
    (r" (?:the )?(?:currency of (?:the )?)?(@\S+)(?: money| currency)?(?= )", " $1"),
    (r" (?:before|pre) (?:the )?%", " %pre_"),
    (r" (?:after|post) (?:the )?%", " %post_"),
    (r" since (?:the )?%(\S+) ended(?= )", " %post_$1"),
    (rf" {_YEAR_PATTERN} (\d\d) (\d\d)(?= )", " #$1-$2-$3"),
    (rf" (\d\d?)(?:st|nd|rd|th)? {_MONTH_PATTERN} {_YEAR_PATTERN}(?= )", " #$3-$2-$1"),
    (rf" {_MONTH_PATTERN} (\d\d?)(?:st|nd|rd|th)? {_YEAR_PATTERN}(?= )", " #$3-$1-$2"),
    (rf" {_MONTH_PATTERN} {_YEAR_PATTERN}(?= )", " #$2-$1"),
    (
        rf"(?<! top| bottom| the) {_YEAR_PATTERN}(?= )(?! (?:days|weeks|currencies) )",
        " #$1",
    ),
)


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase words separated by single spaces. Used as the deduplication key for questions."""
    return array_join(terms(text), " ")


def split_tokens(line: Column | str) -> Column:
    return array_remove(split(line, " "), "")


def build_tagged_line(tokens: Column) -> Column:
    """Join tokens into a line, tagging dates and collapsing each currency or regime phrase into one token."""
    line = concat(lit(" "), array_join(tokens, " "), lit(" "))
    for pattern, replacement in _REWRITE_RULES:
        line = regexp_replace(line, pattern, replacement)
    return line


def extract_tagged_values(line: Column | str, prefix: str) -> Column:
    """Return the decoded values of the tokens tagged with ``prefix``, in order."""
    return transform(
        regexp_extract_all(line, lit(rf" {prefix}(\S+)"), 1),
        lambda value: url_decode(value),
    )


def build_entity_lookup(
    currency_map: DataFrame, rates: DataFrame, regimes: DataFrame | None
) -> DataFrame:
    """Build a lookup table from each normalized ``name`` to its currency or regime ``token``."""

    def select_entities(
        df: DataFrame, label_col: str, prefix: str, value_col: str, rank: int
    ) -> DataFrame:
        entity = struct(
            lit(rank).alias("rank"),
            concat(lit(prefix), url_encode(value_col)).alias("token"),
        )
        return df.select(
            normalize_text(label_col).alias("name"), entity.alias("meaning")
        )

    def create_alias_df(aliases: dict[str, str]) -> DataFrame:
        return rates.sparkSession.sql(
            f"VALUES {', '.join(map(str, aliases.items()))}"
        ).toDF("label", "value")

    sources = [
        select_entities(
            rates.select("currency").distinct(), "currency", "@", "currency", 0
        ),
        select_entities(currency_map, "currency", "@", "currency", 0),
        select_entities(currency_map, "country", "@", "currency", 1),
        select_entities(
            create_alias_df({BASE_CURRENCY: BASE_CURRENCY, **CURRENCY_NICKNAMES}),
            "label",
            "@",
            "value",
            2,
        ),
        select_entities(
            create_alias_df(
                {name: name for name, _, _ in DEFAULT_REGIMES} | REGIME_NICKNAMES
            ),
            "label",
            "%",
            "value",
            4,
        ),
        *(
            []
            if regimes is None
            else [select_entities(regimes, "regime", "%", "regime", 3)]
        ),
    ]
    entities = reduce(DataFrame.union, sources).filter(
        ~col("name").isin("", *STOP_WORDS, *AMBIGUOUS_CURRENCY_CODES)
    )
    return entities.groupBy("name").agg(F.min("meaning")["token"].alias("token"))


def tag_questions(questions: DataFrame, entity_lookup: DataFrame) -> DataFrame:
    """Add the tagged ``line``, using the longest entity match. Expects unique ``question_id`` and normalized ``text``."""
    entity_lookup, ngram_sizes = materialize_with_metric(
        entity_lookup, expr("collect_set(size(split(name, ' ')))")
    )
    ngrams = (
        questions.select("question_id", split_tokens("text").alias("words"))
        .withColumn("length", explode(lit(sorted(ngram_sizes))))
        .filter("length <= size(words)")
        .selectExpr("*", "explode(sequence(0, size(words) - length)) as start")
        .selectExpr(
            "question_id",
            "array_join(slice(words, start + 1, length), ' ') as name",
            "start",
            "length",
        )
    )
    matches_by_question = lookup_join(ngrams, entity_lookup, ["name"]).groupBy(
        "question_id"
    )
    mentions = matches_by_question.agg(
        expr("collect_list(struct(length, start, token)) as mentions")
    )

    def tag_word(word: Column, index: Column) -> Column:
        longest_match = array_max(
            F.filter(
                "mentions", lambda m: (index - m["start"]).between(0, m["length"] - 1)
            )
        )
        return when(longest_match.isNull(), word).when(
            longest_match["start"] == index, longest_match["token"]
        )

    line = build_tagged_line(transform(split_tokens("text"), tag_word))
    return questions.join(mentions, "question_id", "left").select(
        *questions.columns, line.alias("line")
    )
