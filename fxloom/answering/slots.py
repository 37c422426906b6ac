"""Extract the period, count and grain slots from a tagged line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    create_map,
    exists,
    find_in_set,
    get,
    last_day,
    lit,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    try_make_timestamp_ntz,
    try_multiply,
    when,
)

from fxloom.answering.wording import (
    MONTHS,
    NUMBER_WORDS,
    extract_tagged_values,
    split_tokens,
)
from fxloom.functions.arrays import let

LEAD_IN_WORDS = "in on for of as over during across since from between before after until up to the".split()

_DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 30, "year": 365}
_NUMBER_PATTERN = rf"(\d+|{'|'.join(NUMBER_WORDS)})"
_UNIT_PATTERN = f"({'|'.join(_DAYS_PER_UNIT)})s?"
_RELATIVE_PERIOD_PATTERN = (
    rf" (?:last|past|over)(?: {_NUMBER_PATTERN})? {_UNIT_PATTERN}(?= )"
)
_ALL_TIME_PATTERN = r" (?:whole history|all years|all time|ever)(?= )"
_GRAIN_PATTERNS = {
    "year": r" (?:(?:year )?by year|per year|yearly|annually)(?= )",
    "week": r" (?:(?:week )?by week|per week|weekly)(?= )",
    "day": r" (?:day )?by day(?= )",
}
_LEAD_IN_PATTERN = f"(?: (?:{'|'.join(LEAD_IN_WORDS)}))*"
_DATE_RANGE_PATTERN = (
    r" #\S+(?: (?:to |and |until |through )?#\S+| on(?= )(?! average))?"
)
_PERIOD_PATTERN = rf"{_LEAD_IN_PATTERN}(?:{_DATE_RANGE_PATTERN}| %\S+(?: years)?|{_RELATIVE_PERIOD_PATTERN}|{_ALL_TIME_PATTERN})(?= )"

# Vocabulary of the patterns above, listed so it is not parsed as currency codes or reported as unknown.
SLOT_WORDS = (
    *MONTHS,
    *NUMBER_WORDS,
    *(f"{unit}{suffix}" for unit in _DAYS_PER_UNIT for suffix in ("", "s")),
    *LEAD_IN_WORDS,
    *"last past whole history all time ever yearly annually weekly through".split(),
)


def _extract_or_null(line: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(line, pattern, group), lit(""))


def _number(text: Column, words: list[str], start: int) -> Column:
    position = nullifzero(find_in_set(text, lit(",".join(words))))
    return coalesce(text.try_cast("bigint"), position + start - 1)


def _parse_date_bounds(token: Column) -> Column:
    """Return the ``first`` and ``last`` day of a date token such as ``2020``, ``2020-may`` or ``2020-05-03``."""
    year, month, day = (get(split(token, "-"), i) for i in range(3))
    start = try_make_timestamp_ntz(
        year,
        coalesce(_number(month, MONTHS, 1), lit(1)),
        coalesce(day, lit("1")),
        *[lit(0)] * 3,
    ).cast("date")
    end = (
        when(month.isNull(), add_months(start, 12) - 1)
        .when(day.isNull(), last_day(start))
        .otherwise(start)
    )
    return struct(start.alias("first"), end.alias("last"))


def period(line: Column) -> Column:
    """Parse the period into a struct of ``first_date``, ``last_date``, ``regime`` and ``last_days``.

    Unspecified fields are null. ``named`` flags lines that mention a period, and ``impossible`` flags invalid
    calendar dates. A single date sets only the end of the period, so a weekend resolves to Friday's rate.
    """

    def build_period(date_bounds: Column) -> Column:
        first_bounds = get(date_bounds, 0)
        second_bounds = get(date_bounds, 1)
        preposition = _extract_or_null(line, r" (since|from|after|before|until|to) #")
        first_date = (
            when(
                second_bounds.isNotNull() | preposition.isin("since", "from"),
                first_bounds["first"],
            )
            .when(preposition == "after", first_bounds["last"] + 1)
            .when(
                preposition.isNull() & (first_bounds["first"] < first_bounds["last"]),
                first_bounds["first"],
            )
        )
        last_date = (
            when(second_bounds.isNotNull(), second_bounds["last"])
            .when(preposition == "before", first_bounds["first"] - 1)
            .when(
                preposition.isNull() | preposition.isin("until", "to"),
                first_bounds["last"],
            )
        )
        unit_days = create_map(
            *(lit(part) for entry in _DAYS_PER_UNIT.items() for part in entry)
        )[_extract_or_null(line, _RELATIVE_PERIOD_PATTERN, 2)]
        last_days = try_multiply(
            coalesce(
                _number(
                    _extract_or_null(line, _RELATIVE_PERIOD_PATTERN), NUMBER_WORDS, 2
                ),
                lit(1),
            ),
            unit_days,
        )
        return struct(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            get(extract_tagged_values(line, "%"), 0).alias("regime"),
            last_days.alias("last_days"),
            line.rlike(_PERIOD_PATTERN).alias("named"),
            exists(date_bounds, lambda bounds: bounds["first"].isNull()).alias(
                "impossible"
            ),
        )

    return let(
        transform(extract_tagged_values(line, "#"), _parse_date_bounds), build_period
    )


def count(line: Column) -> Column:
    """Extract the first number that is not part of a period."""
    return _number(
        _extract_or_null(
            regexp_replace(line, _PERIOD_PATTERN, ""), f" {_NUMBER_PATTERN} "
        ),
        NUMBER_WORDS,
        2,
    )


def grain(line: Column) -> Column:
    return coalesce(
        *(when(line.rlike(pattern), name) for name, pattern in _GRAIN_PATTERNS.items())
    )


def to_question_template(line: Column | str) -> Column:
    """Tokenize a line for intent classification, removing periods and masking currencies, numbers and grains."""
    placeholders = {
        _PERIOD_PATTERN: "",
        r" @\S+": " @",
        rf" {_NUMBER_PATTERN}(?= )": " 0",
        "|".join(_GRAIN_PATTERNS.values()): " /",
    }
    for pattern, token in placeholders.items():
        line = regexp_replace(line, pattern, token)
    return split_tokens(line)
