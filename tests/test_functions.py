import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from fxloom.functions.numeric import percent_move, round_half_away
from fxloom.functions.parsing import (
    normalize_currency_code,
    parse_decimal,
    parse_iso_date,
)
from fxloom.functions.statistics import correlation, mean_change, mean_rate, volatility
from fxloom.functions.text import chunk_text, split_paragraphs, terms
from fxloom.operators.metrics import with_rolling_stats
from tests.support import CHANGES_SCHEMA, make_df, collect_sorted, make_series


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"id int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("id", column_fn(col("value"))).collect())
    ]


def test_fast_rounding_matches_decimal_rounding(spark):
    rng = random.Random(1)
    ties = [
        float(Decimal(rng.randint(-(10**9), 10**9) * 10 + 5) / 10**5)
        for _ in range(2000)
    ]
    values = [
        *ties,
        *(math.nextafter(tie, 0) for tie in ties),
        *(rng.gauss(0, 50) for _ in range(2000)),
        1e20,
    ]
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("1e-4"), ROUND_HALF_UP))
        for value in values
    ]
    assert (
        evaluate(spark, lambda value: round_half_away(value, 4), values, "double")
        == expected
    )


def test_rounding_avoids_negative_zero_and_preserves_special_values(spark):
    zero, null, huge, infinite, nan = evaluate(
        spark,
        lambda value: round_half_away(value, 4),
        [-1e-9, None, 1.7e308, math.inf, math.nan],
        "double",
    )
    assert (math.copysign(1, zero), null, huge, infinite, math.isnan(nan)) == (
        1,
        None,
        1.7e308,
        math.inf,
        True,
    )


def test_percent_move_subtracts_divides_then_multiplies(spark):
    rate_pairs = make_df(
        spark, [(102.0, 100.0), (1.02, 1.0), (1.0, 0.0)], "new double, old double"
    )
    null, exact, inexact = collect_sorted(
        rate_pairs.select(percent_move(col("new"), col("old")))
    )
    assert null == (None,) and exact == (2.0,) and inexact[0] > 2


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid = {
        "4.5": 4.5,
        " +4.5 ": 4.5,
        "-7": -7.0,
        "0": 0.0,
        "45e-1": 4.5,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        None,
        "",
        "ND",
        "nan",
        "inf",
        "Infinity",
        "4,5",
        "4.5f",
        "4.5d",
        "0x10",
        "1e999",
        "4.5\n",
        "\t4.5",
        "4 5",
    ]
    assert evaluate(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_iso_date_accepts_only_valid_dates(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-9",
        "2020-02",
        "20200229",
        "2020-02-29T00:00",
        "2020-02-29\n",
        None,
    ]
    assert [str(day) for day in evaluate(spark, parse_iso_date, texts)] == [
        "2020-02-29",
        *["None"] * 7,
    ]


def test_currency_codes_are_normalized(spark):
    assert evaluate(
        spark,
        lambda code: normalize_currency_code(code, "BRL"),
        [" eur ", "", "  ", None],
    ) == ["EUR", *["BRL"] * 3]


def test_mean_and_volatility_round_half_away_from_zero(spark):
    groups = {
        "up": [0.0001, 0.0002],
        "down": [-2.0003, -2.0004],
        "jump": [0.0, 0.0, 0.0, 0.0003],
        "one": [1.0],
    }
    changes = make_df(
        spark,
        [row for code, values in groups.items() for row in make_series(code, values)],
        CHANGES_SCHEMA,
    )
    result = (
        changes.repartition(3)
        .groupBy("currency")
        .agg(mean_change("change_pct"), volatility("change_pct"))
    )
    assert collect_sorted(result) == [
        ("down", -2.0004, 0.0001),
        ("jump", 0.0001, 0.0002),
        ("one", 1, None),
        ("up", 0.0002, 0.0001),
    ]


def test_correlation_with_constant_is_null_for_any_partitioning(spark):
    pairs = make_df(
        spark, [(0.1, float(i % 7)) for i in range(147)], "x double, y double"
    )
    assert {
        pairs.repartition(num_partitions).agg(correlation("x", "y")).first()[0]
        for num_partitions in (1, 3, 5)
    } == {None}


def test_mean_rate_stays_exact_beyond_double_integer_precision(spark):
    rates = spark.range(2_000_000).selectExpr(
        "if(id % 2 = 0, 98765.4321D, 98765.4322D) as rate"
    )
    assert rates.agg(mean_rate(col("rate"), 4)).first()[0] == 98765.4322
    large_rates = make_df(spark, [(1e30,), (3e30,)], "rate double")
    assert large_rates.agg(mean_rate(col("rate"), 4)).first()[0] == pytest.approx(2e30)


@pytest.mark.parametrize("frame_rows", [1, 2, 7, 30])
def test_rolling_stats_match_brute_force_after_outlier(spark, frame_rows):
    rng = random.Random(frame_rows)
    values = [round(rng.gauss(0, 1), 4) for _ in range(80)]
    values[10] = 1e14
    result = with_rolling_stats(
        make_df(spark, make_series("A", values), CHANGES_SCHEMA), frame_rows
    )
    for end, (_, stddev, mean) in enumerate(
        collect_sorted(result, "rate_date", "rolling_volatility", "rolling_mean_pct"), 1
    ):
        window = values[max(end - frame_rows, 0) : end]
        assert mean == pytest.approx(statistics.mean(window), abs=5.1e-5, rel=1e-11)
        assert stddev == (
            pytest.approx(statistics.stdev(window), abs=5.1e-5, rel=1e-11)
            if len(window) > 1
            else None
        )


def test_terms_are_lowercase_alphanumeric_tokens(spark):
    assert evaluate(spark, terms, ["Câmbio: 3.5% 汇率_x", "?!"]) == [
        ["câmbio", "3", "5", "汇率", "x"],
        [],
    ]


def test_paragraphs_split_at_any_blank_line(spark):
    texts = [" a\r\n\r\nb\nc \n \n\td\r\re\n", "", " \n\n ", None]
    assert evaluate(spark, split_paragraphs, texts) == [
        ["a", "b\nc", "d", "e"],
        [],
        [],
        None,
    ]


def test_chunk_boundaries(spark):
    cases = {
        (300, 297): [599],
        (300, 298): [300, 298],
        (700, 10): [700, 10],
        (700, 300, 299): [700, 601],
        (700, 300, 300): [700, 300, 300],
        (600, 1): [600, 1],
        (): [],
    }
    texts = ["\n\n".join("😀" * length for length in lengths) for lengths in cases]
    assert [
        list(map(len, chunks)) for chunks in evaluate(spark, chunk_text, texts)
    ] == list(cases.values())


def test_chunking_is_lossless_and_greedy(spark):
    rng = random.Random(3)
    texts = [
        "\n\n".join(
            "".join(rng.choices("ab😀", k=rng.randint(1, 30))) for _ in range(25)
        )
        for _ in range(300)
    ]
    for text, chunks in zip(
        texts, evaluate(spark, lambda text: chunk_text(text, 25), texts)
    ):
        assert "\n\n".join(chunks) == text
        for index, chunk in enumerate(chunks):
            effective_length = len(chunk) + (2 if index == 0 else 0)
            assert "\n\n" not in chunk or effective_length - 2 < 25
            assert all(
                effective_length + len(next_chunk.split("\n\n")[0]) >= 25
                for next_chunk in chunks[index + 1 : index + 2]
            )


def test_very_long_texts_are_chunked_without_truncation(spark):
    texts = ["x" * 3_000_000, "a" + " " * 1_000_000 + "b", "word\n\n" * 500_000]
    sizes = evaluate(
        spark, lambda text: F.length(array_join(chunk_text(text), "\n\n")), texts
    )
    assert sizes == [len(text.strip()) for text in texts]
