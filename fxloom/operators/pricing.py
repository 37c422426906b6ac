"""Cross-rate pricing for user requests: units of ``currency`` per unit of ``per_currency`` on a given date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxloom.config import ANCHOR_CURRENCY, BASE_CURRENCY
from fxloom.functions.parsing import normalize_currency_code
from fxloom.operators.changes import filter_usable_rates
from fxloom.operators.dimension import with_version_in_force
from fxloom.operators.facts import FACT_KEY
from fxloom.operators.partitioning import can_broadcast, lookup_join
from fxloom.runtime import materialize

_CURRENCY_COLUMNS = ("currency", "per_currency")


def with_clean_codes(requests: DataFrame) -> DataFrame:
    """Normalize both currency codes, defaulting ``currency`` to the anchor and ``per_currency`` to USD."""
    defaults = zip(_CURRENCY_COLUMNS, (ANCHOR_CURRENCY, BASE_CURRENCY))
    return requests.withColumns(
        {side: normalize_currency_code(side, default) for side, default in defaults}
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, normalize codes and add ``price_date``. Rows that share an ID are assumed identical."""
    return with_clean_codes(requests.distinct()).withColumn(
        "price_date", expr("coalesce(on_date, date(asked_at))")
    )


def _with_cross_rate(requests: DataFrame) -> DataFrame:
    """Add ``cross_rate`` as the ratio of the two rates. The USD rate is always 1, regardless of any stored value."""
    numerator, denominator = (
        f"if({side} = '{BASE_CURRENCY}', 1D, {side}_rate)" for side in _CURRENCY_COLUMNS
    )
    return requests.withColumn("cross_rate", expr(f"{numerator} / {denominator}")).drop(
        "currency_rate", "per_currency_rate"
    )


def price_from_versions(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add ``cross_rate`` to cleaned requests from the versions effective on ``price_date``; null if one is missing."""
    for side in _CURRENCY_COLUMNS:
        priced = with_version_in_force(requests, timeline, side, "price_date")
        requests = priced.withColumnRenamed("version_rate", f"{side}_rate").drop(
            "eff_start"
        )
    return _with_cross_rate(requests)


def build_trading_day_bitmaps(series: DataFrame) -> DataFrame:
    """Build one bitmap per currency with a bit set for each day that has a rate (about 50 bytes per year).

    Bit ``b`` of ``words[w]`` represents epoch day ``64 * (first_word + w) + b``. The USD bitmap is the union of
    all currencies' bitmaps.
    """
    words = series.groupBy(
        "currency", expr("shiftright(unix_date(rate_date), 6) as word")
    ).agg(expr("bit_or(shiftleft(1L, unix_date(rate_date) & 63)) as bits"))
    words_with_usd = (
        words.selectExpr(
            f"explode(array(currency, '{BASE_CURRENCY}')) as currency", "word", "bits"
        )
        .groupBy("currency", "word")
        .agg(expr("bit_or(bits) as bits"))
    )
    sparse_bitmaps = words_with_usd.groupBy("currency").agg(
        expr("min(word) as first_word"),
        expr("max(word) as last_word"),
        expr("map_from_entries(collect_list(struct(word, bits))) as bits"),
    )
    dense_words_sql = "transform(sequence(first_word, last_word), word -> coalesce(try_element_at(bits, word), 0L))"
    return sparse_bitmaps.selectExpr(
        "currency", f"struct(first_word, last_word, {dense_words_sql} as words) as days"
    )


def _bitmap_intersection_sql(word: str) -> str:
    """Return SQL that intersects both bitmaps at index ``word``, masking out dates after ``day``."""
    shared_bits = " & ".join(
        f"get({side}_days.words, {word} - {side}_days.first_word)"
        for side in _CURRENCY_COLUMNS
    )
    return f"({shared_bits} & if({word} = shiftright(day, 6), shiftrightunsigned(-1L, 63 - (day & 63)), -1L))"


def _with_latest_shared_date(requests: DataFrame, bitmaps: DataFrame) -> DataFrame:
    joined = requests
    for side in _CURRENCY_COLUMNS:
        side_bitmaps = bitmaps.selectExpr(f"currency as {side}", f"days as {side}_days")
        joined = lookup_join(joined, side_bitmaps, [side], "left", demand=requests)
    with_bounds = joined.selectExpr(
        "*",
        "unix_date(price_date) as day",
        "greatest(currency_days.first_word, per_currency_days.first_word) as bottom",
        "least(shiftright(unix_date(price_date), 6), currency_days.last_word, per_currency_days.last_word) as top",
    )
    latest_word_sql = f"""
        case when {_bitmap_intersection_sql("top")} != 0 then top
             when {_bitmap_intersection_sql("top")} = 0 then get(filter(sequence(top, bottom), w -> {_bitmap_intersection_sql("w")} != 0), 0)
        end
    """
    highest_bit_sql = f"length(bin({_bitmap_intersection_sql('word')})) - 1"
    return with_bounds.withColumn("word", expr(latest_word_sql)).selectExpr(
        *requests.columns,
        f"date_from_unix_date(word * 64 + {highest_bit_sql}) as rate_date",
    )


def price_from_history(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest shared ``rate_date`` on or before ``price_date``, and its ``cross_rate``, to cleaned requests.

    That date can be years earlier when two series rarely overlap, and joining each pair's histories would
    produce thousands of rows per pair. Intersecting two small bitmaps finds it without that fan-out;
    the two rates are then looked up by key.
    """
    series = filter_usable_rates(rates).select(*FACT_KEY, "rate")
    dated_requests = _with_latest_shared_date(
        requests, materialize(build_trading_day_bitmaps(series))
    )
    if not can_broadcast(series):
        # Semi-join to the requested keys first, so the history is shuffled once instead of once per side.
        dated_requests = materialize(dated_requests)
        requested_keys = dated_requests.selectExpr(
            "explode(array(currency, per_currency)) as currency", "rate_date"
        ).distinct()
        series = materialize(series.join(requested_keys, FACT_KEY, "left_semi"))
    for side in _CURRENCY_COLUMNS:
        side_rates = series.selectExpr(
            f"currency as {side}", "rate_date", f"rate as {side}_rate"
        )
        dated_requests = lookup_join(
            dated_requests, side_rates, [side, "rate_date"], "left", demand=requests
        )
    return _with_cross_rate(dated_requests).withColumn(
        "cross_rate", expr("if(rate_date is null, null, cross_rate)")
    )
