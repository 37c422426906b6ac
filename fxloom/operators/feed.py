"""Parse and validate the history feed's string columns: ``country``, ``ref_date`` and ``exchange_rate``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    struct,
    substring,
    trim,
    when,
)

from fxloom.config import (
    BACKFILL,
    BACKFILL_START,
    BASE_CURRENCY,
    INCREMENTAL_DATES,
    Settings,
)
from fxloom.functions.numeric import RATE_DECIMALS, is_usable_rate, round_half_away
from fxloom.functions.parsing import (
    DECIMAL_PATTERN,
    ISO_DATE_PATTERN,
    parse_decimal,
    parse_iso_date,
)
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize_with_metric

# Placeholders the publisher uses for days without a rate.
NO_DATA_MARKERS = ("", "ND")


def clean_rates(feed: DataFrame) -> DataFrame:
    """Parse ``rate_date`` and ``printed_rate``, keeping rows with a valid date and a positive rate."""
    raw_date = col("ref_date")
    raw_rate = col("exchange_rate")
    well_formed = feed.filter(
        raw_date.rlike(ISO_DATE_PATTERN) & raw_rate.rlike(DECIMAL_PATTERN)
    )
    # Use a generator to parse once; predicate pushdown would copy a projection into every filter on its output.
    parsed = struct(
        raw_date.try_cast("date").alias("rate_date"),
        raw_rate.try_cast("double").alias("printed_rate"),
    )
    typed = well_formed.select("*", inline(array(parsed)))
    return typed.filter(
        col("rate_date").isNotNull() & is_usable_rate(col("printed_rate"))
    )


def map_countries(
    df: DataFrame,
    currency_map: DataFrame,
    how: str = "inner",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add ``currency`` and ``inverted`` by exact ``country`` match. Hot keys are counted in ``raw``, if given."""
    return lookup_join(
        df,
        currency_map.select("country", "currency", "inverted"),
        ["country"],
        how,
        demand=raw,
    )


def normalize_quotes(df: DataFrame) -> DataFrame:
    """Add ``rate`` in units per dollar, rounded to six decimal places, and its ``base`` currency."""
    per_dollar = expr("if(inverted, 1 / printed_rate, printed_rate)")
    return df.withColumns(
        {"rate": round_half_away(per_dollar, RATE_DECIMALS), "base": lit(BASE_CURRENCY)}
    )


def extract_valid_rates(feed: DataFrame, currency_map: DataFrame) -> DataFrame:
    """Return the valid rows for tracked currencies, with ``currency``, ``rate_date``, ``rate`` and ``base``."""
    rates = normalize_quotes(map_countries(clean_rates(feed), currency_map, raw=feed))
    return rates.drop("country", "exchange_rate", "printed_rate", "inverted")


def with_rejection_reason(feed: DataFrame, currency_map: DataFrame) -> DataFrame:
    """Add the first ``reason`` why ``extract_valid_rates`` rejects each row, or null for valid rows."""
    raw_rate = col("exchange_rate")
    mapped = map_countries(feed, currency_map, "left").withColumn(
        "_number", parse_decimal(raw_rate)
    )
    reason = (
        when(isnull("currency"), "unmapped_country")
        .when(raw_rate.isNull() | trim(raw_rate).isin(*NO_DATA_MARKERS), "missing_rate")
        .when(isnull("_number"), "bad_rate")
        .when(col("_number") <= 0, "non_positive_rate")
        .when(parse_iso_date(col("ref_date")).isNull(), "bad_date")
    )
    return mapped.select(*feed.columns, reason.alias("reason"))


def filter_backfill_window(df: DataFrame, start: date = BACKFILL_START) -> DataFrame:
    """Keep rows on or after ``start``. ISO dates sort as strings, so the filter is pushed down to the scan."""
    return df.filter(col("ref_date") >= start.isoformat())


def get_distinct_countries_and_dates(feed: DataFrame) -> DataFrame:
    """Return one row per distinct ``country`` and one per distinct ``ref_date``, in a single pass with no join."""
    return (
        feed.groupingSets([["country"], ["ref_date"]], "country", "ref_date")
        .count()
        .drop("count")
    )


def select_incremental_window(
    feed: DataFrame,
    currency_map: DataFrame,
    n_dates: int = INCREMENTAL_DATES,
    distinct_values: DataFrame | None = None,
) -> tuple[DataFrame, date]:
    """Return the valid rates for the latest ``n_dates`` dates that have any (across all currencies) and the start date.

    Only the latest dates are cleaned and joined, with a buffer for holidays. If too few have a valid rate, the
    lookback is quadrupled. ``distinct_values`` is an optional precomputed ``get_distinct_countries_and_dates`` result.
    """
    if n_dates < 1:
        raise ValueError("the incremental window must hold at least one date")
    raw_dates = (
        (feed if distinct_values is None else distinct_values)
        .select("ref_date")
        .distinct()
    )
    feed_dates = sorted(
        raw_dates.agg(collect_list(parse_iso_date(col("ref_date")))).first()[0]
    ) or [date.max]
    n_candidates = n_dates + n_dates // 4
    while True:
        candidate_rates = extract_valid_rates(
            filter_backfill_window(feed, feed_dates[-n_candidates:][0]), currency_map
        )
        rates, valid_dates = materialize_with_metric(
            candidate_rates, collect_set("rate_date")
        )
        valid_dates = sorted(valid_dates or ())[-n_dates:]
        if len(valid_dates) == n_dates or n_candidates >= len(feed_dates):
            start = min(valid_dates, default=date.max)
            return filter_backfill_window(rates, start), start
        n_candidates *= 4


def select_load_window(
    feed: DataFrame,
    currency_map: DataFrame,
    settings: Settings,
    distinct_values: DataFrame | None = None,
) -> tuple[DataFrame, date]:
    """Return the valid rates to ingest for the configured load mode, and the window's start date."""
    if settings.mode == BACKFILL:
        return (
            extract_valid_rates(
                filter_backfill_window(feed, settings.backfill_start), currency_map
            ),
            settings.backfill_start,
        )
    return select_incremental_window(
        feed, currency_map, settings.incremental_dates, distinct_values
    )


def with_year_month(rates: DataFrame) -> DataFrame:
    """Add ``year_month`` in yyyy-MM format."""
    return rates.withColumn("year_month", substring("ref_date", 1, 7))
