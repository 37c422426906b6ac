"""Data quality checks for the feeds and stored tables: volume, freshness, completeness and consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    row_number,
    sort_array,
    when,
)

from fxloom.config import BACKFILL, INCREMENTAL, VERSION_THRESHOLD_PCT, Settings
from fxloom.functions.dates import date_literal
from fxloom.functions.numeric import percent_move
from fxloom.functions.parsing import parse_decimal, parse_iso_date
from fxloom.functions.statistics import mean_rate
from fxloom.operators.changes import (
    currency_date_window,
    filter_currencies,
    filter_usable_rates,
)
from fxloom.operators.facts import FACT_KEY, dedup_by_max_rate
from fxloom.operators.partitioning import lookup_join
from fxloom.operators.quotes import dollar_based, rate_entries, snapshot_quotes
from fxloom.operators.ranking import with_position


def snapshot_counts(payloads: DataFrame, currency_map: DataFrame) -> DataFrame:
    """Count quoted currencies, fetches and failed fetches (those with no quotes) per base currency and date."""
    group_keys = ["base", "ref_date"]
    fetches = payloads.selectExpr(
        "base", "cast(fetched_at as date) as ref_date", "fetch_id", "payload"
    )
    attempt_counts = fetches.groupBy(*group_keys).agg(
        expr("count(distinct fetch_id) as n_fetches")
    )
    success_counts = (
        snapshot_quotes(fetches, currency_map)
        .groupBy(*group_keys)
        .agg(
            expr("count(distinct currency) as n_currencies"),
            expr("count(distinct fetch_id) as n_good"),
        )
    )
    return attempt_counts.join(success_counts, group_keys, "left").selectExpr(
        *group_keys,
        "coalesce(n_currencies, 0) as n_currencies",
        "n_fetches",
        "n_fetches - coalesce(n_good, 0) as n_failed",
    )


def find_failed_fetches(payloads: DataFrame, currency_map: DataFrame) -> DataFrame:
    """Return fetches with no quotes, each with a ``reason``: ``no_response``, ``no_rates`` or ``no_usable_quote``.

    ``no_rates`` means the response is not valid JSON or has no entries under ``rates``.
    """
    fetch_cols = ["fetch_id", "base", "fetched_at"]
    tracked_currencies = currency_map.selectExpr("currency", "true as tracked")
    is_valid_quote = expr("tracked and currency != base") & (
        parse_decimal(col("value")) > 0
    )
    quote_counts = (
        lookup_join(rate_entries(payloads), tracked_currencies, ["currency"], "left")
        .groupBy("fetch_id")
        .agg(count_if(is_valid_quote).alias("n_quotes"))
    )
    fetches = payloads.select(
        *fetch_cols, expr("coalesce(payload, '') = '' as silent")
    ).distinct()
    reason_sql = "case when silent then 'no_response' when n_quotes is null then 'no_rates' else 'no_usable_quote' end"
    failed = fetches.join(quote_counts, "fetch_id", "left").filter(
        "coalesce(n_quotes, 0) = 0"
    )
    return failed.selectExpr(*fetch_cols, f"{reason_sql} as reason")


def history_volume(history: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, distinct currencies and distinct dates."""
    return history.selectExpr(
        "count(*) as n_rows",
        "count(distinct currency) as n_currencies",
        "count(distinct rate_date) as n_dates",
    )


def history_profile(history: DataFrame) -> DataFrame:
    """Return each currency's row count, date range and mean rate, numbered by descending mean rate."""
    profile = history.groupBy("currency").agg(
        expr("count(*) as n_rows"),
        expr("min(rate_date) as first_date"),
        expr("max(rate_date) as last_date"),
        mean_rate(col("rate"), 4).alias("mean_rate"),
    )
    return with_position(profile, [desc("mean_rate"), "currency"])


def trading_calendar(rates: DataFrame) -> DataFrame:
    """Return the dates that have a rate, numbered in order, with the count of currencies quoted on each."""
    dates = rates.groupBy("rate_date").agg(
        expr("count(distinct currency) as n_currencies")
    )
    position = row_number().over(Window.orderBy("rate_date")).cast("bigint")
    return dates.select("rate_date", position.alias("position"), "n_currencies")


def load_coverage(rates: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the available date range, and the range and count of dates that each load mode would select.

    The collected array stays small because it holds at most one entry per calendar day.
    """
    available_dates = rates.agg(
        sort_array(collect_set("rate_date"), asc=False).alias("offered")
    )
    backfill_start = date_literal(settings.backfill_start)
    dates_by_mode = create_map(
        lit(BACKFILL),
        F.filter("offered", lambda day: day >= backfill_start),
        lit(INCREMENTAL),
        F.slice("offered", 1, settings.incremental_dates),
    )
    return available_dates.select(
        "offered", explode(dates_by_mode).alias("load_mode", "selected")
    ).selectExpr(
        "load_mode",
        "array_min(offered) as offered_first",
        "array_max(offered) as offered_last",
        "array_min(selected) as selected_first",
        "array_max(selected) as selected_last",
        "cast(size(selected) as bigint) as n_dates",
    )


def check_freshness(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row comparing the feed's latest date, across valid and invalid rows, with the stored table's.

    If they are in sync but old, the source is stale; if they are out of sync, a load has stalled.
    """
    feed_latest = (
        feed.select("ref_date")
        .distinct()
        .agg(F.max(parse_iso_date(col("ref_date"))).alias("feed_date"))
    )
    table_latest = rates.selectExpr(
        "max(rate_date) as table_date", "max(processed_at) as last_written_at"
    )
    combined = feed_latest.unionByName(table_latest, allowMissingColumns=True)
    summary = combined.agg(
        *(F.max(column).alias(column) for column in combined.columns)
    )
    return summary.withColumn(
        "verdict", expr("if(feed_date <=> table_date, 'in_sync', 'out_of_sync')")
    )


def missing_countries(feed: DataFrame, currency_map: DataFrame) -> DataFrame:
    """Return tracked countries that never appear in the feed, even with an invalid rate."""
    return currency_map.join(
        feed.select("country").distinct(), "country", "left_anti"
    ).select("country", "currency")


def find_unmapped_countries(feed: DataFrame, currency_map: DataFrame) -> DataFrame:
    """Return country labels with no currency mapping, and their row counts. Null labels count as empty strings."""
    label_counts = feed.groupBy(expr("coalesce(country, '') as country")).agg(
        expr("count(*) as n_rows")
    )
    return label_counts.join(currency_map, "country", "left_anti")


def estimate_feed_volume(feed: DataFrame, precision: int = 14) -> DataFrame:
    """Return each load date's row count and approximate distinct counts of labels, keys and cumulative keys.

    Only HyperLogLog sketches of ``2**precision`` registers (0.8 percent standard error by default) are
    shuffled, and the cumulative union processes one sketch per day.
    """
    hashed = feed.selectExpr(
        "cast(landed_at as date) as load_date",
        "if(country is null or ref_date is null, null, xxhash64(country)) as label",
        "if(country is null or ref_date is null, null, xxhash64(country, ref_date)) as key",
    )
    daily_sketches = hashed.groupBy("load_date").agg(
        expr("count(*) as n_rows"),
        hll_sketch_agg("label", precision).alias("labels"),
        hll_sketch_agg("key", precision).alias("keys"),
    )
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "load_date",
        "n_rows",
        hll_sketch_estimate("labels").alias("n_labels"),
        hll_sketch_estimate("keys").alias("n_keys"),
        hll_sketch_estimate(hll_union_agg("keys").over(cumulative_window)).alias(
            "n_keys_so_far"
        ),
    )


def feed_revisions(rates: DataFrame) -> DataFrame:
    """Return each currency and date whose rate changed between loads, with the first and last values."""
    key_window = Window.partitionBy(*FACT_KEY)
    revised_rates = (
        dedup_by_max_rate(rates, [*FACT_KEY, "landed_at"])
        .withColumn(
            "is_revised",
            F.min("rate").over(key_window) < F.max("rate").over(key_window),
        )
        .filter("is_revised")
        .groupBy(*FACT_KEY, "rate")
        .agg(
            expr("min(landed_at) as first_seen"),
            expr("max(landed_at) as last_seen"),
            expr("count(*) as n"),
        )
    )
    return (
        revised_rates.groupBy(*FACT_KEY)
        .agg(
            expr("min_by(rate, first_seen) as first_rate"),
            expr("max_by(rate, last_seen) as last_rate"),
            expr("sum(n) as n_loads"),
            expr("count(*) as n_values"),
        )
        .filter("n_values > 1")
    )


def reconcile_feeds(
    history: DataFrame, daily: DataFrame, tolerance_pct: float = VERSION_THRESHOLD_PCT
) -> DataFrame:
    """Count, per currency, the days in both feeds, the mismatches beyond tolerance and the reciprocal mismatches.

    A currency with reciprocal mismatches on most days has the wrong ``inverted`` flag.
    """
    usd_quotes = dollar_based(daily).selectExpr(
        "currency", "ref_date as rate_date", "rate as quote"
    )
    rate, quote = col("rate"), col("quote")
    is_mismatch = F.abs(percent_move(rate, quote)) > tolerance_pct
    is_reciprocal = F.abs(rate * quote - 1) <= tolerance_pct / 100
    return (
        dedup_by_max_rate(history)
        .join(usd_quotes, FACT_KEY)
        .groupBy("currency")
        .agg(
            expr("count(*) as n_days"),
            count_if(is_mismatch).alias("n_apart"),
            count_if(is_mismatch & is_reciprocal).alias("n_reciprocal"),
        )
    )


def check_cross_rate_consistency(
    daily: DataFrame, base: str = "EUR", tolerance_pct: float = VERSION_THRESHOLD_PCT
) -> DataFrame:
    """Compare each daily quote against ``base`` with the cross rate implied by the same day's USD quotes.

    The base currency's USD quotes are a single series, so the broadcast size is bounded by the number of dates.
    """
    base_quotes = daily.filter(col("base") == base).selectExpr(
        "currency", "ref_date", "rate as quoted_rate"
    )
    usd_quotes = dollar_based(daily).selectExpr(
        "currency", "ref_date", "rate as per_dollar"
    )
    base_usd_quotes = filter_currencies(usd_quotes, [base]).selectExpr(
        "ref_date", "per_dollar as base_per_dollar"
    )
    comparison = (
        base_quotes.join(usd_quotes, ["currency", "ref_date"], "left")
        .join(broadcast(base_usd_quotes), "ref_date", "left")
        .selectExpr(
            "currency",
            "ref_date",
            "quoted_rate",
            "per_dollar / base_per_dollar as implied_rate",
        )
    )
    deviation_pct = F.abs(percent_move(col("quoted_rate"), col("implied_rate")))
    return comparison.withColumn("consistent", deviation_pct <= tolerance_pct)


def find_date_gaps(rates: DataFrame) -> DataFrame:
    """Return ranges of missing trading dates after each currency's first rate; ``ongoing`` marks open-ended gaps.

    Gaps are derived from the calendar positions of consecutive rates, which avoids a cross join of currencies
    and dates. The calendar has one row per day, so its unpartitioned window and its broadcast stay small.
    """
    series = filter_usable_rates(rates).select(*FACT_KEY)
    calendar = series.select("rate_date").distinct()
    indexed_calendar = calendar.selectExpr(
        "rate_date",
        "row_number() over (order by rate_date) as day_no",
        "lag(rate_date) over (order by rate_date) as day_before",
        "lead(rate_date) over (order by rate_date) as day_after",
        "max(rate_date) over () as final_day",
        "count(*) over () as n_days",
    )
    gap_candidates = series.join(broadcast(indexed_calendar), "rate_date").withColumns(
        {
            "resumes_at": lead("day_no").over(currency_date_window()),
            "last_missing": lead("day_before").over(currency_date_window()),
        }
    )
    return gap_candidates.selectExpr(
        "currency",
        "day_after as gap_start",
        "coalesce(last_missing, final_day) as gap_end",
        "coalesce(resumes_at - 1, n_days) - day_no as n_dates",
        "resumes_at is null as ongoing",
    ).filter("n_dates > 0")


def detect_rate_spikes(
    rates: DataFrame, half_window: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return rates that differ from their centered rolling median by more than a factor of ``factor``.

    The window includes ``half_window`` rows on either side. A rate within that factor of the window's min and max
    cannot be a spike, so the median is computed for only a few candidates.
    """
    lags_sql = ", ".join(
        f"lag(rate, {offset}) over (partition by currency order by rate_date)"
        for offset in range(-half_window, half_window + 1)
    )
    rate, ratio = col("rate"), col("ratio")
    windowed = filter_usable_rates(rates).selectExpr(
        *FACT_KEY, "rate", f"array({lags_sql}) as near"
    )
    candidates = windowed.filter(
        (rate >= array_min("near") * factor) | (rate * factor <= array_max("near"))
    )
    median_sql = "(get(near, cast((size(near) - 1) / 2 as int)) + get(near, cast(size(near) / 2 as int))) / 2"
    return (
        candidates.withColumn("near", sort_array(array_compact("near")))
        .filter("size(near) >= 3")
        .selectExpr(*FACT_KEY, "rate", f"{median_sql} as median_rate")
        .withColumn("ratio", expr("rate / median_rate"))
        .filter((ratio > factor) | (ratio < 1 / factor))
    )


def compute_load_statistics(
    feed: DataFrame, earlier: DataFrame | None = None, late_after_days: int = 7
) -> DataFrame:
    """Return each load date's total, valid and late-arriving row counts, and the lag of its latest valid record.

    A valid row is late if it is dated more than ``late_after_days`` before its load date. ``feed`` must include the
    rejection ``reason``. The statistics are merged with ``earlier``, a previous result of this function, if given.
    """
    partial_stats = feed.selectExpr(
        "cast(landed_at as date) as load_date",
        "1L as n_rows",
        "bigint(reason is null) as n_valid",
        "if(reason is null, try_cast(ref_date as date), null) as newest_date",
    ).withColumn(
        "n_old",
        when(datediff("load_date", "newest_date") > late_after_days, 1).otherwise(0),
    )
    if earlier is not None:
        partial_stats = partial_stats.unionByName(earlier.drop("lag_days"))
    sums = [F.sum(column).alias(column) for column in ("n_rows", "n_valid", "n_old")]
    totals = partial_stats.groupBy("load_date").agg(
        *sums, F.max("newest_date").alias("newest_date")
    )
    return totals.withColumn("lag_days", datediff("load_date", "newest_date"))
