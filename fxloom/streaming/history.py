"""Streaming jobs for the history feed, as read by ``sources.feeds.history_stream``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, trunc
from pyspark.sql.streaming import StreamingQuery

from fxloom.config import BACKFILL_START
from fxloom.operators.facts import (
    FACT_KEY,
    find_rows_to_insert,
    dedup_by_key,
    dedup_by_max_rate,
)
from fxloom.operators.feed import (
    filter_backfill_window,
    extract_valid_rates,
    with_rejection_reason,
)
from fxloom.operators.quality import compute_load_statistics
from fxloom.operators.regimes import with_regime
from fxloom.operators.series import weekly_bars
from fxloom.runtime import materialize
from fxloom.sources.lake import Lake, DatePartitioning, TableSpec
from fxloom.streaming.sink import start_table_sink
from fxloom.tables import SERIES_LAYOUT

BAR_KEY = ["currency", "week_start"]

STREAMED_RATES = TableSpec(
    "silver",
    "streamed_rates",
    "currency string, rate_date date, rate double, regime string, landed_at timestamp_ntz",
    **SERIES_LAYOUT,
)
WEEKLY_BARS = TableSpec(
    "gold",
    "weekly_bars",
    "currency string, week_start date, open_rate double, high_rate double, low_rate double, close_rate double, "
    "n_days bigint, days array<struct<rate_date: date, landed_at: timestamp_ntz, rate: double>>",
    partition_by=DatePartitioning("week_start", "year"),
    bucket_by="currency",
    sort_by=tuple(BAR_KEY),
)
LOAD_MONITOR = TableSpec(
    "gold",
    "load_monitor",
    "load_date date, n_rows bigint, n_valid bigint, n_old bigint, newest_date date, lag_days int",
)


def add_first_arrivals(
    lake: Lake, rates: DataFrame, regimes: DataFrame | None = None
) -> None:
    """Insert each new (currency, date) key, using the highest rate from the earliest load that contains it."""
    table = lake.table(STREAMED_RATES)
    earliest_rates = dedup_by_key(rates, FACT_KEY, "landed_at", earliest=True)
    if table.exists():
        earliest_rates, affected_partitions = table.stage(earliest_rates)
        # The semi join lets Spark broadcast a small enough batch and avoid shuffling the table.
        earliest_rates = find_rows_to_insert(
            earliest_rates,
            table.read(affected_partitions).join(earliest_rates, FACT_KEY, "left_semi"),
        )
    table.append(with_regime(earliest_rates, regimes))


def ingest_facts(
    feed: DataFrame,
    lake: Lake,
    currency_map: DataFrame,
    regimes: DataFrame | None = None,
    start: date = BACKFILL_START,
    every: str | None = None,
) -> StreamingQuery:
    """Stream valid rates into an insert-only fact table. Loads must arrive atomically and in time order."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        add_first_arrivals(
            lake,
            extract_valid_rates(filter_backfill_window(batch_df, start), currency_map),
            regimes,
        )

    return start_table_sink(feed, lake, STREAMED_RATES, process_batch, every)


def revise_bars(lake: Lake, rates: DataFrame) -> None:
    """Merge valid rates into the weekly bars, using each day's latest rate by ``landed_at`` regardless of batch order.

    Only the affected year and bucket partitions are read and rewritten.
    """
    table = lake.table(WEEKLY_BARS)
    # A micro-batch has no size estimate for choosing a partition count until it is materialized.
    rates = materialize(rates.select(*FACT_KEY, "landed_at", "rate"))
    if not table.exists():
        table.replace(weekly_bars(rates))
        return
    daily_rates = dedup_by_max_rate(rates, [*FACT_KEY, "landed_at"]).withColumn(
        "week_start", trunc("rate_date", "week")
    )
    incoming_rates, affected_partitions = table.stage(daily_rates)
    existing_bars = table.read(affected_partitions)
    existing_rates = existing_bars.join(incoming_rates, BAR_KEY, "left_semi").select(
        *BAR_KEY, inline("days")
    )
    updated_bars = weekly_bars(existing_rates.unionByName(incoming_rates))
    table.append(
        existing_bars.join(incoming_rates, BAR_KEY, "left_anti").unionByName(
            updated_bars
        ),
        dropping=affected_partitions,
    )


def keep_weekly_bars(
    feed: DataFrame, lake: Lake, currency_map: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains weekly open, high, low and close rates. Records may arrive out of order."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        revise_bars(lake, extract_valid_rates(batch_df, currency_map))

    return start_table_sink(feed, lake, WEEKLY_BARS, process_batch, every)


def monitor_loads(
    feed: DataFrame, lake: Lake, currency_map: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks volume, rejected rows and lag per load date. Records may arrive out of order.

    Merging counts is not idempotent, so the table stores the last committed batch ID to skip a replayed batch.
    """
    table = lake.table(LOAD_MONITOR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() != batch_id:
            load_stats = compute_load_statistics(
                with_rejection_reason(batch_df, currency_map), earlier=table.read()
            )
            table.replace(load_stats, progress=batch_id)

    return start_table_sink(feed, lake, LOAD_MONITOR, process_batch, every)
