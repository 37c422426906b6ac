"""Deduplication and merge logic for the fact table, which holds one rate per currency and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, max_by, min_by, spark_partition_id

from fxloom.config import BASE_CURRENCY, INCREMENTAL_DATES
from fxloom.operators.partitioning import lookup_join, estimate_partition_count
from fxloom.operators.ranking import top_n
from fxloom.operators.regimes import with_regime
from fxloom.runtime import RunContext, materialize

FACT_KEY = ["currency", "rate_date"]


def dedup_by_max_rate(
    rates: DataFrame, keys: Sequence[str] = tuple(FACT_KEY)
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``rate``. Duplicates are pre-aggregated before the final shuffle.

    Spark's map-side aggregation would hold every key of a file split at once, so a large input is first
    repartitioned by key and split, then pre-aggregated in bounded tasks. Time series, whose size is bounded by their
    date range, are then repartitioned by currency so that downstream windows, groups and writes need no extra shuffle.
    """
    max_rate = F.max("rate").alias("rate")
    if n_partitions := estimate_partition_count(rates):
        salted = rates.select(
            *keys, "rate", spark_partition_id().alias("_split")
        ).repartition(n_partitions, *keys, "_split")
        partition_cols = (
            ["currency"] if set(keys) - {"landed_at"} == set(FACT_KEY) else keys
        )
        rates = (
            salted.groupBy(*keys, "_split")
            .agg(max_rate)
            .repartition(n_partitions, *partition_cols)
        )
    return rates.groupBy(*keys).agg(max_rate)


def dedup_by_key(
    rates: DataFrame, keys: Sequence[str], time_col: str, *, earliest: bool = False
) -> DataFrame:
    """Keep the latest (or earliest) row per key by ``time_col``, breaking ties by the highest ``rate``.

    Uses two hash aggregations, which avoids both sorting and sending all rows of a hot key to one task.
    """
    time_agg, rate_agg = (F.min, min_by) if earliest else (F.max, max_by)
    deduped = dedup_by_max_rate(rates, [*keys, time_col])
    return deduped.groupBy(*keys).agg(
        time_agg(time_col).alias(time_col), rate_agg("rate", time_col).alias("rate")
    )


def prepare_fact_rows(
    rates: DataFrame, regimes: DataFrame | None, run: RunContext
) -> DataFrame:
    """Build this run's fact rows by adding regime, base currency and audit columns to deduplicated rates."""
    metadata_cols = {
        "base": lit(BASE_CURRENCY),
        "revision": lit(0),
        "processed_at": run.timestamp,
    }
    return with_regime(rates, regimes).withColumns(metadata_cols)


def find_rows_to_insert(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the batch rows whose currency and date are not in ``target``, for an insert-only merge."""
    return batch.join(target, FACT_KEY, "left_anti")


def find_rows_to_upsert(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the batch rows that are new or change an existing rate, incrementing ``revision`` for updates."""
    existing = target.selectExpr(
        *FACT_KEY, "rate as _stored_rate", "revision as _stored_revision"
    )
    changed = batch.join(existing, FACT_KEY, "left").filter("not rate <=> _stored_rate")
    revised = changed.withColumn("revision", expr("coalesce(_stored_revision + 1, 0)"))
    return revised.drop("_stored_rate", "_stored_revision")


def classify_load_outcomes(
    load_rates: DataFrame, target: DataFrame, n_dates: int = INCREMENTAL_DATES
) -> DataFrame:
    """Classify each load's keys by merge outcome, as if the loads were merged sequentially.

    ``load_rates`` has one rate per ``landed_at``, currency and date, and is read twice. Each load merges
    only its latest ``n_dates`` dates, so a new key is ``inserted`` by the first load that has it in that
    window, ``missed`` by earlier loads and ``present`` for later ones. All loads are classified in one
    pass. Keys are counted in ``n_keys``; only inserted keys keep individual rows, in the ``fact`` struct.
    """
    dates = load_rates.select("landed_at", "rate_date").distinct()
    latest_dates = top_n(dates, [desc("rate_date")], n_dates, within=["landed_at"])
    windows = materialize(
        latest_dates.groupBy("landed_at").agg(F.min("rate_date").alias("window_start"))
    )
    with_window = lookup_join(load_rates, windows, ["landed_at"])
    flagged = with_window.join(
        target.selectExpr(*FACT_KEY, "true as stored"), FACT_KEY, "left"
    )
    inserted_at = F.min(expr("if(rate_date >= window_start, landed_at, null)")).over(
        Window.partitionBy(*FACT_KEY)
    )
    outcome = """case when stored or landed_at > inserted_at then 'present'
                      when landed_at = inserted_at then 'inserted' else 'missed' end"""
    return (
        flagged.withColumn("inserted_at", inserted_at)
        .withColumn("outcome", expr(outcome))
        .groupBy(
            "landed_at",
            "outcome",
            expr("if(outcome = 'inserted', (currency, rate_date, rate), null) as fact"),
        )
        .agg(expr("count(*) as n_keys"))
    )


def summarize_load_outcomes(
    loads: DataFrame, outcomes: DataFrame, n_existing: int
) -> DataFrame:
    """Return key counts by outcome and the post-merge table row count for each load, including empty loads.

    The running total uses an unpartitioned window, which is safe because there is only one row per load.
    """
    count_exprs = [
        expr(f"sum(if(outcome = '{name}', n_keys, 0)) as n_{name}")
        for name in ("inserted", "present", "missed")
    ]
    counts = (
        outcomes.unionByName(loads, allowMissingColumns=True)
        .groupBy("landed_at")
        .agg(*count_exprs)
    )
    return counts.withColumn(
        "n_total", F.sum("n_inserted").over(Window.orderBy("landed_at")) + n_existing
    )
