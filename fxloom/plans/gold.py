"""Gold layer: seven metric tables, each rebuilt from the fact table."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct

from fxloom import tables
from fxloom.config import Settings
from fxloom.functions.dates import days_before
from fxloom.operators import metrics
from fxloom.operators.changes import get_changes_since, daily_change, filter_currencies
from fxloom.operators.facts import FACT_KEY
from fxloom.operators.partitioning import repartition_by_key
from fxloom.operators.reports import rank_report
from fxloom.runtime import EmptyInputError, RunContext, materialize, run_concurrently
from fxloom.sources.lake import Lake, TableSpec

_RECENT_CHANGE_TABLES = (tables.RECENT_SUMMARY, tables.CHANGE_RANK, tables.ALERTS)
_ROLLING_VALUE_COLUMNS = ("change_pct", "rolling_volatility", "rolling_mean_pct")

log = logging.getLogger(__name__)


def _compute_gold_table(
    spec: TableSpec, changes: DataFrame, settings: Settings
) -> DataFrame:
    match spec:
        case tables.RECENT_SUMMARY:
            return metrics.recent_summary(changes)
        case tables.CHANGE_RANK:
            return metrics.change_rank(metrics.recent_summary(changes))
        case tables.ALERTS:
            return metrics.flag_threshold_alerts(
                filter_currencies(changes, [settings.anchor]),
                settings.alert_threshold_pct,
            )
        case tables.CORRELATION:
            return metrics.compute_anchor_correlation(changes, settings.anchor)
        case tables.REGIME_SUMMARY:
            return metrics.regime_summary(changes)
        case tables.ROLLING:
            return metrics.with_rolling_stats(changes, settings.frame_rows)
        case tables.REGIME_CORRELATION:
            return metrics.regime_correlation(changes, settings.anchor)
    raise ValueError(f"{spec.name} is not a gold table")


def _get_recent_start_and_count(
    facts: DataFrame, settings: Settings
) -> tuple[date, int]:
    """Return the recent window's start date and the fact count in one pass. Raise if the fact table is empty."""
    latest_date, n_facts = facts.agg(F.max("rate_date"), count("*")).first()
    if latest_date is None:
        raise EmptyInputError("the fact table is empty")
    return days_before(latest_date, settings.recent_days), n_facts


def build_gold_rows(
    spec: TableSpec,
    facts: DataFrame,
    start: date | None,
    settings: Settings = Settings(),
    n_facts: int = 0,
) -> DataFrame:
    """Compute one gold table from the facts, without ``_updated_at``. The recent window begins at ``start``."""
    if spec == tables.ALERTS:
        facts = filter_currencies(facts, [settings.anchor])
    changes = (
        get_changes_since(facts, start)
        if spec in _RECENT_CHANGE_TABLES
        else daily_change(facts, n_facts)
    )
    return _compute_gold_table(spec, changes, settings)


def refresh_gold(
    lake: Lake,
    facts: DataFrame,
    run: RunContext,
    settings: Settings = Settings(),
    specs: Sequence[TableSpec] = tables.GOLD_TABLES,
) -> None:
    """Overwrite gold tables from a single snapshot of the facts. Nothing is written if the fact table is empty.

    The rolling table contains every daily change. If it is in ``specs``, it is written first and the other
    tables are aggregated from its files, so the history is shuffled by currency only once and never cached.
    That shuffle's partition count scales with the number of fact rows, even when their size in bytes is small.
    """
    start, n_facts = _get_recent_start_and_count(facts, settings)
    lake.create_layers(["gold"])
    rolling_table = lake.table(tables.ROLLING)

    def write_table(spec: TableSpec, df: DataFrame) -> None:
        n_rows = n_facts if spec == tables.ROLLING else 0
        lake.table(spec).replace(
            df.withColumn("_updated_at", run.timestamp), n_rows=n_rows
        )

    def build_from_facts(spec: TableSpec) -> None:
        write_table(spec, build_gold_rows(spec, facts, start, settings, n_facts))

    def build_from_rolling(spec: TableSpec) -> None:
        changes = (
            rolling_table.read_since(start)
            if spec in _RECENT_CHANGE_TABLES
            else rolling_table.read()
        )
        write_table(spec, _compute_gold_table(spec, changes, settings))

    build = build_from_facts
    if tables.ROLLING in specs:
        build_from_facts(tables.ROLLING)
        build = build_from_rolling
    run_concurrently(
        lake.spark, [partial(build, spec) for spec in specs if spec != tables.ROLLING]
    )


def write_rank_report(lake: Lake) -> None:
    """Write the full stored ranking, sorted by rank and formatted for display, and log the output path."""
    report_table = lake.table(tables.RANK_LISTING)
    observation = Observation()
    report_table.replace(
        rank_report(lake.read(tables.CHANGE_RANK)).observe(
            observation, count("*").alias("n")
        )
    )
    log.info(
        "all %d ranks are listed in order in %s",
        observation.get.get("n", 0),
        *report_table.folders(),
    )


def refresh_rolling(
    lake: Lake,
    facts: DataFrame,
    new_facts: DataFrame,
    run: RunContext,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally update the rolling table for ``new_facts``, the rows most recently added to ``facts``.

    A late-arriving rate affects the next change and the window frames containing either row. Only those are
    recomputed, and only their years and buckets are rewritten. Returns the upserted rows, with ``outcome`` set
    to ``inserted`` or ``updated``.
    """
    table = lake.table(tables.ROLLING)
    earliest_dates = new_facts.groupBy("currency").agg(
        F.min("rate_date").alias("start")
    )
    start_dates = materialize(earliest_dates)
    min_date, buckets = start_dates.agg(
        F.min("start"), collect_set(table.bucket())
    ).first()
    existing = table.read_since(min_date or date.max, buckets).select(
        *FACT_KEY, struct(*_ROLLING_VALUE_COLUMNS).alias("_stored")
    )
    changed = (
        metrics.recompute_rolling_stats(facts, start_dates, settings.frame_rows)
        .join(repartition_by_key(existing, *FACT_KEY), FACT_KEY, "left")
        .filter(~struct(*_ROLLING_VALUE_COLUMNS).eqNullSafe(col("_stored")))
        .withColumns(
            {
                "outcome": expr("if(_stored is null, 'inserted', 'updated')"),
                "_updated_at": run.timestamp,
            }
        )
        .select(*table.columns, "outcome")
    )
    return table.upsert(changed, FACT_KEY)
