"""Streaming queries. Each replays a stored log in several batches and returns the final state of its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fxloom.operators.dimension import version_timeline
from fxloom.queries import shared_sql as sql
from fxloom.runtime import materialize
from fxloom.sources.inputs import read_tables
from fxloom.sources.lake import Lake
from fxloom.streaming import history, requests, snapshots
from fxloom.streaming.replay import (
    HISTORY_LOG,
    REQUEST_LOG,
    SNAPSHOT_LOG,
    LogSpec,
    replay,
)
from fxloom.tables import NUMBERED_DIM


def _replay_stream(
    log_spec: LogSpec,
    job: Callable[..., StreamingQuery],
    df: DataFrame,
    *lookups: DataFrame,
) -> Lake:
    lake = Lake.scratch(df.sparkSession)
    replay(
        df, log_spec, f"{lake.root}/landing", lambda stream: job(stream, lake, *lookups)
    )
    return lake


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming loads into an insert-only fact table, writing each currency and date exactly once."""
    inputs = read_tables(spark, data_dir, "rate_feed", "currency_map", "regime_ranges")
    return _replay_stream(HISTORY_LOG, history.ingest_facts, *inputs).read(
        history.STREAMED_RATES
    )


STREAM_FACT_INGEST_SQL = f"""
WITH {sql.VALID_RATES_CTE}
SELECT currency, rate_date, rate, {sql.REGIME_EXPR} AS regime, landed_at FROM backfill
QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY landed_at, rate DESC) = 1
"""


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly open, high, low and close (OHLC) bars as new, late and revised records arrive."""
    inputs = read_tables(spark, data_dir, "rate_feed", "currency_map")
    return (
        _replay_stream(HISTORY_LOG, history.keep_weekly_bars, *inputs)
        .read(history.WEEKLY_BARS)
        .drop("days")
    )


STREAM_WEEKLY_BARS_SQL = f"""
WITH {sql.VALID_RATES_CTE},
days AS (SELECT currency, rate_date, arg_max(rate, (landed_at, rate)) AS rate FROM valid GROUP BY ALL)
SELECT currency, date_trunc('week', rate_date)::DATE AS week_start, arg_min(rate, rate_date) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, rate_date) AS close_rate, count(*) AS n_days
FROM days GROUP BY 1, 2
"""


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the row count, rejected records and lag of each history feed load."""
    inputs = read_tables(spark, data_dir, "rate_feed", "currency_map")
    return _replay_stream(HISTORY_LOG, history.monitor_loads, *inputs).read(
        history.LOAD_MONITOR
    )


STREAM_LOAD_MONITOR_SQL = f"""
WITH {sql.VALID_RATES_CTE},
good AS (
    SELECT landed_at::DATE AS load_date, count(*) AS n_valid,
           count(*) FILTER (rate_date < landed_at::DATE - 7) AS n_old, max(rate_date) AS newest_date
    FROM valid GROUP BY 1
)
SELECT load_date, n_rows, coalesce(n_valid, 0) AS n_valid, coalesce(n_old, 0) AS n_old, newest_date,
       (load_date - newest_date)::INTEGER AS lag_days
FROM (SELECT landed_at::DATE AS load_date, count(*) AS n_rows FROM rate_feed GROUP BY 1)
LEFT JOIN good USING (load_date)
"""


def stream_dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 dimension from incoming snapshots, inserting new currencies as they appear."""
    inputs = read_tables(spark, data_dir, "snapshot_payloads", "currency_map")
    return _replay_stream(SNAPSHOT_LOG, snapshots.keep_dimension, *inputs).read(
        NUMBERED_DIM
    )


STREAM_DIMENSION_VERSIONS_SQL = sql.build_versions_query(
    f"""{sql.QUOTES_CTE},
series AS (SELECT currency, fetched_at AS moment, max(rate) AS rate FROM quotes WHERE base = 'USD' GROUP BY ALL)"""
)


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit 3 percent drop alerts for every currency from live snapshots, before the weekly history load arrives."""
    inputs = read_tables(spark, data_dir, "snapshot_payloads", "currency_map")
    return _replay_stream(SNAPSHOT_LOG, snapshots.keep_alerts, *inputs).read(
        snapshots.LIVE_ALERTS
    )


STREAM_MOVE_ALERTS_SQL = f"""
WITH {sql.QUOTES_CTE},
closes AS (SELECT currency, ref_date AS rate_date, rate FROM daily_quotes WHERE base = 'USD'),
{sql.build_changes_cte("closes")}
SELECT currency, rate_date AS ref_date, rate, previous_rate, change_pct, 'FX_ALERT' AS flag
FROM changes WHERE change_pct < -3
"""


def stream_request_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each incoming request once, using the dimension versions effective on the requested date."""
    quote_requests, versions = read_tables(
        spark, data_dir, "quote_requests", "rate_versions"
    )
    lake = _replay_stream(
        REQUEST_LOG,
        requests.price_requests,
        quote_requests,
        materialize(version_timeline(versions)),
    )
    return lake.read(requests.PRICED_REQUESTS).drop("asked_at")


def _effective_rate_sql(currency_col: str) -> str:
    return f"""if(r.{currency_col} = 'USD', 1e0, (
        SELECT arg_max(v.rate, (eff_start, v.rate)) FROM rate_versions v
        WHERE v.currency = r.{currency_col} AND isfinite(v.rate) AND v.rate > 0
          AND eff_start <= price_date AND price_date < eff_end))"""


STREAM_REQUEST_PRICING_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT request_id, currency, per_currency, price_date,
       {_effective_rate_sql("currency")} / {_effective_rate_sql("per_currency")} AS cross_rate
FROM requests r
"""
