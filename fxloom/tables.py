"""Definitions of the lake tables maintained by the batch jobs.

Currency cardinality grows with the data, so no table has a partition per currency. Time series are
partitioned by year and by a hash bucket of the currency. A merge rewrites only the affected years and buckets,
and a single-currency read scans only one bucket, where each year of that currency is sorted within one file.
"""

from fxloom.sources.inputs import SCHEMAS
from fxloom.sources.lake import DatePartitioning, TableSpec

SERIES_LAYOUT = {
    "partition_by": DatePartitioning("rate_date", "year"),
    "bucket_by": "currency",
    "sort_by": ("currency", "rate_date"),
}

_LINEAGE_COLUMNS = "_ingested_at timestamp_ntz, _source string, _run_id string"
_UPDATED_AT_COLUMN = "_updated_at timestamp_ntz"

SNAPSHOT = TableSpec(
    "bronze",
    "snapshot",
    f"base string, currency string, ref_date string, rate double, {_LINEAGE_COLUMNS}",
    partition_by="base",
)
HISTORY = TableSpec(
    "bronze",
    "history",
    f"ref_date string, currency string, rate double, base string, year_month string, {_LINEAGE_COLUMNS}",
    partition_by="year_month",
    rebalance=True,
)
MISSING_COUNTRIES = TableSpec(
    "bronze", "missing_countries", "country string, currency string"
)
ACCEPTED_LINES = TableSpec("bronze", "accepted_lines", SCHEMAS["rate_feed"])
QUARANTINE = TableSpec("bronze", "quarantine", f"{SCHEMAS['rate_feed']}, reason string")

CURRENCY_DIM = TableSpec(
    "silver", "currency_dim", SCHEMAS["rate_versions"], partition_by="is_current"
)
OPEN_PARTITION = ("true",)
NUMBERED_DIM = TableSpec(
    "silver",
    "numbered_dim",
    "currency string, version_no bigint, rate double, eff_start date, eff_end date, is_current boolean",
    partition_by="is_current",
)
RATES = TableSpec(
    "silver",
    "rates",
    "currency string, rate_date date, rate double, base string, regime string, "
    "revision int, processed_at timestamp_ntz",
    **SERIES_LAYOUT,
)

RECENT_SUMMARY = TableSpec(
    "gold",
    "recent_summary",
    "currency string, latest_rate double, mean_pct double, max_pct double, min_pct double, "
    f"volatility double, n_days bigint, {_UPDATED_AT_COLUMN}",
)
CHANGE_RANK = TableSpec(
    "gold",
    "change_rank",
    f"currency string, latest_rate double, mean_pct double, volatility double, change_rank bigint, {_UPDATED_AT_COLUMN}",
)
RANK_LISTING = TableSpec(
    "reports",
    "rank_listing",
    "change_rank bigint, currency string, latest_rate double, mean_pct double, volatility double",
)
ALERTS = TableSpec(
    "gold",
    "alerts",
    "rate_date date, currency string, rate double, change_pct double, flag string",
)
CORRELATION = TableSpec(
    "gold",
    "correlation",
    f"currency string, correlation double, n_days bigint, {_UPDATED_AT_COLUMN}",
)
REGIME_SUMMARY = TableSpec(
    "gold",
    "regime_summary",
    "currency string, regime string, mean_pct double, volatility double, min_pct double, max_pct double, "
    f"n_days bigint, first_date date, last_date date, {_UPDATED_AT_COLUMN}",
    partition_by="regime",
)
ROLLING = TableSpec(
    "gold",
    "rolling",
    "currency string, rate_date date, regime string, rate double, change_pct double, "
    f"rolling_volatility double, rolling_mean_pct double, {_UPDATED_AT_COLUMN}",
    **SERIES_LAYOUT,
)
REGIME_CORRELATION = TableSpec(
    "gold",
    "regime_correlation",
    f"currency string, regime string, correlation double, n_days bigint, {_UPDATED_AT_COLUMN}",
    partition_by="regime",
)

GOLD_TABLES = (
    RECENT_SUMMARY,
    CHANGE_RANK,
    ALERTS,
    CORRELATION,
    REGIME_SUMMARY,
    ROLLING,
    REGIME_CORRELATION,
)
SERVED_GOLD_TABLES = tuple(spec for spec in GOLD_TABLES if spec is not CHANGE_RANK)

CHUNKS = TableSpec(
    "index",
    "chunks",
    "source string, chunk_no int, text string, embedding array<float>, edition binary",
)
VECTORS = TableSpec(
    "index", "vectors", "model string, digest binary, embedding array<float>"
)
