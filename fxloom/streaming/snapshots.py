"""Streaming jobs for the snapshot service's responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fxloom.config import ALERT_THRESHOLD_PCT, VERSION_THRESHOLD_PCT
from fxloom.operators.changes import get_changes_since
from fxloom.operators.dimension import chain_versions, version_openers
from fxloom.operators.facts import FACT_KEY, dedup_by_key, dedup_by_max_rate
from fxloom.operators.metrics import flag_threshold_alerts
from fxloom.operators.quotes import dollar_based, snapshot_quotes
from fxloom.sources.lake import Lake, DatePartitioning, TableSpec, bucket_of, period_of
from fxloom.streaming.sink import start_table_sink
from fxloom.tables import NUMBERED_DIM, OPEN_PARTITION

DAILY_CLOSES = TableSpec(
    "silver",
    "daily_closes",
    "currency string, rate_date date, fetched_at timestamp_ntz, rate double",
    partition_by=DatePartitioning("rate_date", "month"),
    bucket_by="currency",
)
LIVE_ALERTS = TableSpec(
    "gold",
    "live_alerts",
    "currency string, ref_date date, rate double, previous_rate double, change_pct double, flag string",
    partition_by=DatePartitioning("ref_date", "month"),
)


def update_rate_versions(
    lake: Lake,
    quotes: DataFrame,
    batch_id: int,
    threshold_pct: float = VERSION_THRESHOLD_PCT,
) -> None:
    """Merge a batch of USD quotes into the SCD Type 2 dimension, inserting any new currencies.

    Reprocessing the same quotes could reopen versions, so the table stores the last committed batch ID.
    """
    table = lake.table(NUMBERED_DIM)
    if table.progress() == batch_id:
        return
    incoming_quotes = dedup_by_max_rate(quotes, ["currency", "fetched_at"]).selectExpr(
        "*", "cast(fetched_at as date) as eff_start", "1L as version_no"
    )
    current_versions = table.read(OPEN_PARTITION).select(
        "currency", "rate", "eff_start", "version_no"
    )
    version_starts = version_openers(
        incoming_quotes.unionByName(current_versions, allowMissingColumns=True),
        "fetched_at",
        threshold_pct,
    )
    table.append(
        chain_versions(version_starts, "fetched_at"),
        dropping=OPEN_PARTITION,
        progress=batch_id,
    )


def keep_dimension(
    payloads: DataFrame,
    lake: Lake,
    currency_map: DataFrame,
    threshold_pct: float = VERSION_THRESHOLD_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the SCD Type 2 dimension. Fetches must arrive as whole days, in date order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_rate_versions(
            lake,
            snapshot_quotes(dollar_based(batch_df), currency_map),
            batch_id,
            threshold_pct,
        )

    return start_table_sink(payloads, lake, NUMBERED_DIM, process_batch, every)


def update_live_alerts(
    lake: Lake, quotes: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> None:
    """Merge USD quotes into the daily closes and recompute their buckets' alerts from the earliest affected month.

    A late quote can change a day's close or fill a gap before it, so alerts may be added, updated or removed.
    """
    closes_table = lake.table(DAILY_CLOSES)
    alerts_table = lake.table(LIVE_ALERTS)
    dated_quotes = quotes.withColumn("rate_date", col("fetched_at").cast("date"))
    incoming_quotes, affected_partitions = closes_table.stage(
        dedup_by_max_rate(dated_quotes, [*FACT_KEY, "fetched_at"])
    )
    if not affected_partitions:
        return
    closes_table.append(
        dedup_by_key(
            closes_table.read(affected_partitions).unionByName(incoming_quotes),
            FACT_KEY,
            "fetched_at",
        ),
        dropping=affected_partitions,
    )
    earliest_month = min(map(period_of, affected_partitions))
    buckets = sorted(set(map(bucket_of, affected_partitions)))
    changes = get_changes_since(
        closes_table.read_buckets(buckets),
        DAILY_CLOSES.partition_by.start(earliest_month),
    )
    updated_alerts = flag_threshold_alerts(changes, threshold_pct).withColumnRenamed(
        "rate_date", "ref_date"
    )
    months = [
        month for month in alerts_table.partitions() if int(month) >= earliest_month
    ]
    alerts_table.append(
        alerts_table.read(months)
        .filter(~closes_table.bucket().isin(buckets))
        .unionByName(updated_alerts),
        dropping=months,
    )


def keep_alerts(
    payloads: DataFrame,
    lake: Lake,
    currency_map: DataFrame,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains drop alerts for every currency. Fetches may arrive out of order."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_live_alerts(
            lake, snapshot_quotes(dollar_based(batch_df), currency_map), threshold_pct
        )

    return start_table_sink(payloads, lake, LIVE_ALERTS, process_batch, every)
