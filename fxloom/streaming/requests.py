"""Streaming job that prices users' rate requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fxloom.operators.pricing import clean_requests, price_from_versions
from fxloom.sources.lake import Lake, DatePartitioning, TableSpec
from fxloom.streaming.sink import start_table_sink

PRICED_REQUESTS = TableSpec(
    "gold",
    "priced_requests",
    "request_id bigint, currency string, per_currency string, price_date date, cross_rate double, "
    "asked_at timestamp_ntz",
    partition_by=DatePartitioning("asked_at", "month"),
)


def answer_new_requests(lake: Lake, requests: DataFrame, timeline: DataFrame) -> None:
    """Price and append the requests that are not already in the table.

    Duplicates have the same ``asked_at`` as the original, so only the batch's month partitions are scanned.
    """
    table = lake.table(PRICED_REQUESTS)
    new_requests = clean_requests(requests)
    if table.exists():
        new_requests, affected_partitions = table.stage(new_requests)
        new_requests = new_requests.join(
            table.read(affected_partitions), "request_id", "left_anti"
        )
    table.append(price_from_versions(new_requests, timeline))


def price_requests(
    requests: DataFrame, lake: Lake, timeline: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that prices each request once from a ``version_timeline``. Requests may arrive out of order."""
    return start_table_sink(
        requests,
        lake,
        PRICED_REQUESTS,
        lambda batch_df, _: answer_new_requests(lake, batch_df, timeline),
        every,
    )
