"""Replay a stored log through a streaming job to rebuild the job's tables from scratch."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, floor
from pyspark.sql.streaming import StreamingQuery

from fxloom.functions.dates import date_literal
from fxloom.operators.partitioning import spread
from fxloom.runtime import run_concurrently
from fxloom.sources.feeds import (
    history_stream,
    request_stream,
    snapshot_stream,
    with_headings,
)
from fxloom.sources.folders import Folder
from fxloom.sources.formats import WRITE_OPTIONS

DELIVERIES = 3


class LogSpec(NamedTuple):
    """Settings for writing a log to files and reading it back as a stream."""

    arrival_time: str
    spread_by: str
    format: str
    watch: Callable[[SparkSession, str], DataFrame]


HISTORY_LOG = LogSpec("landed_at", "ref_date", "csv", history_stream)
SNAPSHOT_LOG = LogSpec("fetched_at", "fetch_id", "json", snapshot_stream)
REQUEST_LOG = LogSpec("asked_at", "request_id", "json", request_stream)


def replay(
    df: DataFrame,
    spec: LogSpec,
    folder: str,
    job: Callable[[DataFrame], StreamingQuery],
    n_deliveries: int = DELIVERIES,
) -> None:
    """Split a log into deliveries of whole days, land them oldest first, and run ``job`` on the stream after each.

    Each delivery is moved into the source folder by a single rename, so the stream never reads a partial one.
    The job stops once it has processed the available data and resumes from its checkpoint for the next delivery.
    """
    arrival_date = col(spec.arrival_time).cast("date")
    dates = [day for (day,) in df.select(arrival_date).distinct().collect()]
    if None in dates:
        raise ValueError(f"a row of the log has no {spec.arrival_time}")
    first_date = min(dates, default=date.min)
    last_date = max(dates, default=date.min)
    n_days = (last_date - first_date).days + 1
    delivery_ids = sorted(
        {(day - first_date).days * n_deliveries // n_days for day in dates}
    )
    delivery_col = floor(
        datediff(arrival_date, date_literal(first_date)) * n_deliveries / n_days
    )

    def write_delivery(delivery_id: int) -> None:
        # A single write partitioned by delivery would make each task sort its entire input.
        delivery_df = spread(df, spec.spread_by).filter(delivery_col == delivery_id)
        output_df = with_headings(delivery_df) if spec.format == "csv" else delivery_df
        output_df.write.options(**WRITE_OPTIONS[spec.format]).save(
            f"{folder}/waiting/delivery={delivery_id}", spec.format
        )

    run_concurrently(
        df.sparkSession,
        [partial(write_delivery, delivery_id) for delivery_id in delivery_ids],
    )
    landing_folder = Folder(df.sparkSession, folder)
    landing_folder.create("inbox")
    stream = spec.watch(df.sparkSession, f"{folder}/inbox")
    for delivery_id in delivery_ids:
        landing_folder.rename(
            f"waiting/delivery={delivery_id}", f"inbox/delivery={delivery_id}"
        )
        job(stream).awaitTermination()
