"""A ``foreachBatch`` sink for updating lake tables from a stream.

Late data must never be dropped, so a watermark cannot be used to evict per-key state. The jobs instead
keep that state in their own tables, where each micro-batch reads only the affected partitions. Updates are
idempotent, so no rows are lost or duplicated when Spark replays a batch after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fxloom.sources.lake import Lake, TableSpec


def start_table_sink(
    stream: DataFrame,
    lake: Lake,
    spec: TableSpec,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that updates a table, resuming from its checkpoint if there is one.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{spec.name}"
    ).start()
