"""Build a SparkSession with settings tuned for this library. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, inputs are small and on local disk, so use smaller splits and list files without a Spark job.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the ``spark-submit`` master if ``cores`` is None."""
    builder = SparkSession.builder.appName("fxloom").config(map=_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
