"""Runtime utilities for all jobs: run context, shared scratch storage and concurrent execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from fxloom.functions.dates import timestamp_literal

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")
_checkpoint_dir_lock = threading.Lock()


class EmptyInputError(RuntimeError):
    """Raised to abort a job that would overwrite valid tables with empty ones."""


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyInputError`` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"{description} is empty")
    return df


@dataclass(frozen=True)
class RunContext:
    """The ID and UTC start time of a run. Passing it explicitly keeps audit columns reproducible."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @property
    def timestamp(self) -> Column:
        return timestamp_literal(self.started_at)

    def stamp_lineage(self, df: DataFrame, source: str) -> DataFrame:
        """Add lineage columns for the ingestion time, source and run ID."""
        return df.withColumns(
            {
                "_ingested_at": self.timestamp,
                "_source": lit(source),
                "_run_id": lit(self.run_id),
            }
        )


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fxloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory that is removed
    when the process exits.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            shared_dir = _get_process_temp_dir().name
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage by checkpointing to the shared directory, preserving partitions and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet in the shared directory and reading it back.

    Unlike a checkpoint, the result has size statistics and supports column pruning and predicate pushdown.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")))
    return materialized, observation.get.get("value")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent steps concurrently, so that small steps use the cores that large ones leave idle.

    Results are returned in the order of ``steps``. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
