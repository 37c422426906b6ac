"""Versioned Parquet tables with atomic commits, organized in bronze, silver and gold layers.

Spark's overwrite deletes data before writing, and its append exposes files one at a time. Here every write
goes to a new folder and is then committed by a numbered manifest that lists the table's folders. Readers use
the latest manifest, so they never see a partial write, and a job can read the table it is overwriting.
Files are never deleted; ``Table.unused_folders`` lists the folders that a retention job may remove.
Each table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from fxloom.functions.dates import date_literal
from fxloom.operators.partitioning import (
    repartition_by_key,
    rebalance_skewed,
    can_broadcast,
    rebalance,
    estimate_partition_count,
)
from fxloom.runtime import materialize_with_metric, new_scratch_path
from fxloom.sources.folders import Folder

LAYERS = ("bronze", "silver", "gold")
BUCKETS_CONFIG_KEY = "spark.fxloom.lake.buckets"
DEFAULT_BUCKETS = 4

log = logging.getLogger(__name__)


class DatePartitioning(NamedTuple):
    """Hidden partitioning by the year or month of a date column. Adds no column to the table schema."""

    column: str
    unit: str

    @property
    def sql(self) -> str:
        year = f"year({self.column})"
        return year if self.unit == "year" else f"{year} * 100 + month({self.column})"

    def of(self, day: date) -> int:
        """Return the period that contains a date, such as 2020 or 202003."""
        return day.year if self.unit == "year" else day.year * 100 + day.month

    def start(self, period: int) -> date:
        return (
            date(period, 1, 1) if self.unit == "year" else date(*divmod(period, 100), 1)
        )


@dataclass(frozen=True)
class TableSpec:
    """The name, declared schema and file layout of a table.

    Rows with the same value in the first ``sort_by`` column are written by one task, so group sizes must be bounded.
    Set ``rebalance`` for a table with so many partitions that every task would write a small file to each.
    ``bucket_by`` splits each period into hash buckets of that column, giving partitions such as ``2020/3``, so that
    updating one key does not rewrite other buckets. A table keeps the bucket count it was created with.
    """

    layer: str
    name: str
    schema: str
    partition_by: str | DatePartitioning | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = False
    bucket_by: str | None = None


class _TableVersion(NamedTuple):
    number: int = 0
    folders: Sequence[str] = ()
    progress: int | str | None = None
    buckets: int | None = None


def _partition_value(folder: str) -> str:
    return "/".join(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def period_of(partition: str) -> int:
    return int(partition.partition("/")[0])


def bucket_of(partition: str) -> int:
    return int(partition.partition("/")[2] or 0)


class Table:
    """A versioned Parquet table in a lake."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._data = Folder(spark, path)
        self._versions = Folder(spark, f"{path}/_versions")
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.names

    def _latest(self) -> _TableVersion:
        manifests = self._versions.names()
        if manifests:
            return _TableVersion(**json.loads(self._versions.read_text(manifests[-1])))
        return _TableVersion(buckets=self._buckets_when_new())

    def _buckets_when_new(self) -> int | None:
        return (
            int(self.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
            if self.spec.bucket_by
            else None
        )

    def bucket(self) -> Column:
        """Return the expression for a row's bucket ID, or a literal 0 if the table is not bucketed."""
        return F.expr(self._levels(self._latest()).get("bucket", "0"))

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table does not exist."""
        return self._latest().number

    def exists(self) -> bool:
        return bool(self._versions.names())

    def progress(self) -> int | str | None:
        """Return the progress marker stored with the latest commit, such as a batch ID."""
        return self._latest().progress

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [f"{self.path}/{folder}" for folder in self._latest().folders]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, which no new reader will open."""
        referenced = {folder.partition("/")[0] for folder in self._latest().folders}
        return [
            f"{self.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted({_partition_value(folder) for folder in self._latest().folders})

    def partition_sizes(self) -> DataFrame:
        """Return the row count (``n_rows``) for each partition folder name (``partition_name``)."""
        file_counts = (
            self.read().select("_metadata.file_path").groupBy("file_path").count()
        )
        folder = F.expr(
            "url_decode(replace(element_at(split(file_path, '/'), -2), '+', '%2B'))"
        )
        return file_counts.groupBy(folder.alias("partition_name")).agg(
            F.sum("count").alias("n_rows")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty if the table does not exist."""
        return self._read(lambda value: partitions is None or value in partitions)

    def read_since(
        self, start_date: date, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read rows on or after a date, optionally from some buckets. Earlier periods are pruned before listing."""
        partitioning = self.spec.partition_by
        df = self._read(
            lambda value: period_of(value) >= partitioning.of(start_date)
            and (buckets is None or bucket_of(value) in buckets)
        )
        return df.filter(col(partitioning.column) >= date_literal(start_date))

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets across all periods."""
        return self._read(lambda value: bucket_of(value) in buckets)

    def read_key(self, key: str) -> DataFrame:
        """Read the rows whose ``bucket_by`` column equals ``key``. Other buckets are pruned before listing."""
        key_df = self.spark.range(0, 1, 1, 1).select(
            lit(key).alias(self.spec.bucket_by)
        )
        return self.read_buckets([key_df.select(self.bucket()).first()[0]]).filter(
            col(self.spec.bucket_by) == key
        )

    def _read(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folder in self._latest().folders
            if partition_filter(_partition_value(folder))
        ]
        reader = self.spark.read.schema(self.schema)
        if not paths or not isinstance(self.spec.partition_by, str):
            return reader.parquet(*paths)
        # Spark writes empty strings to the null partition. No partition column is nullable, so null means "".
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.fillna("", [self.spec.partition_by]).select(self.columns)

    def replace(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = True,
        skewed: bool = False,
        n_rows: int = 0,
        verify: Callable[[], None] | None = None,
        progress: int | str | None = None,
    ) -> bool:
        """Overwrite the table with ``df`` and return whether a new version was committed.

        A partitioned table is left unchanged if ``df`` is empty and ``allow_empty`` is false. ``verify`` runs
        between the write and the commit, and can raise to abort the commit. For a rebalanced table, ``skewed``
        indicates that a few partitions receive most of the rows. For a sorted table, ``n_rows`` is the estimated
        input row count, which file sizes may understate.
        """
        base_version = self._latest()
        new_folders = self._write(df, base_version, skewed=skewed, n_rows=n_rows)
        if verify is not None:
            verify()
        if not new_folders and not allow_empty:
            return False
        self._publish(
            _TableVersion(
                base_version.number + 1, new_folders, progress, base_version.buckets
            )
        )
        return True

    def append(
        self,
        df: DataFrame,
        *,
        dropping: Collection[str] = (),
        progress: int | str | None = None,
    ) -> None:
        """Atomically drop the partitions in ``dropping``, append ``df`` and record ``progress``.

        The table is created if it does not exist. Otherwise, no version is committed if nothing changed.
        """
        base_version = self._latest()
        retained_folders = [
            folder
            for folder in base_version.folders
            if _partition_value(folder) not in dropping
        ]
        folders = retained_folders + self._write(df, base_version)
        progress = base_version.progress if progress is None else progress
        if not base_version.number or (folders, progress) != (
            base_version.folders,
            base_version.progress,
        ):
            self._publish(
                _TableVersion(
                    base_version.number + 1, folders, progress, base_version.buckets
                )
            )

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize ``df`` and return it with the table partitions that its rows belong to."""
        partition_cols = (
            F.expr(expr).cast("string")
            for expr in self._levels(self._latest()).values()
        )
        staged, affected_partitions = materialize_with_metric(
            df, collect_set(concat_ws("/", *partition_cols))
        )
        return staged, list(affected_partitions or ())

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert ``df``, replacing existing rows that match on ``keys``, and return the staged input.

        Only affected partitions are rewritten. Keys too large to broadcast are repartitioned to bound join task size.
        """
        staged, affected_partitions = self.stage(df)
        if affected_partitions or not self.exists():
            existing = self.read(affected_partitions)
            incoming_keys = staged.select(*keys)
            if not can_broadcast(incoming_keys) and (
                n_partitions := estimate_partition_count(existing)
            ):
                # The existing rows adopt this partitioning. Spark would push the join below a repartition on their side.
                incoming_keys = incoming_keys.repartition(n_partitions, *keys)
            unmatched = existing.join(incoming_keys, list(keys), "left_anti")
            self.append(
                unmatched.unionByName(staged.select(self.columns)),
                dropping=affected_partitions,
            )
        return staged

    def compact(self) -> None:
        """Compact the small files left by appends, using the bucket count configured in the session."""
        base_version = self._latest()._replace(buckets=self._buckets_when_new())
        self._publish(
            base_version._replace(
                number=base_version.number + 1,
                folders=self._write(self.read(), base_version),
            )
        )

    def _levels(self, version: _TableVersion) -> dict[str, str]:
        """Map each partition column name to its SQL expression, in folder nesting order."""
        partitioning = self.spec.partition_by
        if not isinstance(partitioning, DatePartitioning):
            return {partitioning: partitioning} if partitioning else {}
        bucket_exprs = (
            {"bucket": f"pmod(hash({self.spec.bucket_by}), {version.buckets})"}
            if version.buckets
            else {}
        )
        return {partitioning.unit: partitioning.sql, **bucket_exprs}

    def _write(
        self,
        df: DataFrame,
        base_version: _TableVersion,
        *,
        skewed: bool = False,
        n_rows: int = 0,
    ) -> list[str]:
        """Write ``df`` to a new, uncommitted folder and return the relative paths of its data folders."""
        spec = self.spec
        folder = f"write=v{base_version.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        df = df.selectExpr(
            *(f"cast({f.name} as {f.dataType.simpleString()})" for f in self.schema)
        )
        partition_exprs = self._levels(base_version)
        df = df.withColumns(
            {name: F.expr(expr) for name, expr in partition_exprs.items()}
        )
        if spec.sort_by:
            # Spark skips this shuffle if the input is already partitioned by the key, as it is after a window.
            df = repartition_by_key(
                df, spec.sort_by[0], n_rows=n_rows
            ).sortWithinPartitions(*partition_exprs, *spec.sort_by)
        elif spec.rebalance:
            df = (
                rebalance_skewed(df, *partition_exprs)
                if skewed
                else rebalance(df, *partition_exprs)
            )
        df.write.parquet(f"{self.path}/{folder}", partitionBy=list(partition_exprs))
        return (
            self._data.matching(
                "/".join([folder, *(f"{name}=*" for name in partition_exprs)])
            )
            if partition_exprs
            else [folder]
        )

    def _publish(self, version: _TableVersion) -> None:
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(version._asdict())
        )


class Lake:
    """A collection of tables under one storage root, with one folder per layer.

    All state is stored in files, so it persists across sessions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch folder."""
        root = new_scratch_path(spark, "lake")
        log.info("writing tables and models under %s", root)
        return cls(spark, root)

    def create_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Create any missing layer folders."""
        root = Folder(self.spark, self.root)
        for layer in layers:
            root.create(layer)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()
