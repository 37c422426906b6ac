"""Size estimation, repartitioning and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fxloom.runtime import materialize

ROWS_PER_SALT = 2_000_000
# Caps the broadcast list of hot keys. Any further keys are joined unsalted, with the same result.
MAX_HOT_KEYS = 10_000
# Maximum number of keys inlined in an IN filter. Larger key sets use a join, with the same result.
MAX_LISTED_KEYS = 1_000
# Target Parquet input size per sort or aggregation task, roughly one million rates.
STORED_BYTES_PER_TASK = 4 << 20
# Equivalent per-task target for inputs with a known row count.
ROWS_PER_TASK = 1_000_000

_BYTES_PER_PARQUET_BYTE = {"parquet": 1, "csv": 8}
_TASKS_PER_SLICE = 8
_SMALLEST_SPLIT_BYTES = 4 << 20
_WORTH_A_TASK_BYTES = 64 << 10
_PACKED_TASK_BYTES = 16 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether a result is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize expensive per-row work.

    An input that is large enough to use every core is returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    n_partitions = min(parallelism, size_bytes // _WORTH_A_TASK_BYTES)
    if n_partitions <= 2 * (1 + size_bytes // _SMALLEST_SPLIT_BYTES):
        return rows
    return rows.repartition(n_partitions, *keys)


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Distribute distinct rows across all shuffle partitions before a large fan-out that Spark cannot estimate."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *rows.columns
    )


def coalesce_small_files(rows: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to reduce task overhead. Spark assigns only 32 such files per task."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        max(parallelism, estimate_size_bytes(rows) // _PACKED_TASK_BYTES)
    )


def estimate_partition_count(rows: DataFrame, n_rows: int = 0) -> int | None:
    """Return a partition count sized for the largest file source of ``rows``, or None if one per core is enough.

    Spark sizes post-shuffle partitions by compressed bytes and never exceeds the session's shuffle partition
    count, so memory use per task would grow with the table. The result is a power of two, like a typical table
    bucket count, so that each task writes to a single bucket.

    Stable rates compress so well that small files can hold many rows. Pass the input's row count as ``n_rows``,
    when known, to bound partition size in that case too.
    """
    n_partitions = _partition_count_for_size(rows, n_rows)
    return (
        n_partitions
        if n_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _partition_count_for_size(rows: DataFrame, n_rows: int = 0) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = max(
        _estimate_parquet_bytes(leaves.apply(i)) for i in range(leaves.size())
    )
    return (
        1
        << max(
            size_bytes // STORED_BYTES_PER_TASK, n_rows // ROWS_PER_TASK
        ).bit_length()
    )


def _estimate_parquet_bytes(source) -> int:
    """Estimate the Parquet-equivalent size of a source's files. Return 0 if it has no reliable size statistics."""
    ratio = source.nodeName() == "LogicalRelation" and _BYTES_PER_PARQUET_BYTE.get(
        str(source.relation())
    )
    return int(str(source.stats().sizeInBytes())) // ratio if ratio else 0


def repartition_by_key(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition by ``keys``, scaling with input size. Repeating with the same ``n_rows`` adds no shuffle."""
    n_partitions = estimate_partition_count(rows, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions
        else rows.repartition(*keys)
    )


def repartition_for_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition stored rows by the join ``keys`` and hint a sort-merge join if they exceed ``ROWS_PER_TASK``.

    Otherwise Spark would broadcast any input with small files regardless of row count, and every task would hold
    all of it in memory.
    """
    n_rows = rows.count()
    return (
        repartition_by_key(rows, *keys, n_rows=n_rows).hint("merge")
        if n_rows > ROWS_PER_TASK
        else rows
    )


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Cluster each key's rows into a few partitions, so that a write partitioned by ``keys`` produces few files.

    Larger inputs use more salts per key. Duplicate rows from different input partitions are also distributed.
    """
    n_partitions = estimate_partition_count(rows)
    if not n_partitions:
        return rows.hint("rebalance", *keys)
    n_salts = max(1, n_partitions // _TASKS_PER_SLICE)
    salted = rows.withColumn(
        "_slice", pmod(xxhash64(*rows.columns, spark_partition_id()), lit(n_salts))
    )
    return salted.repartition(n_partitions, *keys, "_slice").drop("_slice")


def rebalance_skewed(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance skewed data, giving each key a number of partitions proportional to its row count.

    Range partitioning samples the data to set boundaries, so an input that is too large for one task is read twice.
    """
    min_partitions = _partition_count_for_size(rows)
    if min_partitions == 1:
        return rebalance(rows, *keys)
    n_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    salted = rows.withColumn("_slice", xxhash64(*rows.columns, spark_partition_id()))
    return salted.repartitionByRange(n_partitions, *keys, "_slice").drop("_slice")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    demand: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join large, possibly skewed ``rows`` to a ``lookup`` that has few rows per key.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``rows``. Otherwise hot values of the
    first join key are salted in proportion to their row count, and only their lookup rows are replicated. The salt
    is derived from the input partition ID, so it also distributes exact duplicates and is stable across task
    retries. Salting blocks predicate pushdown, so filter first.

    ``demand`` is a cheaper proxy for ``rows`` when counting the first key. ``counts`` supplies that key and its
    precomputed ``count``. ``condition`` is an additional join predicate.
    """
    join_keys = list(keys)
    if can_broadcast(lookup):
        lookup = broadcast(lookup)
    else:
        if counts is None:
            counts = (rows if demand is None else demand).groupBy(keys[0]).count()
        hot_keys = broadcast(_find_hot_keys(counts, keys[0]))
        n_salts = coalesce("_salts", lit(1))
        # Null keys never match, so their rows can go to any partition.
        partition_id = spark_partition_id()
        row_salt = when(isnull(keys[0]), partition_id).otherwise(
            pmod(partition_id, n_salts)
        )
        lookup_salts = explode(sequence(lit(0), n_salts - 1))
        rows = rows.join(hot_keys, keys[0], "left").select(
            *rows.columns, row_salt.alias("_salt")
        )
        lookup = lookup.join(hot_keys, keys[0], "left").select(
            *lookup.columns, lookup_salts.alias("_salt")
        )
        join_keys.append("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " and ".join(f"`{key}` = `{alias}`" for key, alias in lookup_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return rows.join(
        lookup.withColumnsRenamed(lookup_aliases), join_condition, how
    ).drop("_salt", *lookup_aliases.values())


def _find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    hot_keys = (
        counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(key, ceil(col("count") / ROWS_PER_SALT).alias("_salts"))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key appears in ``keys``, a single string column of distinct values.

    A small key set becomes a filter that is pushed down to the scan. An empty one skips the scan entirely.
    """
    (key,) = keys.columns
    key_values = [value for (value,) in keys.dropna().take(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        return lookup_join(rows, materialize(keys), [key])
    # A single SQL expression needs one JVM call, whereas ``isin`` needs several per value.
    literals = ", ".join(f"string(x'{value.encode().hex()}')" for value in key_values)
    return rows.where(f"`{key}` in ({literals})" if key_values else "false")


def assign_tile_pairs(
    members: DataFrame, group: Sequence[str], member: str, tile_size: int
) -> DataFrame:
    """Assign members to tile pairs so that any two in a group can be compared in exactly one task of bounded size.

    ``members`` must have a ``group_size`` column. Each group is split into tiles of about ``tile_size`` members,
    and each member is replicated to every ``(tile_a, tile_b)`` that includes its ``tile``. A group that fits in one
    tile is not replicated.
    """
    n_tiles = ceil(col("group_size") / tile_size)
    tiled = members.withColumn("tile", pmod(xxhash64(*group, member), n_tiles))
    replicated = tiled.withColumn("_other", explode(sequence(lit(0), n_tiles - 1)))
    pair_cols = {
        "tile_a": least("tile", "_other"),
        "tile_b": greatest("tile", "_other"),
    }
    return replicated.withColumns(pair_cols).drop("_other", "group_size")


def cogroup_tiles(
    left: DataFrame, right: DataFrame, n_tiles: dict[str, int], pairs_per_task: int = 1
) -> PandasCogroupedOps:
    """Cogroup every left tile with every right tile, covering all row pairs without materializing a cross join.

    ``n_tiles`` maps the left key and the right key, in that order, to the number of tiles on that side.
    """
    left_key, right_key = n_tiles
    pair_cols = [f"{key}_tile" for key in n_tiles]
    n_pairs = n_tiles[left_key] * n_tiles[right_key]
    n_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism, n_pairs // pairs_per_task
    )

    def group_by_tile_pair(rows: DataFrame, key: str, other_key: str) -> GroupedData:
        tiled = rows.withColumn(f"{key}_tile", pmod(F.hash(key), lit(n_tiles[key])))
        replicated = tiled.withColumn(
            f"{other_key}_tile", explode(sequence(lit(0), lit(n_tiles[other_key] - 1)))
        )
        return replicated.repartition(n_partitions, *pair_cols).groupBy(*pair_cols)

    return group_by_tile_pair(left, left_key, right_key).cogroup(
        group_by_tile_pair(right, right_key, left_key)
    )
