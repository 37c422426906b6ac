"""Distributed row numbering and ranking that avoid single-partition windows on large inputs.

Inputs within the broadcast threshold use a regular window function, which saves several small jobs.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from fxloom.operators.partitioning import can_broadcast, lookup_join
from fxloom.runtime import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def with_position(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Sort the rows and add a global row number starting at 1.

    The sort is a regular range shuffle. Its result is checkpointed so that executor loss cannot change the
    partition boundaries, and only one count per partition is collected to the driver.
    """
    if can_broadcast(rows):
        return with_position_within(rows, (), order_by, name)
    ordered = checkpoint(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id_sql = f"cast(shiftright({name}, {_ROW_BITS}) as int)"
    partition_sizes = dict(ordered.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return ordered.withColumn(
        name, expr(f"{offset_sql} + ({name} & {(1 << _ROW_BITS) - 1}L)")
    )


def _with_first_position(
    rows: DataFrame, keys: Sequence[str], name: str, source: DataFrame
) -> DataFrame:
    first_positions = source.groupBy(*keys).agg(F.min("_position").alias(name))
    return lookup_join(rows, first_positions, keys, "left", demand=source)


def with_position_within(
    rows: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a per-group row number starting at 1, distributing large groups and duplicate rows across tasks."""
    if can_broadcast(rows):
        return rows.withColumn(
            name,
            row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .cast("bigint"),
        )
    with_tiebreaker = rows.withColumn("_origin", spark_partition_id())
    numbered = with_position(
        with_tiebreaker, [*within, *order_by, "_origin"], "_position"
    )
    with_group_start = _with_first_position(numbered, within, "_start", numbered)
    return with_group_start.select(
        *rows.columns, expr("_position - _start + 1").alias(name)
    )


def with_rank(
    rows: DataFrame,
    value_col: str,
    name: str,
    *,
    key: str,
    descending: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a SQL ``rank()`` by ``value_col``: ties share a rank and leave a gap. Null values get a null rank.

    Using the unique ``key`` as a secondary sort column lets a large group of ties span several partitions.
    """
    sort_order = desc_nulls_last(value_col) if descending else asc_nulls_last(value_col)
    if can_broadcast(rows):
        rank = (
            F.rank()
            .over(Window.partitionBy(*within).orderBy(sort_order))
            .cast("bigint")
        )
        return rows.withColumn(name, when(isnotnull(value_col), rank))
    numbered = with_position(rows, [*within, sort_order, key], "_position")
    ranked = _with_first_position(numbered, [value_col, *within], name, numbered)
    if within:
        with_group_start = _with_first_position(ranked, within, "_start", numbered)
        ranked = with_group_start.withColumn(name, expr(f"{name} - _start + 1"))
    return ranked.select(*rows.columns, name)


def top_n(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    *,
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. Each task applies the limit locally before the shuffle."""
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return rows.withColumn(name, position).filter(col(name) <= n)
