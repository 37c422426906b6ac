"""Helpers shared by the tests."""

import os
import sys
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxloom.answering import rankings
from fxloom.operators import partitioning, regimes
from fxloom.search import exact
from fxloom.sources.inputs import SCHEMAS

RATES_SCHEMA = "currency string, rate_date date, rate double"
CHANGES_SCHEMA = "currency string, rate_date date, change_pct double"


class Stopped(Exception):
    """Raised to simulate a job process crashing."""


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def large_scale_routes(spark: SparkSession):
    """Lower the size thresholds so small inputs exercise the salted and tiled code paths used at scale."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, conf_overrides):
        patch.setattr(partitioning, "ROWS_PER_SALT", 7)
        patch.setattr(partitioning, "MAX_LISTED_KEYS", 1)
        patch.setattr(rankings, "SERIES_PER_TILE", 5)
        patch.setattr(rankings, "CONTESTS_PER_TILE", 20)
        patch.setattr(regimes, "MAX_INLINE_RANGES", 2)
        patch.setattr(exact, "BLOCK_ELEMENTS", 150)
        patch.setattr(exact, "MAX_BROADCAST_HITS", 1)
        yield


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_series(
    currency: str, values, start_date: date = date(2021, 1, 1)
) -> list[tuple]:
    """Build daily time series rows for one currency, skipping dates whose value is None."""
    return [
        (currency, start_date + timedelta(days=i), float(value))
        for i, value in enumerate(values)
        if value is not None
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in tables:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def get_reference_sql(job) -> str | None:
    """Return a built-in job's reference SQL from its module, or None if it has none."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)


def assert_matches_sql(
    result: DataFrame | pa.Table,
    query: str,
    data_dir: str,
    tables: Iterable[str] = SCHEMAS,
) -> None:
    """Assert that the result matches the DuckDB query's columns, types and rows, comparing doubles exactly.

    Only ``value`` is compared with a tolerance: it holds unrounded sums whose last digits depend on summation order.
    """
    with connect_duckdb(data_dir, tables) as connection:
        connection.register(
            "actual", result if isinstance(result, pa.Table) else result.toArrow()
        )
        connection.execute(f"CREATE TABLE expected AS {query}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        columns = actual.columns
        extra_rows = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
        missing_rows = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
    assert len(extra_rows) == len(
        missing_rows
    ), f"{len(extra_rows)} surplus: {extra_rows[:3]}; {len(missing_rows)} lacking: {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        expected_values = (
            pytest.approx(cell, rel=1e-10) if name == "value" else cell
            for name, cell in zip(columns, expected_row)
        )
        assert actual_row == tuple(expected_values)
