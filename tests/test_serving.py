"""Tests for exports and ad hoc queries, using an embedded database in the test JVM."""

import uuid

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from fxloom.operators.reports import run_query_with_limit
from fxloom.queries.serving import SERVING_DATABASE_EXPORT_SQL, serving_csv_fallback
from fxloom.sources.database import Database
from tests.support import (
    RATES_SCHEMA,
    day,
    connect_duckdb,
    make_df,
    get_test_data_dir,
    collect_sorted,
    make_series,
    session_settings,
)

# Dummy credentials.
PASSWORD = "not-a-real-password"
URL_PASSWORD = "not-a-real-url-password"


@pytest.fixture
def database():
    return Database.embedded(f"test{uuid.uuid4().hex}")


@pytest.fixture
def rates(spark):
    return make_df(spark, make_series("BRL", [4.5, 4.6, 4.4]), RATES_SCHEMA)


def test_database_is_configured_from_session(spark):
    assert Database.from_session(spark) is None
    settings = {"url": "jdbc:nothing:db", "password": PASSWORD, "maxConnections": "2"}
    with session_settings(
        spark,
        {f"spark.fxloom.database.{key}": value for key, value in settings.items()},
    ):
        database = Database.from_session(spark)
    assert database.properties == {"password": PASSWORD}
    assert (database.connections_per_table, database.parallel_tables) == (2, 1)


def test_failed_export_leaves_target_table_unchanged(spark, database, rates):
    database.jdbc_export(rates, "rates")
    with pytest.raises(SparkRuntimeException):
        database.jdbc_export(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) as id"),
            "rates",
        )
    assert collect_sorted(database.read(spark, "rates")) == collect_sorted(rates)


def test_all_serving_tables_fall_back_to_csv_when_database_is_down(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = connect_duckdb(data_dir).sql(
        f"SELECT table_name, false, 'csv', n_rows FROM ({SERVING_DATABASE_EXPORT_SQL})"
    )
    export_results = (
        serving_csv_fallback(spark, data_dir).filter("error != ''").drop("error")
    )
    assert collect_sorted(export_results) == sorted(expected.fetchall())


def test_ad_hoc_queries_apply_row_limit_and_preserve_order(spark):
    tables = {"numbers": spark.range(2000).repartition(5)}
    result = run_query_with_limit(
        spark, "SELECT id FROM numbers ORDER BY id DESC;", tables
    )
    assert [tuple(row) for row in result.collect()] == [
        (i + 1, 1999 - i) for i in range(500)
    ]
    small_result = run_query_with_limit(
        spark, "SELECT id FROM numbers WHERE id < 40 ORDER BY id DESC", tables
    )
    assert collect_sorted(small_result) == [(i + 1, 39 - i) for i in range(40)]


def test_ad_hoc_queries_support_parameters_braces_comments_and_ctes(spark, rates):
    query = "WITH own AS (SELECT * FROM rates WHERE currency = :code) SELECT max(rate), '{x}' FROM own -- note"
    assert collect_sorted(
        run_query_with_limit(spark, query, {"rates": rates}, {"code": "BRL"})
    ) == [(1, 4.6, "{x}")]
    assert not spark.catalog.tableExists("rates")


@pytest.mark.parametrize(
    "query",
    ["DROP TABLE rates", "INSERT INTO rates SELECT * FROM rates", "SELECT 1; SELECT 2"],
)
def test_ad_hoc_queries_are_read_only(spark, rates, query):
    with pytest.raises(AnalysisException):
        run_query_with_limit(spark, query, {"rates": rates})


def test_export_restarts_when_task_retry_writes_duplicates(
    spark, database, rates, monkeypatch
):
    original_size = Database.size
    pending_duplicates = [rates]

    def count_after_task_retry(self, session, table):
        if pending_duplicates:
            pending_duplicates.pop().write.jdbc(self.url, table, mode="append")
        return original_size(self, session, table)

    monkeypatch.setattr(Database, "size", count_after_task_retry)
    database.jdbc_export(rates, "rates")
    assert collect_sorted(database.read(spark, "rates")) == collect_sorted(rates)
