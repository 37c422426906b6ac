"""JDBC access to the SQL database that serves the dashboards."""

import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from fxloom.functions.numeric import is_finite

SETTING_PREFIX = "spark.fxloom.database."

_MAX_ATTEMPTS = 3


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: when(is_finite(df[name]), df[name]) for name in double_columns}
    )


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its credentials and connection limits. The repr omits the URL and credentials.

    ``properties`` are JDBC options such as ``user`` and ``password``. Concurrent write connections are limited
    to ``max_connections`` in total and ``connections_per_table`` per table. ``text_type`` overrides the dialect's
    default column type for strings.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    connections_per_table: int = 8
    text_type: str | None = None

    def __post_init__(self) -> None:
        if min(self.max_connections, self.connections_per_table) < 1:
            raise ValueError("an export needs at least one connection")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database named by the ``spark.fxloom.database.*`` settings, if there is one.

        ``url`` and ``maxConnections`` are taken as such; all others become JDBC options.
        """
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        limit = int(settings.pop("maxConnections", cls.max_connections))
        return cls(url, settings, max_connections=limit, connections_per_table=limit)

    @classmethod
    def embedded(cls, name: str, *, create: bool = True) -> "Database":
        """Return an in-memory Derby database for testing exports. It is visible only to the JVM that opens it."""
        url = f"jdbc:derby:memory:{name}" + (";create=true" if create else "")
        return cls(url, connections_per_table=2, text_type="varchar(32672)")

    @property
    def parallel_tables(self) -> int:
        return max(self.max_connections // self.connections_per_table, 1)

    def _options(self) -> dict[str, str]:
        return {"batchsize": "10000", **self.properties, "url": self.url}

    def jdbc_export(self, df: DataFrame, table: str) -> None:
        """Overwrite a database table with ``df``, even if ``df`` is empty.

        Tasks write to a staging table in parallel, then a single transaction swaps it in for the live table, which
        dashboards can read until then. SQL has no portable NaN or infinity, so those are written as null. A task
        retried after its transaction committed inserts duplicates, so the export compares row counts and retries
        the whole write on a mismatch.
        """
        spark = df.sparkSession
        staging_table = f"{table}_staging"
        options = {**self._options(), "dbtable": staging_table}
        text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        if self.text_type and text_columns:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} {self.text_type}" for name in text_columns
            )
        num_connections = min(self.connections_per_table, self.max_connections)
        writer = (
            _nullify_non_finite(df)
            .write.format("jdbc")
            .options(**options, numPartitions=num_connections)
        )
        for _ in range(_MAX_ATTEMPTS):
            writer.mode("overwrite").save()
            expected_count = df.count()
            actual_count = self.size(spark, staging_table).first().n_rows
            if actual_count == expected_count:
                self._swap(spark, staging_table, table)
                return
        raise RuntimeError(
            f"sent {expected_count} rows to {staging_table} but it holds {actual_count}"
        )

    def _swap(self, spark: SparkSession, staging_table: str, table: str) -> None:
        """Drop the live table and rename the staging table, atomically if the database supports transactional DDL."""
        sql = spark._jvm.org.apache.spark.sql
        jdbc = sql.execution.datasources.jdbc
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        options = jdbc.JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap({**self._options(), "dbtable": table})
        )
        connection = dialect.createConnectionFactory(options).apply(-1)
        with closing(connection):
            drop_statements = (
                [dialect.dropTable(table)]
                if jdbc.JdbcUtils.tableExists(connection, options)
                else []
            )
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby:")
                else "ALTER TABLE {} RENAME TO {}"
            )
            connection.setAutoCommit(False)
            try:
                for statement in [
                    *drop_statements,
                    rename_sql.format(staging_table, table.rpartition(".")[2]),
                ]:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return (
            spark.read.format("jdbc").options(**self._options(), dbtable=table).load()
        )

    def size(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a single-row DataFrame with the table's ``n_rows``, pushing the count down to the database."""
        return self.read(
            spark, f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).selectExpr("bigint(n) as n_rows")

    def describe_failure(self, error: Exception) -> str:
        """Return a one-line error message that is safe to log, with the URL and credentials redacted."""
        cause = getattr(error, "java_exception", None)
        message = (
            cause.toString()
            if cause is not None
            else f"{type(error).__name__}: {error}"
        )
        url_credentials = re.findall(
            r"(?i)(?:user|password|pwd|token|secret)=([^;&]+)", self.url
        )
        url_credentials += [
            part
            for pair in re.findall(r"//([^/@:]+):([^/@]+)@", self.url)
            for part in pair
        ]
        for secret in sorted(
            {self.url, *url_credentials, *self.properties.values()} - {""},
            key=len,
            reverse=True,
        ):
            message = message.replace(secret, "***")
        return message.strip().splitlines()[0]
