"""Register lake tables in the Spark catalog for SQL-only clients."""

import re
from collections.abc import Sequence

from fxloom.sources.lake import Lake, Table, TableSpec


def _current_rows_sql(table: Table) -> str:
    relative_paths = [
        folder.removeprefix(f"{table.path}/") for folder in table.folders()
    ]
    columns = ", ".join(
        f"cast({column.name if relative_paths else 'null'} as {column.dataType.simpleString()}) as {column.name}"
        for column in table.schema
    )
    if not relative_paths:
        return f"SELECT {columns} WHERE false"
    pattern = ",".join(re.sub(r"([,}])", r"\\\1", path) for path in relative_paths)
    path_glob = f"{table.path}/{{{pattern}}}".replace("`", "``")
    base_path = table.path.replace("'", r"\'")
    return (
        f"SELECT {columns} FROM parquet.`{path_glob}` WITH (basePath = '{base_path}')"
    )


def register_tables(lake: Lake, specs: Sequence[TableSpec], prefix: str) -> None:
    """Register Parquet tables as views named ``<prefix>_<layer>.<table>``, creating any missing schemas.

    Each view is pinned to its table's current snapshot, so it must be registered again after a write.
    """
    if not prefix.isidentifier():
        raise ValueError(f"{prefix!r} cannot be part of a schema name")
    for spec in specs:
        schema = f"{prefix}_{spec.layer}"
        lake.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{spec.name} AS {_current_rows_sql(lake.table(spec))}"
        )
