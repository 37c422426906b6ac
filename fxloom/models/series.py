"""Apply a time series model to each currency.

Spark groups by currency and NumPy processes one series at a time. With at most one row per day, each stays small.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def per_currency(
    changes: DataFrame,
    model_fn: Callable[[pa.Array, np.ndarray], list],
    output_ddl: str,
) -> DataFrame:
    """Apply ``model_fn(dates, returns)`` to each date-sorted series; it returns one array per ``output_ddl`` column."""
    schema = StructType.fromDDL(f"currency string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def apply_model(series: pa.Table) -> pa.Table:
        ordered = series.select(["rate_date", "change_pct"]).sort_by("rate_date")
        with np.errstate(all="ignore"):
            values = model_fn(ordered["rate_date"], ordered["change_pct"].to_numpy())
        if not values:
            return arrow_schema.empty_table()
        return pa.table(
            [pa.repeat(series["currency"][0], len(values[0])), *values],
            schema=arrow_schema,
        )

    return (
        changes.select("currency", "rate_date", "change_pct")
        .groupBy("currency")
        .applyInArrow(apply_model, schema)
    )
