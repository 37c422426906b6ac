"""Join narrow per-document lookup tables back to the texts, without shuffling the texts where possible."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize_with_metric

MAX_BROADCAST_ROWS = 2_000_000


class Narrow(NamedTuple):
    """A table of a few fixed-width columns, materialized to shared storage and counted during the write.

    Pass a ``weight`` for wider rows, so that each counts as that many rows.
    """

    rows: DataFrame
    n_rows: int

    @classmethod
    def store(cls, rows: DataFrame, weight: Column | None = None) -> "Narrow":
        materialized, count = materialize_with_metric(
            rows, F.count("*") if weight is None else F.sum(weight)
        )
        return cls(materialized, count or 0)

    @property
    def is_small(self) -> bool:
        return self.n_rows <= MAX_BROADCAST_ROWS

    @property
    def lookup(self) -> DataFrame:
        """The rows for use in a join: broadcast up to ``MAX_BROADCAST_ROWS``, otherwise shuffled."""
        return broadcast(self.rows) if self.is_small else self.rows

    def attach(
        self,
        rows: DataFrame,
        key: str,
        how: str = "inner",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join to rows that may be skewed on ``key``. Hot keys are salted if this table is too large to broadcast."""
        if self.is_small:
            return rows.join(self.lookup, key, how)
        return lookup_join(rows, self.rows, [key], how, counts=counts)


def exclude_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return the documents whose id is neither null nor in the single-column DataFrame ``ids``."""
    excluded = Narrow.store(ids.toDF(id_column))
    docs_with_id = docs.filter(col(id_column).isNotNull())
    return docs_with_id.join(
        excluded.lookup,
        docs_with_id[id_column] == excluded.rows[id_column],
        "left_anti",
    )
