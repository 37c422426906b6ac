"""Daily rate history for question answering, with lookups by currency and requested period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    year,
)

from fxloom.functions.dates import date_literal
from fxloom.functions.numeric import percent_change
from fxloom.operators.changes import with_previous_rate
from fxloom.operators.partitioning import lookup_join, filter_by_keys
from fxloom.operators.regimes import with_regime
from fxloom.runtime import materialize

# Number of most-requested series to broadcast. Each series' size is bounded by the number of calendar days.
BROADCAST_SERIES = 32

_DAYS_A_YEAR = 366
_DAYS_EVER = 4_000_000
_COUNTERPARTS = {"currency": "other", "rate": "other_rate", "change_pct": "other_pct"}


def _swap_pair_sides(pairs: DataFrame) -> DataFrame:
    """Swap the two sides of each currency pair where ``_turned`` is true."""
    col_pairs = [
        cols for cols in _COUNTERPARTS.items() if set(cols) <= set(pairs.columns)
    ]
    return pairs.withColumns(
        {
            a: expr(f"if(_turned, {b}, {a})")
            for cols in col_pairs
            for a, b in (cols, cols[::-1])
        }
    )


@dataclass(frozen=True)
class History:
    """``days`` holds every valid ``rate`` with its ``regime`` and ``change_pct`` (null on a currency's first day)."""

    days: DataFrame
    oldest: date
    newest: date

    @classmethod
    def of(cls, rates: DataFrame, regimes: DataFrame | None = None) -> "History":
        change_pct = percent_change(col("rate"), col("previous_rate")).alias(
            "change_pct"
        )
        lagged = with_previous_rate(rates)
        days = materialize(
            with_regime(
                lagged.select("currency", "rate_date", "rate", change_pct), regimes
            )
        )
        min_date, max_date = rates.agg(F.min("rate_date"), F.max("rate_date")).first()
        return cls(days, min_date or date.max, max_date or date.min)

    def with_period(self, requests: DataFrame) -> DataFrame:
        """Add a ``period`` struct: a nullable ``regime``, and ``start`` and ``stop`` clamped to the available dates."""
        lookback_days = expr(
            f"int(sign(last_days) * least(abs(double(last_days)), {_DAYS_EVER}))"
        )
        lookback_start = date_sub(date_literal(self.newest), lookback_days)
        start = greatest("first_date", lookback_start, date_literal(self.oldest))
        stop = least("last_date", date_literal(self.newest))
        return requests.withColumn(
            "period", struct("regime", start.alias("start"), stop.alias("stop"))
        )

    def days_within(
        self, spans: DataFrame, values: Sequence[str], days: DataFrame | None = None
    ) -> DataFrame:
        """Range-join each span (a ``currency`` and a ``period``) to the daily ``rate_date`` and ``values`` columns.

        The join key is currency and year, so short periods match few rows and a hot currency is distributed across
        years as well as salts. Pass ``days`` to use it instead of ``self.days``.
        """
        years = explode(sequence(year("period.start"), year("period.stop")))
        yearly_spans = spans.filter("period.start <= period.stop").withColumn(
            "year", years
        )
        days = (self.days if days is None else days).selectExpr(
            "currency", "rate_date", "regime as _regime", *values
        )
        in_period = expr(
            "rate_date between period.start and period.stop and coalesce(period.regime = _regime, true)"
        )
        row_estimates = spans.groupBy("currency").agg(
            (count("*") * _DAYS_A_YEAR).alias("count")
        )
        lookup = days.withColumn("year", year("rate_date"))
        return lookup_join(
            yearly_spans,
            lookup,
            ["currency", "year"],
            condition=in_period,
            counts=row_estimates,
        ).drop("year", "_regime")

    def paired_days_within(self, spans: DataFrame) -> DataFrame:
        """Inner-join ``days_within`` to the ``other`` currency by date, adding ``other_rate`` and ``other_pct``.

        Pairs with a hot currency on either side use a broadcast join for that series. Only the remaining pairs
        shuffle one row per span and day.
        """
        code_counts = (
            spans.select(explode(array("currency", "other")).alias("code"))
            .dropna()
            .groupBy("code")
            .count()
        )
        hot_currencies = [
            row.code
            for row in code_counts.orderBy(desc("count"), "code").take(BROADCAST_SERIES)
        ]
        other_is_hot = col("other").isin(hot_currencies)
        spans = _swap_pair_sides(
            spans.withColumn(
                "_turned", col("currency").isin(hot_currencies) & ~other_is_hot
            )
        )
        values = ["rate", "change_pct"]
        cold_spans = spans.filter(~other_is_hot)
        other_days = self.days.select("rate_date", *_COUNTERPARTS).withColumnsRenamed(
            _COUNTERPARTS
        )
        join_keys = ["other", "rate_date"]
        broadcast_joined = self.days_within(spans.filter(other_is_hot), values).join(
            broadcast(other_days.filter(other_is_hot)), join_keys
        )
        cold_days = self.days_within(
            cold_spans,
            values,
            filter_by_keys(self.days, cold_spans.select("currency").distinct()),
        )
        shuffle_joined = lookup_join(
            cold_days,
            filter_by_keys(other_days, cold_spans.select("other").distinct()),
            join_keys,
            demand=cold_spans,
        )
        return _swap_pair_sides(broadcast_joined.unionByName(shuffle_joined)).drop(
            "_turned"
        )
