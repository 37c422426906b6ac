"""Date and timestamp literals that are independent of the session and system time zones."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def date_literal(day: date | None) -> Column:
    return lit(day.isoformat() if day else None).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def days_before(day: date | None, days: int) -> date | None:
    """Subtract ``days`` from ``day``, clamping at ``date.min``. Return None if ``day`` is None."""
    return date.fromordinal(max(day.toordinal() - days, 1)) if day else None
