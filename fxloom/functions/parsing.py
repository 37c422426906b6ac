"""Strict parsers for feed and user input. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, upper, when

from fxloom.functions.numeric import is_finite

# Spark's casts also accept '4.5f', 'nan', '2020-03' and '2020-03-02T00:00', so validate the format first.
DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def normalize_currency_code(text: Column | str, default: str) -> Column:
    """Trim and uppercase a user-supplied currency code, falling back to ``default`` if it is null or blank."""
    return coalesce(nullif(upper(trim(text)), lit("")), lit(default))
