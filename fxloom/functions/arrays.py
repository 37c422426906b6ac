"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element evaluation inside lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")
