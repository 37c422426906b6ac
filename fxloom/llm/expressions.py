"""Column expressions for arrays and spans that run in near-linear time in the length of a row."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    decode,
    encode,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from fxloom.functions.arrays import let

_UTF32_BOM = b"\x00\x00\xfe\xff"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running total, by doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous_index = index - call_function("shiftleft", lit(1), step)
            return when(
                previous_index >= 0, combine(acc[previous_index], value)
            ).otherwise(value)

        return transform(acc, combine_with_previous)

    def get_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(get_steps(array), array, scan_step))


def running_total(values: Column) -> Column:
    return prefix_scan(values, lambda acc, x: acc + x)


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements to one value. The array must have at least ``width`` elements.

    Each pass combines two smaller, possibly overlapping windows, so the cost per element is O(log width), not O(width).
    """

    def widen_windows(windows: Column, step: int) -> Column:
        def combine_shifted(array: Column) -> Column:
            count = size(array) - step
            return zip_with(
                F.slice(array, 1, count),
                F.slice(array, 1 + step, count),
                lambda a, b: combine(a, b),
            )

        return let(windows, combine_shifted)

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = widen_windows(values, step)
        current_width = current_width + step
    return values


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as zero-based, end-exclusive code point offsets.

    The text is first encoded as fixed-width UTF-32, because seeking to an offset in UTF-8 requires a linear scan.
    """

    def extract_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda bounds: extract_span(utf32, bounds)),
    )
