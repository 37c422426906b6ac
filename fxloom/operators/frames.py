"""Rolling sums and top-N values that are cheaper than Spark's sliding window aggregates.

Spark recomputes a sliding frame for every row. Here a 30-row frame is split into six blocks of five, which
needs only nine lags. Unlike a difference of cumulative sums, each sum uses only the rows in its frame, so an
outlier cannot cause precision loss in later frames.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_CURRENCY_DATE_WINDOW = "over (partition by currency order by rate_date)"


def _build_lag_exprs(column: str, offsets: Iterable[int]) -> list[str]:
    return [
        f"lag({column}, {offset}, 0D) {_CURRENCY_DATE_WINDOW}" if offset else column
        for offset in offsets
    ]


def with_trailing_sums(
    df: DataFrame, columns: Mapping[str, Column], frame_rows: int
) -> DataFrame:
    """Add rolling sums of ``columns`` over the frame ending at the current row, and its row count as ``_n``."""
    block_size = math.isqrt(frame_rows)
    blocks_end = frame_rows - frame_rows % block_size
    block_sums = [
        f"{' + '.join(_build_lag_exprs(name, range(block_size)))} as {name}_block"
        for name in columns
    ]
    frame_sums = [
        " + ".join(
            _build_lag_exprs(f"{name}_block", range(0, blocks_end, block_size))
            + _build_lag_exprs(name, range(blocks_end, frame_rows))
        )
        + f" as {name}"
        for name in columns
    ]
    count_expr = (
        f"bigint(least(row_number() {_CURRENCY_DATE_WINDOW}, {frame_rows})) as _n"
    )
    return (
        df.withColumns(dict(columns))
        .selectExpr("*", *block_sums)
        .selectExpr(*df.columns, *frame_sums, count_expr)
    )


def with_trailing_top_n(
    df: DataFrame, input_col: str, n: int, frame_rows: int, output_col: str
) -> DataFrame:
    """Add the top ``n`` values of ``input_col`` in the preceding ``frame_rows`` rows; null for incomplete frames.

    A frame's top values are among the top values of its subframes. A 250-row frame splits into five of 50, each into
    five of 10 and so on, so a few merges of short arrays replace a sort of the whole frame.
    """
    df, width = (
        df.selectExpr(
            "*", f"lag(array({input_col})) {_CURRENCY_DATE_WINDOW} as {output_col}"
        ),
        1,
    )
    while width < frame_rows:
        n_blocks = next(
            factor
            for factor in range(2, frame_rows + 1)
            if frame_rows // width % factor == 0
        )
        arrays = ", ".join(
            [
                output_col,
                *(
                    f"lag({output_col}, {i * width}) {_CURRENCY_DATE_WINDOW}"
                    for i in range(1, n_blocks)
                ),
            ]
        )
        df = df.withColumn(
            output_col, expr(f"slice(sort_array(concat({arrays}), false), 1, {n})")
        )
        width *= n_blocks
    return df
