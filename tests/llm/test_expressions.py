import random

import pytest
from pyspark.sql.functions import col, least

from fxloom.llm.expressions import sliding_reduce
from tests.support import make_df


@pytest.mark.parametrize("width", [1, 2, 3, 7, 8])
def test_sliding_window_minima_match_brute_force(spark, width):
    rng = random.Random(width)
    arrays_df = make_df(
        spark,
        [(rng.choices(range(-9, 9), k=width + extra),) for extra in range(12)],
        "own array<int>",
    )
    for values, minima in arrays_df.select(
        "own", sliding_reduce(col("own"), width, least)
    ).collect():
        assert minima == [
            min(values[start : start + width])
            for start in range(len(values) - width + 1)
        ]
