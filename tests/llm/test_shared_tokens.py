import random
from collections import Counter

import numpy as np
import pytest

from fxloom.llm import arrays, shared_tokens
from tests.support import make_df, get_executed_plan, collect_sorted


@pytest.mark.parametrize("hops", [1, 2])
def test_shared_token_counts_match_brute_force(spark, monkeypatch, hops):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 4_000)
    monkeypatch.setattr(shared_tokens, "TOKENS_PER_BUCKET", 500)
    monkeypatch.setattr(shared_tokens, "MAX_DIRECT_BUCKETS", 1_000 if hops == 1 else 10)
    rng = random.Random(0)
    vocabulary = [rng.randrange(-(2**63), 2**63) for _ in range(20_000)]
    sets = {
        n: [*rng.sample(vocabulary[1:], rng.randrange(50)), *vocabulary[: n % 3 == 0]]
        for n in range(-300, 300)
    }
    token_counts = Counter(token for tokens in sets.values() for token in tokens)
    expected = [
        (n, sum(token_counts[token] > 1 for token in tokens))
        for n, tokens in sets.items()
    ]

    def extract_tokens(token_lists):
        tokens = arrays.Ragged.from_arrow(token_lists)
        return arrays.Ragged(tokens.values.view(np.uint64), tokens.offsets)

    tokens_df = make_df(
        spark, [*sets.items(), (300, None)], "id bigint, value array<bigint>"
    ).repartition(7, "id")
    counts_df = shared_tokens.count_shared_tokens(
        tokens_df, extract_tokens, token_counts.total()
    )
    assert get_executed_plan(counts_df).count("FlatMapGroupsInArrow") == hops
    assert collect_sorted(counts_df) == [
        (n, n_shared) for n, n_shared in expected if n_shared
    ]
