"""Synthetic corpora, and overrides that force small inputs through the large-scale code paths."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from fxloom.llm import arrays, components, lookups, outsiders, shared_tokens
from fxloom.llm.inputs import SCHEMAS
from tests.support import (
    make_arrow_table,
    make_df,
    get_test_data_dir,
    large_scale_routes,
)

TEXTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "42 + 7 = 49!",
    "ünï Çödé 😀 漢字 \x00",
    "word " * 100_000,
]
CONFLICTING_COLUMNS = (
    "id",
    "value",
    "words",
    "hash",
    "blob",
    "row",
    "size",
    "count",
    "features",
    "findings",
    "key",
    "order",
    "part",
)


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we ba de"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, texts):
    """Build a multi-partition DataFrame of texts with zero-based IDs and conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)
    ).repartition(3, "doc_id")


def read_test_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{name}.parquet").to_pylist()


def write_corpus(folder, **tables) -> str:
    """Write every text table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def large_corpus_routes(spark):
    with pytest.MonkeyPatch.context() as patch, large_scale_routes(spark):
        patch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(components, "LINKS_PER_TASK", 150)
        patch.setattr(outsiders, "OUTSIDER_TILE", 1_000)
        patch.setattr(outsiders, "FOLLOWER_TILE", 4_000)
        patch.setattr(shared_tokens, "TOKENS_PER_BUCKET", 2_000)
        patch.setattr(shared_tokens, "MAX_DIRECT_BUCKETS", 4)
        patch.setattr(arrays, "SLICE_BYTES", 2_000)
        yield
