"""Exact top-k search that scores every chunk without materializing the question-chunk cross join.

Questions that fit within the size limit are broadcast, and the index is scored map-side without a shuffle.
Otherwise, both sides are split into blocks of bounded size and each pair of blocks is scored in one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr, lit

from fxloom.config import CONCEPTUAL_HITS
from fxloom.functions.text import terms
from fxloom.operators.partitioning import lookup_join, spread
from fxloom.operators.ranking import top_n
from fxloom.runtime import materialize
from fxloom.search.scoring import (
    HIT_SCHEMA,
    Scorer,
    find_top_k_hits,
    dense_scores,
    lexical_scores,
)

# Maximum number of vector elements or terms per block, and therefore per broadcast.
BLOCK_ELEMENTS = 4_000_000
MAX_BROADCAST_HITS = 500_000


def _total_vector_size() -> Column:
    """Sum the vector lengths, adding a few elements per row to account for overhead."""
    return expr("sum(size(vector) + 8L)")


def _select_non_null_vectors(
    rows: DataFrame, id_column: str, source_column: str, vector: Column
) -> DataFrame:
    return rows.filter(col(source_column).isNotNull()).select(
        col(id_column).alias("id"), vector.alias("vector")
    )


def select_embeddings(rows: DataFrame, id_column: str) -> DataFrame:
    return _select_non_null_vectors(rows, id_column, "embedding", col("embedding"))


def score_cells(
    questions: DataFrame, chunks: DataFrame, scorer: Scorer, k: int
) -> DataFrame:
    """Score each question against the chunks in the same ``cell``, keeping its top ``k`` per chunk block.

    A cell that is oversized on either side is split into blocks, so task size stays bounded as the data grows.
    """

    def count_blocks(rows: DataFrame, block_column: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            ceil(_total_vector_size() / BLOCK_ELEMENTS).alias(block_column)
        )

    block_counts = materialize(
        count_blocks(questions, "question_block").join(
            count_blocks(chunks, "chunk_block"), "cell"
        )
    )

    def group_by_block_pair(
        rows: DataFrame, block_column: str, other_block_column: str
    ):
        with_counts = lookup_join(
            rows.select("cell", "id", "vector"), block_counts, ["cell"]
        )
        replicated = with_counts.withColumn(
            other_block_column, expr(f"explode(sequence(0L, {other_block_column} - 1))")
        )
        return replicated.withColumn(
            block_column, expr(f"pmod(xxhash64(id), {block_column})")
        ).groupBy(*block_counts.columns)

    def score_block_pair(question_block: pa.Table, chunk_block: pa.Table) -> pa.Table:
        return find_top_k_hits(question_block, [chunk_block], scorer, k)

    cogrouped = group_by_block_pair(questions, "question_block", "chunk_block").cogroup(
        group_by_block_pair(chunks, "chunk_block", "question_block")
    )
    return cogrouped.applyInArrow(score_block_pair, HIT_SCHEMA)


def _score_map_side(
    questions: DataFrame, chunks: DataFrame, scorer: Scorer, k: int
) -> DataFrame:
    broadcast_questions = questions.sparkSession.sparkContext.broadcast(
        questions.toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (pa.Table.from_batches([batch]) for batch in batches)
        yield from find_top_k_hits(
            broadcast_questions.value, blocks, scorer, k
        ).to_batches()

    return chunks.mapInArrow(score_partition, HIT_SCHEMA)


def rank_hits(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-task candidates into each question's top ``k``, breaking ties by lowest chunk id."""
    return top_n(
        candidates,
        [desc("score"), "chunk_id"],
        k,
        within=["question_id"],
        name="hit_rank",
    )


def top_k(
    questions: DataFrame, chunks: DataFrame, details: DataFrame, scorer: Scorer, k: int
) -> DataFrame:
    """Return each question's top ``k`` chunks, joining ``details`` only to the selected hits."""
    if k < 1:
        raise ValueError("k must be at least 1")
    num_questions, num_elements = questions.agg(
        count("*"), _total_vector_size()
    ).first()
    if (num_elements or 0) <= BLOCK_ELEMENTS:
        candidates = _score_map_side(questions, chunks, scorer, k)
    else:
        single_cell = lit(0)
        candidates = score_cells(
            questions.withColumn("cell", single_cell),
            chunks.withColumn("cell", single_cell),
            scorer,
            k,
        )
    hits = rank_hits(candidates, k)
    if num_questions * k <= MAX_BROADCAST_HITS:
        return broadcast(hits).join(details, "chunk_id")
    return lookup_join(materialize(hits), details, ["chunk_id"])


def cosine_top_k(
    questions: DataFrame, chunks: DataFrame, k: int = CONCEPTUAL_HITS
) -> DataFrame:
    """Return each question's top ``k`` chunks by cosine similarity of ``embedding``.

    Hits include ``hit_rank``, ``score``, ``source`` and ``text``. Null embeddings, embeddings with null or
    non-finite elements, and pairs with mismatched dimensions are not scored.
    """
    details = chunks.select("chunk_id", "source", "text")
    return top_k(
        select_embeddings(questions, "question_id"),
        select_embeddings(chunks, "chunk_id"),
        details,
        dense_scores,
        k,
    )


def lexical_top_k(
    questions: DataFrame, chunks: DataFrame, k: int = CONCEPTUAL_HITS
) -> DataFrame:
    """Like ``cosine_top_k``, but score the term counts of ``text``, so no embedding model is needed.

    Only chunks that share a term with the question are returned.
    """
    details = chunks.select("chunk_id", "source", "text")
    question_terms = _select_non_null_vectors(
        questions, "question_id", "text", terms("text")
    )
    chunk_terms = _select_non_null_vectors(
        spread(details, "chunk_id"), "chunk_id", "text", terms("text")
    )
    return top_k(question_terms, chunk_terms, details, lexical_scores, k)
