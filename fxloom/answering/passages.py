"""BM25 and semantic passage retrieval. Both searches return ``question_id``, ``hit_rank``, ``source`` and ``text``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    log1p,
    size,
    sort_array,
    transform,
)

from fxloom.answering.wording import STOP_WORDS
from fxloom.functions.arrays import let
from fxloom.functions.text import terms
from fxloom.operators.partitioning import cogroup_tiles, lookup_join, spread
from fxloom.operators.ranking import top_n
from fxloom.runtime import materialize, materialize_with_metric
from fxloom.search.approximate import approx_top_k
from fxloom.search.encoders import Encoder, embed_texts

SEARCHES_PER_TILE = 20_000
POSTINGS_PER_TILE = 500_000

# Standard BM25 parameters (k1 and b), and the typical passage length in unigrams and bigrams.
_SATURATION = 1.2
_LENGTH_WEIGHT = 0.75
_USUAL_LENGTH = 120
# Fixed-point scale. Weights are summed as integers so that equal passages tie regardless of summation order.
_SCORE_UNITS = 1e12
_HITS = "search bigint, chunk_id bigint, units bigint"


def _extract_search_terms(text: str) -> Column:
    """Extract unigrams and bigrams after removing stop words."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(
        F.filter(terms(text), lambda word: ~word.isin(STOP_WORDS)), append_bigrams
    )


def _join_chunk_text(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    joined = lookup_join(
        materialize(hits), chunks.select("chunk_id", "source", "text"), ["chunk_id"]
    )
    return joined.select("question_id", "hit_rank", "score", "source", "text")


def _top_k_in_tile(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` passages in a tile by total ``units``, breaking ties by lowest chunk id."""
    chunk_ids, chunk_indices = np.unique(
        postings["chunk_id"].to_numpy(), return_inverse=True
    )
    by_phrase = postings.append_column("place", pa.array(chunk_indices)).group_by(
        "phrase", use_threads=False
    )
    posting_lists = by_phrase.aggregate([("place", "list"), ("units", "list")])
    index = {
        phrase.as_py(): (indices.values.to_numpy(), weights.values.to_numpy())
        for phrase, indices, weights in zip(
            posting_lists["phrase"],
            posting_lists["place_list"],
            posting_lists["units_list"],
        )
    }
    hits = []
    for query_id, phrases in (
        zip(queries["search"].to_pylist(), queries["phrases"].to_pylist())
        if index
        else ()
    ):
        scores = np.zeros(len(chunk_ids), np.int64)
        for phrase in index.keys() & phrases:
            np.add.at(scores, *index[phrase])
        for _ in range(k):
            best_idx = scores.argmax()
            if scores[best_idx]:
                hits.append((query_id, chunk_ids[best_idx], scores[best_idx]))
                scores[best_idx] = 0
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 3).T), ["search", "chunk_id", "units"]
    )


def _top_k_matches(
    query_terms: DataFrame, index: DataFrame, n_postings: int, k: int
) -> DataFrame:
    """Return the top ``k`` passages and their ``units`` per ``question_id``, searching each distinct term set once."""
    topics = materialize(
        query_terms.groupBy("question_id").agg(
            sort_array(collect_list("phrase")).alias("phrases")
        )
    )
    queries = topics.groupBy("phrases").agg(
        F.min("question_id").cast("bigint").alias("search")
    )
    queries, n_queries = materialize_with_metric(queries, count("*"))
    n_tiles = {
        "search": 1 + (n_queries or 0) // SEARCHES_PER_TILE,
        "chunk_id": 1 + n_postings // POSTINGS_PER_TILE,
    }
    hits = cogroup_tiles(queries, index, n_tiles).applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k), _HITS
    )
    top_hits = materialize(
        top_n(hits, [desc("units"), "chunk_id"], k, within=["search"]).join(
            queries, "search"
        )
    )
    return lookup_join(topics, top_hits, ["phrases"]).select(
        "question_id", "chunk_id", "units"
    )


def search_passages_bm25(topics: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Rank passages by the summed BM25 weights of the unigrams and bigrams they share with each topic's ``text``.

    The top ``k`` are selected after summing, so each topic is scored against every passage containing one of its
    terms. Scoring runs in tiles of bounded size, and each tile emits only its top hits. Passages with no matching
    terms score 0 and pad the results in chunk id order.
    """
    search_terms = _extract_search_terms("text")
    query_terms = materialize(
        topics.select(
            "question_id", explode_outer(array_distinct(search_terms)).alias("phrase")
        )
    )
    tokenized = spread(chunks.select("chunk_id", "text"), "chunk_id").select(
        "chunk_id", search_terms.alias("phrases")
    )
    chunk_terms = tokenized.select(
        "chunk_id",
        size("phrases").alias("length"),
        explode_outer("phrases").alias("phrase"),
    )
    query_vocab = materialize(query_terms.select("phrase").distinct())
    postings = materialize(
        lookup_join(chunk_terms, query_vocab, ["phrase"])
        .groupBy("phrase", "chunk_id", "length")
        .count()
    )

    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * col("length") / _USUAL_LENGTH
    )
    weighted = postings.withColumn(
        "weight", col("count") / (col("count") + length_norm)
    )
    doc_freqs = materialize(
        postings.groupBy("phrase").agg(count("*").alias("n_chunks"))
    )
    scaled_weight = F.round(
        col("weight") * log1p(chunks.count() / col("n_chunks")) * _SCORE_UNITS
    ).cast("bigint")
    index = lookup_join(weighted, doc_freqs, ["phrase"]).select(
        "phrase", "chunk_id", scaled_weight.alias("units")
    )
    index, n_postings = materialize_with_metric(index, count("*"))
    matches = _top_k_matches(
        lookup_join(query_terms, doc_freqs, ["phrase"]), index, n_postings or 0, k
    )

    padding_ids = lit(
        [row.chunk_id for row in chunks.select("chunk_id").orderBy("chunk_id").take(k)]
    )
    padding = topics.select(
        "question_id", explode(padding_ids.cast("array<bigint>")), lit(0)
    )
    score = (F.sum("units") / _SCORE_UNITS).alias("score")
    scored = matches.union(padding).groupBy("question_id", "chunk_id").agg(score)
    return _join_chunk_text(
        top_n(
            scored,
            [desc("score"), "chunk_id"],
            k,
            within=["question_id"],
            name="hit_rank",
        ),
        chunks,
    )


def search_passages_semantic(
    topics: DataFrame, chunks: DataFrame, k: int, encoder: Encoder
) -> DataFrame:
    """Find the approximate ``k`` nearest passages to each ``text``. Their ``embedding`` must come from ``encoder``."""
    return _join_chunk_text(
        approx_top_k(materialize(embed_texts(topics, encoder)), chunks, k), chunks
    )
