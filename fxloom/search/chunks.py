"""Chunking and change detection for documents (``source``, ``text``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, posexplode, xxhash64

from fxloom.config import CHUNK_TARGET
from fxloom.functions.text import chunk_text, digest, split_paragraphs


def split_into_paragraphs(documents: DataFrame) -> DataFrame:
    """Return one row per paragraph, numbered from 0 within its source."""
    return documents.select(
        "source", posexplode(split_paragraphs("text")).alias("paragraph_no", "text")
    )


def chunk_documents(documents: DataFrame, target_size: int = CHUNK_TARGET) -> DataFrame:
    """Return one row per chunk, numbered from 0 within its source, with the document's other columns.

    Null or blank text produces no chunks.
    """
    passthrough_cols = [column for column in documents.columns if column != "text"]
    return documents.select(
        *passthrough_cols,
        posexplode(chunk_text("text", target_size)).alias("chunk_no", "text")
    )


def with_edition(documents: DataFrame) -> DataFrame:
    """Add ``edition``, a content hash used to detect text that is already indexed."""
    return documents.select("source", "text", digest("text").alias("edition"))


def with_chunk_ids(index: DataFrame) -> DataFrame:
    """Add the ``chunk_id`` key used by searches: a 64-bit hash of the source and chunk number."""
    return index.withColumn("chunk_id", xxhash64("source", "chunk_no"))


def compare_editions(index: DataFrame, documents: DataFrame) -> DataFrame:
    """Return whether each source in either input was ``edited`` since indexing, and its indexed ``n_chunks``."""
    indexed = index.groupBy("source", col("edition").alias("indexed")).agg(
        expr("count(*) as n_chunks")
    )
    joined = indexed.join(with_edition(documents).drop("text"), "source", "full")
    return joined.selectExpr("source", "not indexed <=> edition as edited", "n_chunks")


def compare_passages(index: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the indexed count, stored embedding and new chunk numbers (``places``) for each source and text.

    The size of ``places`` is bounded by the number of chunks in a single document.
    """
    old_chunks = index.selectExpr("source", "text", "chunk_no as old_no", "embedding")
    new_chunks = chunks.selectExpr("source", "text", "chunk_no as new_no", "edition")
    return (
        old_chunks.unionByName(new_chunks, allowMissingColumns=True)
        .groupBy("source", "text")
        .agg(
            expr("count(old_no) as n_old"),
            expr("collect_list(new_no) as places"),
            any_value("edition", True).alias("edition"),
            any_value("embedding", True).alias("embedding"),
        )
    )


def summarize_edits(sources: DataFrame, passages: DataFrame) -> DataFrame:
    """Count the current, added and removed chunks per source, including sources with no chunks."""
    edit_counts = passages.selectExpr(
        "source",
        "size(places) as n_chunks",
        "if(n_old = 0, size(places), 0) as n_added",
        "if(size(places) = 0, n_old, 0) as n_removed",
    )
    unchanged_counts = sources.selectExpr(
        "source", "if(edited, 0, n_chunks) as n_chunks"
    )
    all_counts = edit_counts.unionByName(
        unchanged_counts, allowMissingColumns=True
    ).fillna(0)
    return all_counts.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in edit_counts.columns[1:])
    )
