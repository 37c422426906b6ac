"""Maintain the knowledge base search index and a persistent cache of expensive embeddings."""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, size, xxhash64

from fxloom.config import CHUNK_TARGET
from fxloom.functions.text import digest
from fxloom.operators.partitioning import lookup_join, spread
from fxloom.runtime import (
    EmptyInputError,
    materialize,
    materialize_with_metric,
    new_scratch_path,
    get_shared_dir,
)
from fxloom.search.chunks import (
    chunk_documents,
    compare_editions,
    compare_passages,
    summarize_edits,
    with_chunk_ids,
    with_edition,
)
from fxloom.search.encoders import Encoder, HashingEncoder, embed_texts
from fxloom.sources.lake import Lake
from fxloom.tables import CHUNKS, VECTORS

# Limits the work lost when a run fails, regardless of the total number of texts.
TEXTS_PER_COMMIT = 20_000
STORE_SETTING = "spark.fxloom.encoder.store"


def _index_signature(encoder: Encoder, target: int) -> str:
    return f"{target} {encoder.name}"


def read_index(lake: Lake, encoder: Encoder) -> DataFrame:
    """Read the search index. Raise if it was built with another encoder, as the embeddings are not comparable."""
    table = lake.table(CHUNKS)
    index_model = (table.progress() or "").partition(" ")[2]
    if table.exists() and index_model != encoder.name:
        raise ValueError(
            f"the index was built with {index_model or 'an unrecorded model'}, not with {encoder.name}"
        )
    return with_chunk_ids(table.read())


def _write_index(
    lake: Lake, df: DataFrame, signature: str, *, allow_empty: bool
) -> None:
    """Overwrite the index and record its signature.

    Raise if the embedding dimensions differ, or if the index is empty and ``allow_empty`` is false.
    """
    observation = Observation()
    dim = size("embedding")

    def validate_embeddings() -> None:
        min_dim = observation.get.get("narrowest")
        max_dim = observation.get.get("widest")
        if min_dim is None and not allow_empty:
            raise EmptyInputError("the documents give no chunk")
        if min_dim != max_dim:
            raise ValueError(f"the vectors are from {min_dim} to {max_dim} wide")

    observed = df.observe(
        observation, F.min(dim).alias("narrowest"), F.max(dim).alias("widest")
    )
    lake.table(CHUNKS).replace(observed, verify=validate_embeddings, progress=signature)


def build_index(
    lake: Lake,
    documents: DataFrame,
    encoder: Encoder = HashingEncoder(),
    target: int = CHUNK_TARGET,
    *,
    allow_empty: bool = False,
) -> None:
    """Chunk and embed the documents and overwrite the index, without a shuffle.

    Raise if the documents produce no chunks, unless ``allow_empty`` is set.
    """
    chunks = chunk_documents(with_edition(documents), target)
    _write_index(
        lake,
        embed_texts(chunks, encoder),
        _index_signature(encoder, target),
        allow_empty=allow_empty,
    )


def refresh_index(
    lake: Lake,
    documents: DataFrame,
    encoder: Encoder = HashingEncoder(),
    target: int = CHUNK_TARGET,
) -> DataFrame:
    """Sync the index with the documents, embedding only new passages, and return a summary of the edits.

    Changed documents are detected by digest, and only those are chunked and compared. Chunks are deleted if
    their source is missing or has null text. If nothing changed, nothing is written. An index built with a
    different ``encoder`` or ``target`` is treated as empty, so all passages are re-embedded.
    """
    table = lake.table(CHUNKS)
    signature = _index_signature(encoder, target)
    needs_rebuild = table.exists() and table.progress() != signature
    index = table.read(()) if needs_rebuild else table.read()
    sources = materialize(compare_editions(index, documents))
    changed_sources = materialize(sources.filter("edited").drop("n_chunks"))
    chunks = chunk_documents(
        with_edition(lookup_join(documents, changed_sources, ["source"])), target
    )
    flagged_index = lookup_join(index, changed_sources, ["source"], "left")
    passages, n_passages = materialize_with_metric(
        compare_passages(flagged_index.filter("edited"), chunks), count("*")
    )
    if n_passages or needs_rebuild:
        current = passages.filter("size(places) > 0")
        added = embed_texts(
            current.filter("embedding is null").drop("embedding"), encoder
        )
        updated = (
            current.filter("embedding is not null")
            .unionByName(added)
            .withColumn("chunk_no", explode("places"))
        )
        unchanged = flagged_index.filter("edited is null").select(index.columns)
        _write_index(
            lake,
            unchanged.union(updated.select(index.columns)),
            signature,
            allow_empty=True,
        )
    return summarize_edits(sources, passages)


def get_vector_store(spark: SparkSession) -> Lake:
    """Return the persistent vector store at the configured root, defaulting to a fixed path in the shared directory."""
    return Lake(
        spark,
        spark.conf.get(STORE_SETTING, None) or f"{get_shared_dir(spark)}/vector-store",
    )


def embed_with_cache(
    lake: Lake,
    df: DataFrame,
    encoder: Encoder,
    texts_per_commit: int = TEXTS_PER_COMMIT,
) -> DataFrame:
    """Add an ``embedding`` for each ``text``, encoding each distinct text only once across runs.

    Embeddings are cached by model and text digest and committed in batches. If a run fails, its committed
    batches are kept and the next run resumes with the remaining texts.
    """
    cache_table = lake.table(VECTORS)
    keyed = df.withColumn("digest", digest("text"))

    def read_cache() -> DataFrame:
        return cache_table.read().filter(col("model") == encoder.name).drop("model")

    cache_misses = (
        keyed.select("digest", "text")
        .distinct()
        .join(read_cache(), "digest", "left_anti")
    )
    for batch in _split_into_batches(cache_misses, texts_per_commit):
        cache_table.append(
            embed_texts(spread(batch, "digest"), encoder).withColumn(
                "model", lit(encoder.name)
            )
        )
    return lookup_join(keyed, read_cache(), ["digest"]).drop("digest")


def _split_into_batches(texts: DataFrame, batch_size: int) -> list[DataFrame]:
    """Split texts into on-disk partitions of about ``batch_size`` rows, so reading one does not scan the others."""
    texts, n_texts = materialize_with_metric(texts, count("*"))
    n_batches = math.ceil((n_texts or 0) / batch_size)
    if n_batches <= 1:
        return [texts] * n_batches
    path = new_scratch_path(texts.sparkSession, "batches")
    batched = texts.withColumn("batch", pmod(xxhash64("digest"), lit(n_batches)))
    batched.hint("rebalance", "batch").write.partitionBy("batch").parquet(path)
    staged = texts.sparkSession.read.schema(batched.schema).parquet(path)
    return [
        staged.filter(col("batch") == batch_id).drop("batch")
        for batch_id in range(n_batches)
    ]
