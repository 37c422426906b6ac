"""Corpus pipeline from raw documents to token ids: language filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every stage except the
last preserves its input columns. Duplicate rows must be exact copies of each other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fxloom.llm.decontamination import Decontaminator
from fxloom.llm.inputs import (
    read_corpus_table,
    create_session_scanner,
    load_session_tokenizer,
)
from fxloom.llm.jaccard import JaccardJoin
from fxloom.llm.language import filter_identified_documents, train_model
from fxloom.llm.tokenizer import tokenize
from fxloom.operators.partitioning import spread
from fxloom.runtime import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents that match no language or have no letters.

    Labels are trusted, so a labelled document is dropped only if its language is undetermined or it has no letters.
    An unlabelled one is also dropped if its script is unknown or it has far too many out-of-vocabulary words.
    Documents of only a few words are too short to trigger the vocabulary check.
    """
    return filter_identified_documents(docs, train_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates. Drop rows with a null id."""
    return JaccardJoin().keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from benchmark items, and rows with a null id."""
    return Decontaminator().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    return (
        create_session_scanner(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by a round-trip decode. Null text produces no ids."""
    return tokenize(docs, load_session_tokenizer(spark))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, spread(docs, "doc_id"), sf_dir))
    return docs
