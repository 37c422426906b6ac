"""Predefined text processing jobs. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

Where a job can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the equivalent DuckDB query.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    transform,
)

from fxloom.llm import quality, sharding, warc
from fxloom.llm.decontamination import Decontaminator
from fxloom.llm.inputs import (
    read_corpus_table,
    create_session_scanner,
    load_session_tokenizer,
)
from fxloom.llm.jaccard import JaccardJoin
from fxloom.llm.language import train_model
from fxloom.llm.secret_scan import BASE_RULES, REPORT_RULES
from fxloom.llm.tokenizer import tokenize
from fxloom.operators.partitioning import spread
from fxloom.runtime import materialize, new_scratch_path

N_SHARDS = 24

_ID_BYTES = 8
_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether a row belongs to ``fold``. Only the id is hashed, so fold assignment is stable across runs."""
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return tokenize(
        _read_documents(spark, data_dir), load_session_tokenizer(spark, model_path)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on two thirds of the labels. The rest are ``held_out`` for evaluation."""
    features_df = quality.measure(_read_documents(spark, data_dir))
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_in_fold(1, 3))
        .select("doc_id", "quality")
    )
    score = quality.fit_to_labels(features_df, labels_df.toDF("id", "label")).score(
        col("features")
    )
    return features_df.select(
        col("id").alias("doc_id"),
        _in_fold(1, 3, "id").alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and the lowest document id with an identical shingle set."""
    result = JaccardJoin().run(_read_documents(spark, data_dir))
    return result.documents.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "original_id"
    )


JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) + 1) IF i = 1 OR i + 4 <= len(words)]
    )) AS shingles, len(shingles) AS size
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
elements AS (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, size AS n_shingles, component_id,
       if(size = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS original_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot and shard under ``n_shards + 1``, plus a size and checksum for validation."""
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("bigint") + _ID_BYTES
    entries_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(entries_df, n_shards)
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", n_shards + 1)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return the size and SHA-1 of each page's payload."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    path = new_scratch_path(spark, "archives")
    warc.write_warc(pages_df, path)
    payload_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records_df = warc.read_warc(spark, path).withColumns(payload_columns)
    metadata_df = records_df.select(
        "record_id",
        "page_id",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
        *payload_columns,
    )
    id_type = pages_df.schema["page_id"].dataType
    return warc.resolve_revisits(materialize(metadata_df), payload_columns).select(
        col("page_id").cast(id_type),
        *payload_columns,
        "record_type",
        col("original_page_id").cast(id_type).alias("refers_to"),
        "n_segments",
        "problem",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, its matching items, and whether it is contaminated."""
    overlap_df = Decontaminator().scan(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 13) AS size,
           unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of base-rule findings, plus the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        entries = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(entries, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = create_session_scanner(spark, REPORT_RULES).scan(
        _read_documents(spark, data_dir)
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document languages, training on three quarters of the corpus. The rest is ``held_out`` for evaluation."""
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = train_model(docs_df.filter("not held_out"))
    predictions_df = model.identify_rows(docs_df, ["doc_id", "held_out"])
    return predictions_df.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )
