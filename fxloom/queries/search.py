"""Search indexing and passage retrieval queries."""

from pyspark.sql import DataFrame, SparkSession

from fxloom.plans.knowledge import (
    build_index,
    embed_with_cache,
    refresh_index,
    get_vector_store,
)
from fxloom.queries import shared_sql as sql
from fxloom.runtime import materialize, run_concurrently
from fxloom.search import context, exact
from fxloom.search.approximate import approx_top_k
from fxloom.search.chunks import split_into_paragraphs
from fxloom.search.encoders import encoder_from_session
from fxloom.sources.documents import (
    read_documents,
    write_documents,
    select_document_versions,
)
from fxloom.sources.inputs import read_table, read_tables
from fxloom.sources.lake import Lake
from fxloom.tables import CHUNKS

_HIT_COLUMNS = ("question_id", "hit_rank", "chunk_id", "source", "score")
_SPACE = r"[\t-\r\x{85}\p{Z}]"


def _paragraphs_sql(name: str, agg_func: str) -> str:
    return rf"""
{name} AS (
    SELECT source, list_filter(
        [regexp_replace(piece, '^{_SPACE}+|{_SPACE}+$', '', 'g')
         FOR piece IN regexp_split_to_array(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n{_SPACE}*\n')],
        lambda piece: piece != '') AS paragraphs
    FROM (SELECT source, {agg_func}(text ORDER BY saved_at) AS text FROM knowledge_files
          WHERE source LIKE '%.md' AND source NOT LIKE '%/%' AND source NOT LIKE '.%' GROUP BY 1)
)"""


def knowledge_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest version of each Markdown file into the paragraphs used to build chunks."""
    return split_into_paragraphs(
        select_document_versions(read_table(spark, data_dir, "knowledge_files"))
    )


KNOWLEDGE_PARAGRAPHS_SQL = f"""
WITH {_paragraphs_sql("latest", "last")}
SELECT source, (generate_subscripts(paragraphs, 1) - 1)::INTEGER AS paragraph_no, unnest(paragraphs) AS text FROM latest
"""


def knowledge_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest Markdown versions to the landing directory, then chunk, embed and index them."""
    lake = Lake.scratch(spark)
    landing_dir = f"{lake.root}/landing/knowledge"
    write_documents(
        select_document_versions(read_table(spark, data_dir, "knowledge_files")),
        landing_dir,
    )
    build_index(
        lake,
        read_documents(spark, landing_dir, escaped_names=True),
        encoder_from_session(spark),
    )
    return lake.read(CHUNKS).drop("edition")


def knowledge_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the earliest document versions, refresh with the latest, and count the changed chunks per file."""
    versions = read_table(spark, data_dir, "knowledge_files")
    lake = Lake.scratch(spark)
    encoder = encoder_from_session(spark)
    _, latest = run_concurrently(
        spark,
        [
            lambda: build_index(
                lake,
                select_document_versions(versions, earliest=True),
                encoder,
                allow_empty=True,
            ),
            lambda: materialize(select_document_versions(versions)),
        ],
    )
    return refresh_index(lake, latest, encoder)


def semantic_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all passages and questions with one model, in batches that tolerate failed calls and restarts.

    The session's ``spark.fxloom.encoder.*`` settings select a hosted model; the default is the offline model.
    Embeddings are cached in the session's vector store (``get_vector_store``), so a rerun encodes only cache misses.
    """
    chunks, questions = read_tables(spark, data_dir, "chunk_index", "search_questions")
    texts = chunks.selectExpr("'passage' as kind", "chunk_id as item_id", "text").union(
        questions.selectExpr("'question'", "question_id", "text")
    )
    return embed_with_cache(
        get_vector_store(spark), texts, encoder_from_session(spark)
    ).drop("text")


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages for each question by exact cosine similarity."""
    return exact.cosine_top_k(
        *read_tables(spark, data_dir, "search_questions", "chunk_index")
    ).select(*_HIT_COLUMNS)


def _vectors_sql(table: str) -> str:
    return f"""(
        SELECT *, embedding::DOUBLE[] AS v, sqrt(list_reduce([x * x FOR x IN v], lambda a, b: a + b, 0e0)) AS norm
        FROM {table} WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""


_DENSE_HITS = f"""
hits AS (
    SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INTEGER AS hit_rank
    FROM (SELECT question_id, chunk_id, source, '[' || source || '] ' || c.text AS passage,
                 list_reduce([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)], lambda a, b: a + b, 0e0)
                     / (q.norm * c.norm + 1e-9) AS score
          FROM {_vectors_sql("search_questions")} q JOIN {_vectors_sql("chunk_index")} c ON len(q.v) = len(c.v))
)"""

COSINE_TOP_K_SQL = (
    f"WITH {_DENSE_HITS} SELECT {', '.join(_HIT_COLUMNS)} FROM hits WHERE hit_rank <= 3"
)


def approx_top_k_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top three passages for each question, avoiding a full index scan."""
    hits = approx_top_k(
        *read_tables(spark, data_dir, "search_questions", "chunk_index")
    )
    return hits.select("question_id", "hit_rank", "chunk_id", "score")


def retrieval_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each conceptual question's top three passages into one context, with the sources to cite."""
    questions, chunks = read_tables(spark, data_dir, "search_questions", "chunk_index")
    return context.assemble_context(exact.cosine_top_k(questions, chunks))


RETRIEVAL_CONTEXT_SQL = rf"""
WITH {_DENSE_HITS}
SELECT question_id, string_agg(passage, E'\n\n---\n' ORDER BY hit_rank) AS context,
       string_agg(DISTINCT source, ', ' ORDER BY source) AS sources
FROM hits WHERE hit_rank <= 3 GROUP BY 1
"""


def hybrid_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each question's currency along with the question's top two passages."""
    return context.hybrid_context(
        *read_tables(spark, data_dir, "search_questions", "chunk_index", "daily_rates")
    )


HYBRID_CONTEXT_SQL = f"""
WITH {_DENSE_HITS}, {sql.USABLE_RATES_CTE}
SELECT question_id, currency, rate_date, rate, context
FROM (SELECT question_id, coalesce(nullif(upper(trim(currency, ' ')), ''), 'BRL') AS currency FROM search_questions)
LEFT JOIN (FROM usable QUALIFY row_number() OVER ({sql.CURRENCY_DATE_WINDOW} DESC) = 1) USING (currency)
LEFT JOIN (SELECT question_id, string_agg(passage, chr(10) ORDER BY hit_rank) AS context
           FROM hits WHERE hit_rank <= 2 GROUP BY 1) USING (question_id)
"""


def lexical_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages for each question by term-frequency similarity, without an embedding model."""
    return exact.lexical_top_k(
        *read_tables(spark, data_dir, "search_questions", "chunk_index")
    ).select(*_HIT_COLUMNS)


def _term_counts_sql(table: str, key: str) -> str:
    return rf"""(
        SELECT {key}, term, count(*) AS n, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY {key})) AS norm
        FROM (SELECT {key}, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}]+')) AS term FROM {table})
        GROUP BY 1, 2)"""


LEXICAL_TOP_K_SQL = f"""
WITH scored AS (
    SELECT question_id, chunk_id, {sql.round_half_away("sum(q.n * c.n) / (q.norm * c.norm + 1e-9)", 6)} AS score
    FROM {_term_counts_sql("search_questions", "question_id")} q
    JOIN {_term_counts_sql("chunk_index", "chunk_id")} c USING (term)
    GROUP BY question_id, chunk_id, q.norm, c.norm
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INTEGER AS hit_rank,
       chunk_id, source, score
FROM scored JOIN chunk_index USING (chunk_id) QUALIFY hit_rank <= 3
"""
