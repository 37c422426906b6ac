"""Tests for indexing and retrieval. The documents, endpoint and token are fake test data."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, length

from fxloom.plans.knowledge import (
    STORE_SETTING,
    build_index,
    embed_with_cache,
    read_index,
    refresh_index,
)
from fxloom.queries import search
from fxloom.runtime import EmptyInputError
from fxloom.search.approximate import CellIndex, approx_top_k
from fxloom.search.chunks import chunk_documents
from fxloom.search.encoders import (
    HashingEncoder,
    HostedEncoder,
    embed_texts,
    encoder_from_session,
)
from fxloom.search.exact import cosine_top_k, lexical_top_k
from fxloom.sources.documents import (
    read_documents,
    write_documents,
    select_document_versions,
)
from fxloom.sources.inputs import read_table, read_tables
from fxloom.tables import CHUNKS, VECTORS
from tests.support import make_df, get_test_data_dir, collect_sorted, session_settings

DOCUMENTS_SCHEMA = "source string, text string"


def make_encoder(encode_fn, name="test"):
    encode_fn.name = name
    return encode_fn


def make_chunks_df(spark, vectors):
    return make_df(
        spark,
        [(i, "a.md", "text", vector) for i, vector in enumerate(vectors)],
        "chunk_index",
    )


def make_questions_df(spark, vectors):
    return make_df(
        spark,
        [(i, "text", None, vector) for i, vector in enumerate(vectors)],
        "search_questions",
    )


def test_hits_rank_by_score_then_id_without_score_threshold(spark):
    chunks = make_chunks_df(
        spark, [[1, 0], [1, 0], [1, 1], [0, 0], [-1, 0], [1, None], [1, 0, 0]]
    )
    hits = collect_sorted(
        cosine_top_k(make_questions_df(spark, [[1, 0], None]), chunks, k=9),
        "hit_rank",
        "chunk_id",
        "score",
    )
    assert [hit[:2] for hit in hits] == [(rank + 1, rank) for rank in range(5)]
    assert [hit[2] for hit in hits] == pytest.approx([1, 1, 0.707107, 0, -1], abs=1e-6)


def test_duplicate_vectors_tie_exactly_across_partitions(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(15_000, 37))
    vectors[2::3] = vectors[2]
    questions = make_questions_df(
        spark, [(vectors[2] + rng.normal(0, 0.1, 37)).tolist(), [0.0] * 37]
    )
    hits = cosine_top_k(
        questions, make_chunks_df(spark, vectors.tolist()).repartition(3)
    )
    assert [
        chunk_id
        for *_, chunk_id in collect_sorted(hits, "question_id", "hit_rank", "chunk_id")
    ] == [2, 5, 8, 0, 1, 2]


def test_lexical_search_does_not_truncate_long_texts(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    texts = ["x " * 50_000 + "Needle", "hay", filler]
    chunks = make_df(
        spark,
        [(chunk_id, "a.md", text, []) for chunk_id, text in enumerate(texts, 1)],
        "chunk_index",
    )
    questions = make_df(
        spark,
        [(1, f"{filler} needle", None, None), (2, "?", None, None)],
        "search_questions",
    )
    assert collect_sorted(
        lexical_top_k(questions, chunks), "hit_rank", "chunk_id", "score"
    ) == [(1, 3, 0.999833), (2, 1, 0.0)]


def assert_high_recall(approx_hits, questions, chunks):
    exact_hits = cosine_top_k(questions, chunks, k=500).toArrow().to_pandas()
    exact_scores = exact_hits.set_index(["question_id", "chunk_id"]).score
    top_scores = exact_hits[exact_hits.hit_rank <= 3].groupby("question_id").score
    thresholds = top_scores.min()
    hits = collect_sorted(approx_hits, "question_id", "hit_rank", "chunk_id", "score")
    assert (
        Counter(question_id for question_id, _ in {(hit[0], hit[2]) for hit in hits})
        == top_scores.size().to_dict()
    )
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(
        score == exact_scores.get((question_id, chunk_id), 0.0)
        for question_id, _, chunk_id, score in hits
    )
    assert (
        np.mean(
            [
                score >= thresholds[question_id] - 1e-6
                for question_id, _, _, score in hits
            ]
        )
        >= 0.93
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approximate_search_has_high_recall(spark, scale):
    data_dir = get_test_data_dir(scale)
    inputs = read_tables(spark, data_dir, "search_questions", "chunk_index")
    assert_high_recall(search.approx_top_k_chunks(spark, data_dir), *inputs)


def test_approximate_search_handles_edge_case_vectors_and_oversized_cells(
    spark, awkward_dir, as_if_huge
):
    inputs = read_tables(spark, awkward_dir, "search_questions", "chunk_index")
    assert_high_recall(approx_top_k(*inputs), *inputs)


def test_approximate_search_has_high_recall_on_unclustered_vectors(spark):
    rng = np.random.default_rng(3)
    questions = make_questions_df(spark, rng.normal(size=(400, 32)).tolist())
    chunks = make_chunks_df(spark, rng.normal(size=(3000, 32)).tolist())
    assert_high_recall(approx_top_k(questions, chunks), questions, chunks)


def test_approximate_search_probes_small_fraction_of_clustered_index(spark):
    questions, chunks = read_tables(
        spark, get_test_data_dir("sf0.1"), "search_questions", "chunk_index"
    )
    index = CellIndex.build(chunks)
    n_candidates = index.probes(questions).join(index.vectors, "cell").count()
    assert (
        index.cells.sizes.sum() == chunks.count()
        and n_candidates <= questions.count() * chunks.count() / 5
    )


def test_documents_round_trip_with_special_characters_in_names(
    spark, awkward_dir, tmp_path
):
    documents = select_document_versions(
        read_table(spark, awkward_dir, "knowledge_files")
    )
    output_dir = f"file:{tmp_path}/my docs"
    write_documents(documents, output_dir)
    assert collect_sorted(
        read_documents(spark, output_dir, escaped_names=True)
    ) == collect_sorted(documents.dropna())
    assert [path.name for path in tmp_path.iterdir()] == ["my docs"]


def test_only_top_level_markdown_is_read(spark, tmp_path):
    (tmp_path / "drafts").mkdir()
    for name in ("100% real.md", "b.txt", "c.MD", ".d.md", "drafts/e.md"):
        (tmp_path / name).write_text("câmbio", encoding="utf-8")
    assert collect_sorted(read_documents(spark, str(tmp_path))) == [
        ("100% real.md", "câmbio")
    ]


def test_built_index_contains_every_chunk_with_its_embedding(spark):
    data_dir = get_test_data_dir("sf0.01")
    index = collect_sorted(search.knowledge_index_build(spark, data_dir))
    documents = select_document_versions(read_table(spark, data_dir, "knowledge_files"))
    assert [row[:3] for row in index] == collect_sorted(chunk_documents(documents))
    assert all(
        vector == HashingEncoder()([text])[0].tolist() for _, _, text, vector in index
    )


def test_failed_build_preserves_existing_index(spark, lake):
    documents = make_df(
        spark, [("a.md", "a"), ("b.md", "bb")], DOCUMENTS_SCHEMA
    ).repartitionByRange(2, "source")
    build_index(lake, documents)
    with pytest.raises(EmptyInputError):
        build_index(lake, make_df(spark, [("a.md", " \n")], DOCUMENTS_SCHEMA))
    with pytest.raises(ValueError, match="from 1 to 2 wide"):
        build_index(
            lake,
            documents,
            make_encoder(lambda texts: [[1.0] * len(text) for text in texts]),
        )
    assert lake.table(CHUNKS).version() == 1


@pytest.mark.parametrize(
    "vectors", [[[1.0]], [[1.0], [1.0, 2.0]], [[1.0], [float("nan")]]]
)
def test_invalid_encoder_output_is_rejected(spark, vectors):
    texts = make_df(spark, [("a",), ("b",)], "text string").coalesce(1)
    with pytest.raises(PythonException, match="the encoder gave"):
        embed_texts(texts, make_encoder(lambda _: vectors)).collect()


def test_refresh_embeds_only_new_chunks_and_matches_full_rebuild(
    spark, lake, awkward_dir
):
    versions = read_table(spark, awkward_dir, "knowledge_files")
    earliest = select_document_versions(versions, earliest=True)
    latest = select_document_versions(versions)
    old_chunks, new_chunks = (
        collect_sorted(chunk_documents(documents), "source", "text")
        for documents in (earliest, latest)
    )
    build_index(
        lake, earliest, make_encoder(lambda texts: [[len(text), 0] for text in texts])
    )
    encoder = make_encoder(lambda texts: [[len(text), 1] for text in texts])
    summary = refresh_index(lake, latest, encoder)

    counts = [
        Counter(source for source, text in chunks if (source, text) not in excluded)
        for chunks, excluded in (
            (new_chunks, []),
            (new_chunks, old_chunks),
            (old_chunks, new_chunks),
        )
    ]
    assert collect_sorted(summary) == [
        (source, *(count[source] for count in counts))
        for source, _ in collect_sorted(latest)
    ]
    assert collect_sorted(
        lake.read(CHUNKS), "source", "chunk_no", "text", "embedding"
    ) == [
        (source, chunk_no, text, [len(text), (source, text) not in old_chunks])
        for source, chunk_no, text in collect_sorted(chunk_documents(latest))
    ]
    assert set(
        collect_sorted(refresh_index(lake, latest, encoder), "n_added", "n_removed")
    ) == {(0, 0)}
    assert lake.table(CHUNKS).version() == 2
    refreshed = collect_sorted(lake.read(CHUNKS).drop("embedding"))
    build_index(lake, latest)
    assert refreshed == collect_sorted(lake.read(CHUNKS).drop("embedding"))


def test_embedding_resumes_after_failure_and_encodes_each_text_once(spark, lake):
    df = make_df(spark, [(i, "x" * (i % 20)) for i in range(60)], "id int, text string")

    def make_failing_encoder(failing_length):
        return make_encoder(
            lambda texts: [
                [len(text), 1 / (len(text) != failing_length)] for text in texts
            ]
        )

    tail_rows = (
        df.orderBy(expr("pmod(xxhash64(unhex(sha2(text, 256))), 4)"))
        .select(length("text"))
        .tail(1)
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        embed_with_cache(
            lake, df, make_failing_encoder(tail_rows[0][0]), texts_per_commit=5
        )
    n_cached = lake.read(VECTORS).count()
    result = collect_sorted(
        embed_with_cache(
            lake, df, make_encoder(lambda texts: [[len(text), 2] for text in texts])
        )
    )
    assert [(row_id, vector[0]) for row_id, _, vector in result] == [
        (i, i % 20) for i in range(60)
    ]
    assert (
        0 < n_cached < lake.read(VECTORS).count() == 20
        and sum(vector[1] == 1 for *_, vector in result) == 3 * n_cached
    )


def test_embedding_job_resumes_from_configured_store(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_if_called(texts):
        raise RuntimeError("a stored text was encoded again")

    with session_settings(spark, {STORE_SETTING: str(tmp_path)}):
        monkeypatch.setattr(
            search,
            "encoder_from_session",
            lambda _: make_encoder(lambda texts: [[1.0]] * len(texts)),
        )
        first_result = collect_sorted(search.semantic_embedding(spark, awkward_dir))
        monkeypatch.setattr(
            search, "encoder_from_session", lambda _: make_encoder(fail_if_called)
        )
        assert (
            collect_sorted(search.semantic_embedding(spark, awkward_dir))
            == first_result
        )


def test_index_does_not_mix_embeddings_from_different_models(spark, lake):
    other_encoder = make_encoder(lambda texts: [[1.0] * 64] * len(texts))
    build_index(lake, make_df(spark, [("a.md", "same")], "source string, text string"))
    with pytest.raises(ValueError, match="built with hashing-64"):
        read_index(lake, other_encoder)
    refresh_index(
        lake,
        make_df(
            spark, [("a.md", "same"), ("b.md", "same")], "source string, text string"
        ),
        other_encoder,
    )
    assert collect_sorted(read_index(lake, other_encoder), "source", "embedding") == [
        ("a.md", [1.0] * 64),
        ("b.md", [1.0] * 64),
    ]


def test_documents_with_leading_underscore_are_read(spark, tmp_path):
    for name in ("a.md", "_b.md", ".c.md", "_d.txt"):
        (tmp_path / name).write_text(name)
    assert collect_sorted(read_documents(spark, str(tmp_path))) == [
        ("_b.md", "_b.md"),
        ("a.md", "a.md"),
    ]


def test_passages_and_questions_use_same_embedding_model(spark, awkward_dir):
    chunks, questions = read_tables(
        spark, awkward_dir, "chunk_index", "search_questions"
    )
    texts = [("passage", *row) for row in collect_sorted(chunks, "chunk_id", "text")]
    texts += [
        ("question", *row) for row in collect_sorted(questions, "question_id", "text")
    ]
    expected = [
        (kind, text_id, HashingEncoder()([text])[0].tolist())
        for kind, text_id, text in texts
    ]
    assert collect_sorted(search.semantic_embedding(spark, awkward_dir)) == expected


def test_hosted_encoder_retries_only_transient_errors(monkeypatch):
    url, errors = "https://embeddings.invalid/v1", []

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        if errors:
            raise errors.pop()
        items = [
            {"index": i, "embedding": [len(text)]}
            for i, text in enumerate(json.loads(request.data)["input"])
        ]
        return io.StringIO(json.dumps({"data": items[::-1]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("TEST_TOKEN", "made-up")
    encoder = HostedEncoder(
        url, "model", "TEST_TOKEN", attempts=3, first_pause_seconds=0
    )
    errors[:] = [
        TimeoutError(),
        urllib.error.HTTPError(url, 429, "slow down", {}, None),
    ]
    assert encoder(["a", "bb"]) == [[1], [2]]
    for persistent_errors in (
        [TimeoutError()] * 3,
        [urllib.error.HTTPError(url, 401, "no", {}, None)],
    ):
        errors[:] = persistent_errors
        with pytest.raises(OSError):
            encoder(["a"])


def test_hosted_encoder_runs_on_executors(spark, tmp_path):
    response_path = tmp_path / "response.json"
    response_path.write_text(json.dumps({"data": [{"embedding": [0.5, 2]}]}))
    texts = make_df(spark, [("a",)], "text string")
    assert collect_sorted(
        embed_texts(texts, HostedEncoder(response_path.as_uri(), "model"))
    ) == [("a", [0.5, 2.0])]


def test_hosted_encoder_is_configured_from_session(spark):
    assert encoder_from_session(spark) == HashingEncoder()
    with session_settings(
        spark,
        {
            "spark.fxloom.encoder.url": "https://e.invalid",
            "spark.fxloom.encoder.model": "m",
        },
    ):
        assert encoder_from_session(spark) == HostedEncoder("https://e.invalid", "m")
