"""Test the built-in text jobs and the corpus pipeline on sample data and empty tables."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
import sentencepiece

import corpus_pipeline
from fxloom.llm import queries
from fxloom.llm.inputs import SCHEMAS, read_corpus_table
from fxloom.runtime import materialize
from tests.llm.support import (
    read_test_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_secret_scan import HEX, reference_findings
from tests.support import (
    assert_matches_sql,
    get_test_data_dir,
    collect_sorted,
    get_reference_sql,
)

JOBS = [
    queries.sentencepiece_tokens,
    queries.quality_scores,
    queries.jaccard_components,
    queries.shard_assignment,
    queries.warc_round_trip,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.language_predictions,
]


def run_jobs_concurrently(spark, jobs, data_dir: str) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def results(spark):
    return run_jobs_concurrently(spark, JOBS, get_test_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def package():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def join_with_inputs(
    future, table: str = "documents", join_key: str = "doc_id"
) -> list[dict]:
    inputs = {row[join_key]: row for row in read_test_rows(table)}
    rows = future.result().to_pylist()
    assert sorted(row[join_key] for row in rows) == sorted(inputs)
    return [inputs[row[join_key]] | row for row in rows]


def assign_fold(row: dict, n_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(results, job):
    assert_matches_sql(
        results[job].result(),
        get_reference_sql(job),
        get_test_data_dir("sf0.01"),
        SCHEMAS,
    )


def test_tokens_match_sentencepiece_library(results, package):
    for row in join_with_inputs(results[queries.sentencepiece_tokens]):
        assert (
            row["ids"] == package.encode(row["text"])
            and row["n_tokens"] == len(row["ids"])
            and row["round_trip"]
        )


def test_quality_predictions_meet_per_class_recall_on_held_out_labels(results):
    labels = {row["doc_id"]: row["quality"] for row in read_test_rows("labels")}
    rows = join_with_inputs(results[queries.quality_scores])
    assert all(
        row["held_out"] == (assign_fold(row, 3) == 1)
        and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_language_predictions_are_accurate_on_held_out_documents(results):
    rows = join_with_inputs(results[queries.language_predictions])
    assert all(
        row["held_out"] == (assign_fold(row, 4) == 2) and 0 <= row["score"] <= 1
        for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_key_based_resharding_moves_rows_only_to_new_shard(results):
    for row in join_with_inputs(results[queries.shard_assignment]):
        text = row["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 8,
            zlib.crc32(text),
            "key",
        )
        assert 0 <= row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24)


def test_warc_round_trip_preserves_payloads(results):
    rows = join_with_inputs(results[queries.warc_round_trip], "pages", "page_id")
    assert any(row["n_segments"] > 1 for row in rows)
    for row in rows:
        html = row["html"].encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(html),
            hashlib.sha1(html).hexdigest(),
        )


def test_secret_findings_match_reference_regex_search(results):
    for row in join_with_inputs(results[queries.secret_findings]):
        expected_findings = reference_findings(row["text"], group=0)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_findings
        )
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(
            expected_findings
        )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    futures = run_jobs_concurrently(
        spark, [corpus_pipeline.run, *JOBS], write_corpus(tmp_path)
    )
    assert [future.result().num_rows for future in futures.values()] == [0] * len(
        futures
    )


def test_each_stage_of_the_pipeline_takes_effect(spark, tmp_path, package):
    # The credential is fake test data.
    original = generate_text(1, 200)
    benchmark_item = generate_text("item", 30)
    text_with_secret = f"{generate_text(2, 50)} token={HEX}"
    texts = [
        original,
        original,
        f"{original} ka",
        f"{generate_text(3, 100)} {benchmark_item}",
        text_with_secret,
        f"{generate_text(4, 50_000)} {benchmark_item}",
        None,
        "",
        "12 34",
    ]
    rows = [
        (n, text, "aa" if n % 2 else None, None, None) for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[4], (None, generate_text(5, 50), "aa", "s", 1)],
        benchmark=[(1, benchmark_item)],
    )
    docs_df, doc_ids_by_stage = (
        with_conflicting_columns(read_corpus_table(spark, data_dir, "documents")),
        [],
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 0, 1, 2, 3, 4, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    decoded = [
        package.decode(ids) for _, ids in collect_sorted(docs_df, "doc_id", "ids")
    ]
    assert decoded == [original, text_with_secret.replace(HEX, "[REDACTED]"), texts[5]]
