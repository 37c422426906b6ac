"""Resolve the input tables, tokenizer and secret-scan ledger for the built-in text jobs."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fxloom.llm.piece_model import PieceModel
from fxloom.llm.secret_scan import RULES, Rule, SecretScanner
from fxloom.llm.tokenizer import PieceTokenizer
from fxloom.sources.lake import Lake

TOKENIZER_CONF_KEY = "spark.fxloom.tokenizer.model"
LEDGER_CONF_KEY = "spark.fxloom.secrets.root"

_DEFAULT_TOKENIZER = "piece_bpe_32k.model"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored types. The expected columns are listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_session_tokenizer(
    spark: SparkSession, model_path: str | None = None
) -> PieceTokenizer:
    """Load a tokenizer from ``model_path``, else the session config, else the default model in ``$TOKENIZER_DIR``."""
    path = model_path or spark.conf.get(TOKENIZER_CONF_KEY, None)
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a SentencePiece model in {TOKENIZER_CONF_KEY}, or its folder in TOKENIZER_DIR"
        )
    return PieceTokenizer(
        PieceModel.load(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER))
    )


def create_session_scanner(
    spark: SparkSession, rules: Sequence[Rule] = RULES
) -> SecretScanner:
    """Create a scanner using the configured persistent ledger, or an empty one in the shared scratch directory."""
    ledger_root = spark.conf.get(LEDGER_CONF_KEY, None)
    return SecretScanner(
        Lake(spark, ledger_root) if ledger_root else Lake.scratch(spark), rules
    )
