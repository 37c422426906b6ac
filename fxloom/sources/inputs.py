"""Read the input tables, each stored as one Parquet dataset, with explicit schemas."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fxloom.config import DEFAULT_CURRENCIES

SCHEMAS = {
    "rate_feed": "country string, ref_date string, exchange_rate string, landed_at timestamp_ntz",
    "snapshot_payloads": "fetch_id bigint, base string, fetched_at timestamp_ntz, payload string",
    "currency_map": "country string, currency string, inverted boolean, bloc string",
    "regime_ranges": "regime string, priority bigint, first_date date, last_date date",
    "daily_rates": "currency string, rate_date date, rate double, base string, processed_at timestamp_ntz",
    "rate_versions": (
        "currency string, rate double, base string, ref_date date, "
        "eff_start date, eff_end date, is_current boolean"
    ),
    "quote_requests": (
        "request_id bigint, asked_at timestamp_ntz, currency string, per_currency string, "
        "on_date date, amount double"
    ),
    "knowledge_files": "source string, saved_at timestamp_ntz, text string",
    "chunk_index": "chunk_id bigint, source string, text string, embedding array<float>",
    "search_questions": "question_id bigint, text string, currency string, embedding array<float>",
    "chat_questions": "question_id bigint, asked_at timestamp_ntz, text string, route string",
    "reviewed_questions": (
        "question_id bigint, asked_at timestamp_ntz, text string, route string, measure string, "
        "currencies array<string>, first_date date, last_date date, regime string, last_days bigint, "
        "side string, top_n bigint, grain string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def default_currency_map(spark: SparkSession) -> DataFrame:
    """Return the built-in currencies as a DataFrame with the ``currency_map`` schema."""
    country, currency, inverted = zip(*DEFAULT_CURRENCIES)
    bloc = pa.nulls(len(country), pa.string())
    columns = {
        "country": country,
        "currency": currency,
        "inverted": inverted,
        "bloc": bloc,
    }
    return spark.createDataFrame(pa.table(columns))
