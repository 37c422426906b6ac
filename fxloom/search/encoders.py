"""Text encoders that compute embeddings in batches inside Spark tasks."""

import json
import os
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

SETTING_PREFIX = "spark.fxloom.encoder."

_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


class Encoder(Protocol):
    """A picklable callable that embeds texts. ``name`` identifies the model that produced the vectors."""

    name: str

    def __call__(self, texts: list[str]) -> Sequence[Sequence[float]]: ...


@dataclass(frozen=True)
class HashingEncoder:
    """Default offline encoder: signed feature hashing of word counts into ``width`` buckets. Lexical, not semantic."""

    width: int = 64

    @property
    def name(self) -> str:
        return f"hashing-{self.width}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        tokens = pc.split_pattern_regex(
            pc.utf8_lower(pa.array(texts, pa.large_string())), r"[^\p{L}\p{Nd}]+"
        )
        encoded = tokens.flatten().dictionary_encode()
        hashes = np.array(
            [zlib.crc32(token.encode()) for token in encoded.dictionary.to_pylist()],
            np.int64,
        )
        signs = np.where(hashes >> 31, -1.0, 1.0) * (
            pc.utf8_length(encoded.dictionary).to_numpy() > 0
        )
        token_ids = encoded.indices.to_numpy()
        flat_indices = (
            pc.list_parent_indices(tokens).to_numpy() * self.width
            + hashes[token_ids] % self.width
        )
        return np.bincount(
            flat_indices, signs[token_ids], len(texts) * self.width
        ).reshape(len(texts), self.width)


@dataclass(frozen=True)
class HostedEncoder:
    """Client for an HTTP endpoint that accepts ``{"model", "input"}`` and returns ``{"data": [{"embedding"}]}``.

    Timeouts, throttling and server errors are retried with exponential backoff. The bearer token is read on each
    executor from the environment variable named by ``token_variable``, so it never appears in query plans or logs.
    """

    url: str = field(repr=False)
    name: str
    token_variable: str | None = None
    attempts: int = 5
    first_pause_seconds: float = 0.5
    timeout_seconds: float = 60.0

    def __call__(self, texts: list[str]) -> list[list[float]]:
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        request = urllib.request.Request(
            self.url, json.dumps({"model": self.name, "input": texts}).encode(), headers
        )
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in _RETRYABLE_STATUS_CODES
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> list[list[float]]:
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            items = json.load(response)["data"]
        return [
            item["embedding"]
            for item in sorted(items, key=lambda item: item.get("index", 0))
        ]


def get_hosted_encoder(spark: SparkSession) -> Encoder | None:
    """The model named by ``spark.fxloom.encoder.url``, ``.model`` and ``.tokenVariable``, if there is one."""
    url = spark.conf.get(f"{SETTING_PREFIX}url", None)
    if url is None:
        return None
    model = spark.conf.get(f"{SETTING_PREFIX}model")
    token_variable = spark.conf.get(f"{SETTING_PREFIX}tokenVariable", None)
    return HostedEncoder(url, model, token_variable)


def encoder_from_session(spark: SparkSession) -> Encoder:
    """Return the session's hosted encoder, falling back to the offline ``HashingEncoder``."""
    return get_hosted_encoder(spark) or HashingEncoder()


def _to_arrow_array(
    vectors: Sequence[Sequence[float]], expected_count: int
) -> pa.Array:
    dims = {len(vector) for vector in vectors}
    if len(vectors) != expected_count or len(dims) != 1:
        raise ValueError(
            f"the encoder gave {len(vectors)} vectors of widths {sorted(dims)} for {expected_count} texts"
        )
    matrix = np.asarray(vectors, np.float32)
    if not np.isfinite(matrix).all():
        raise ValueError("the encoder gave a vector that is not finite")
    return pa.ListArray.from_arrays(
        np.arange(expected_count + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def embed_texts(
    df: DataFrame, encoder: Encoder = HashingEncoder(), batch_size: int = 256
) -> DataFrame:
    """Add an ``embedding`` column computed from each row's full ``text``."""

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                sub_batch = batch.slice(start, batch_size)
                yield sub_batch.append_column(
                    "embedding",
                    _to_arrow_array(
                        encoder(sub_batch["text"].to_pylist()), len(sub_batch)
                    ),
                )

    return df.mapInArrow(
        embed_batches,
        StructType([*df.schema, StructField("embedding", ArrayType(FloatType()))]),
    )
