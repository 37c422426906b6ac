"""Write pages as WARC records and read archives back, reassembling segmented records.

A record that exceeds the writer's size limit is split into a first segment and ``continuation`` records, which may
be in any file. The reader groups them by the first segment's id, sorts them by number and verifies the total length.
Only these segments are shuffled. All I/O uses Spark's built-in readers and writers, so any Hadoop file system is
supported and task retries do not produce duplicates.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    get,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fxloom.llm import warc_format
from fxloom.llm.arrays import SLICE_BYTES, apply_in_slices, iter_slices
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize
from fxloom.sources.folders import Folder

_HTTP_CONTENT_TYPE = "application/http; msgtype=response"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_OPTIONS = {"level": 1, "wbits": 31}
_MAX_RECORD_BYTES = 1 << 24
_ARCHIVE_BYTES = 128 << 20

# Maps each output column to the WARC header field it is read from.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
    "segment_origin": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "segment_total": "warc-segment-total-length",
}
_SEGMENT_COLUMNS = ("segment_origin", "segment_number", "segment_total")
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("archive", *_COLUMN_TO_HEADER, "problem")),
        ("block", pa.binary()),
    ]
)
_DECODED_SCHEMA = pa.struct({"payload": pa.binary(), "problem": pa.string()})


def _labelled_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


@dataclass(frozen=True)
class WarcLayout:
    """Serializes pages as chunked HTTP responses, in individually gzipped segments of at most ``segment_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored in full, and
    the others become ``revisit`` records that refer to it.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 1_000
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= _MAX_RECORD_BYTES // 2 or self.chunk_bytes < 1:
            raise ValueError(
                "segments take 1 byte to 8 MiB, and chunks at least 1 byte"
            )

    def compress(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = f"{self.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                pages = zip(
                    *(column[row_slice].to_pylist() for column in batch.columns)
                )
                records = [
                    record for page in pages for record in self._records(date, *page)
                ]
                if max(map(len, records), default=0) >= _MAX_RECORD_BYTES:
                    raise ValueError("a URL is too long for a record of 16 MiB")
                members = [
                    zlib.compress(record, **_GZIP_OPTIONS)[:-1] for record in records
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    def _records(
        self,
        date: str,
        page_id: object,
        url: str | None,
        payload: bytes,
        original_page_id: str | None,
    ) -> Iterator[bytes]:
        digest, block = _labelled_digest(payload), warc_format.encode_response_header(
            _HTML_CONTENT_TYPE
        )
        common_fields = {"WARC-Date": date, "WARC-Target-URI": _target_uri(url)}
        record_id = _record_id(url if page_id is None else page_id, digest)
        page_fields = {
            "WARC-Record-ID": record_id,
            **common_fields,
            "WARC-Payload-Digest": digest,
            "Content-Type": _HTTP_CONTENT_TYPE,
            "Page-ID": page_id,
        }
        if original_page_id is not None:
            revisit_fields = {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(original_page_id, digest),
            }
            yield warc_format.encode_record(
                {"WARC-Type": "revisit", **page_fields, **revisit_fields}, block
            )
            return
        block += warc_format.chunked(payload, self.chunk_bytes)
        head, *rest = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        yield warc_format.encode_record(
            {
                "WARC-Type": "response",
                **page_fields,
                "WARC-Segment-Number": 1 if rest else None,
            },
            head,
        )
        for segment_number, segment in enumerate(rest, 2):
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(rest) + 1 else None
                ),
            }
            yield warc_format.encode_record(fields, segment)


def write_warc(pages: DataFrame, path: str, layout: WarcLayout | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new folder.

    Every row produces a record, including duplicates. Null html is written as empty, a null URL as ``about:blank``,
    and invalid URL characters are percent-encoded. A page without an id is always stored in full. Duplicate rows
    share a record id, so they are read back only once if the record is segmented.
    """
    layout = layout or WarcLayout()
    records = _with_originals(pages, layout.min_revisit_bytes).mapInArrow(
        layout.compress, "member binary"
    )
    # Every gzip member under 16 MiB ends in a zero byte. ``compress`` strips it and Spark's line separator restores it.
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": _ARCHIVE_BYTES // layout.segment_bytes,
    }
    records.select(col("member").cast("string")).write.options(**options).text(path)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    is_dedup_candidate = (F.length(payload) >= min_bytes) & isnotnull("page_id")
    key = when(is_dedup_candidate, unhex(sha2(payload, 256)))
    pages = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        key.alias("key"),
    )
    groups = pages.dropna(subset="key").groupBy("key")
    duplicates = materialize(
        groups.agg(F.max("page_id").alias("original"), count("*").alias("count")).where(
            "count > 1"
        )
    )
    joined = lookup_join(
        pages, duplicates.drop("count"), ["key"], "left", counts=duplicates
    )
    return joined.select(
        "page_id", "url", "payload", nullif("original", "page_id").cast("string")
    )


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as one row per record, without reassembling segments.

    Each task holds a file's raw bytes (at most 2 GiB) and decompresses a few megabytes at a time. A corrupt file
    yields the records before the corruption, then one row with the error in ``problem``.
    """
    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return archives.select("path", "content").mapInArrow(
        _parse_archive_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_archive(path: str, content: memoryview) -> Iterator[dict]:
    try:
        for fields, block in warc_format.read_records(content):
            yield {
                "archive": path,
                "block": block,
                **{
                    column: fields.get(name)
                    for column, name in _COLUMN_TO_HEADER.items()
                },
            }
    except warc_format.FormatError as error:
        yield {"archive": path, "block": b"", "problem": str(error)}


def _parse_archive_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _parse_archive(path, memoryview(content.as_buffer())):
                rows.append(row)
                buffered_bytes += len(row["block"]) + len(path)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Concatenate each record's segments into one row with the first segment's fields and ``n_segments``.

    Segments are deduplicated by number, and exact duplicates are dropped before the shuffle. If a segment is missing
    or the total length is wrong, ``block`` is null and ``problem`` describes the error.
    """
    output_columns = [name for name in records.columns if name not in _SEGMENT_COLUMNS]
    header_columns = [
        name
        for name in output_columns
        if name not in ("archive", "record_id", "block", "problem")
    ]
    origin_id = coalesce("segment_origin", "record_id")
    is_segment = isnotnull("segment_number") & origin_id.isNotNull()
    number = col("segment_number").try_cast("bigint").alias("number")
    segment = struct(
        number,
        "block",
        col("segment_total").try_cast("bigint").alias("total"),
        *header_columns,
    )

    groups = records.where(is_segment).groupBy(origin_id.alias("record_id"))
    segments, parts = col("found"), col("parts")
    deduplicated = F.filter(
        segments,
        lambda part, i: (i == 0)
        | ~part["number"].eqNullSafe(get(segments, i - 1)["number"]),
    )
    # Keep the file name out of the set so that copies in different files are deduplicated too.
    archive = F.min(struct(number, "archive"))["archive"].alias("archive")
    ordered = groups.agg(
        archive, sort_array(collect_set(segment)).alias("found")
    ).withColumn("parts", deduplicated)
    expected_length = element_at(parts, -1)["total"]
    has_gaps = (
        size(F.filter(parts, lambda part, i: ~part["number"].eqNullSafe(i + 1))) > 0
    )
    length = aggregate(
        parts, lit(0).cast("bigint"), lambda acc, part: acc + F.length(part["block"])
    )
    problem = when(has_gaps | expected_length.isNull(), "a segment is missing").when(
        length != expected_length, "the total length is wrong"
    )
    block = array_join(parts["block"].cast("array<string>"), "").cast("binary")
    reassembled = ordered.select(
        "archive",
        "record_id",
        *(parts[0][name].alias(name) for name in header_columns),
        problem.alias("problem"),
        when(problem.isNull(), block).alias("block"),
        size(parts).alias("n_segments"),
    )
    return (
        records.where(~is_segment)
        .select(*output_columns, lit(1).alias("n_segments"))
        .unionByName(reassembled)
    )


def _decode_response(block: bytes | None) -> dict:
    try:
        return {
            "payload": (
                None if block is None else warc_format.extract_response_payload(block)
            )
        }
    except warc_format.FormatError as error:
        return {"problem": str(error)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of archives as one row per logical record, with header fields, ``payload`` and ``problem``.

    The payload is the dechunked body for HTTP responses and the raw block for other records. It is null for
    revisits (see ``resolve_revisits``) and for records with a ``problem``.
    """
    records = reassemble_segments(scan_records(spark, path))
    is_response = (col("record_type") == "response") & lower("content_type").startswith(
        "application/http"
    )
    decoded = apply_in_slices(
        lambda blocks: pa.array(
            [_decode_response(block) for block in blocks.to_pylist()], _DECODED_SCHEMA
        ),
        when(is_response, col("block")),
        "struct<payload: binary, problem: string>",
    )
    payload = when(is_response, col("decoded.payload")).when(
        col("record_type") != "revisit", col("block")
    )
    result_columns = {
        "payload": payload,
        "problem": coalesce("problem", "decoded.problem"),
    }
    return (
        records.withColumn("decoded", decoded)
        .withColumns(result_columns)
        .drop("block", "decoded")
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, adding its page id as ``original_page_id``.

    The values are null if that record is missing. ``records`` is scanned several times, so it should be materialized.
    """
    columns = list(columns)
    reference_counts = records.dropna(subset="refers_to").groupBy("refers_to").count()
    originals = records.select(
        col("record_id").alias("refers_to"),
        struct("page_id", *columns).alias("original"),
    )
    originals = materialize(
        originals.join(reference_counts, "refers_to", "left_semi").dropDuplicates(
            ["refers_to"]
        )
    )
    joined = lookup_join(
        records, originals, ["refers_to"], "left", counts=reference_counts
    )
    is_revisit = col("record_type") == "revisit"
    resolved_columns = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in columns
    }
    resolved_columns["original_page_id"] = when(is_revisit, col("original.page_id"))
    return joined.withColumns(resolved_columns).drop("original")
