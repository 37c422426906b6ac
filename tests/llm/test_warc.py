import gzip
import re
import zlib
from datetime import UTC, datetime

import pytest

from fxloom.llm import warc, warc_format
from fxloom.llm.inputs import SCHEMAS
from fxloom.runtime import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=1\r\nWiki\r\nA\r\n\r\n0\r\n\r\nped\r\n0\r\nExpires: never\r\n\r\n"
)


def build_raw_record(block: bytes, *headers: str) -> bytes:
    """Build a WARC record as an external tool might. All test records, including corrupt ones, are synthetic."""
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(record_id: str, total_length: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    first_headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: <{record_id}>",
        "Content-Type:\r\n application/http",
        "WARC-Segment-Number: 1",
    )
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: <{record_id}>",
    )
    middle_segments = [
        build_raw_record(
            CHUNKED_RESPONSE[6 * n : 6 * n + 6],
            *continuation_headers,
            f"WARC-Segment-Number: {n + 1}",
        )
        for n in range(1, 11)
    ]
    last_segment = build_raw_record(
        CHUNKED_RESPONSE[66:],
        *continuation_headers,
        "WARC-Segment-Number: 12",
        f"WARC-Segment-Total-Length: {total_length}",
    )
    return [
        build_raw_record(CHUNKED_RESPONSE[:6], *first_headers),
        *middle_segments,
        last_segment,
    ]


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    valid_segments = segments("good")
    gap_segments = segments("gap")
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *valid_segments[:3:-1],
                *gap_segments[:4],
                *gap_segments[5:],
                *segments("short", len(CHUNKED_RESPONSE) + 1),
                *segments("open")[:-1],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*valid_segments[:6], *segments("headless")[1:]]))
    )
    resource_record = build_raw_record(
        b"note", "WARC-Type: resource", "WARC-Record-ID: <note>"
    )
    (tmp_path / "c.warc").write_bytes(resource_record + resource_record[:-6])
    assert collect_sorted(
        warc.read_warc(spark, str(tmp_path)),
        "record_id",
        "n_segments",
        "payload",
        "problem",
    ) == [
        (None, 1, None, "the archive ends inside a record"),
        ("<gap>", 11, None, "a segment is missing"),
        ("<good>", 12, b"Wiki\r\n0\r\n\r\nped", None),
        ("<headless>", 11, None, "a segment is missing"),
        ("<note>", 1, b"note", None),
        ("<open>", 11, None, "a segment is missing"),
        ("<short>", 12, None, "the total length is wrong"),
    ]


def test_deduplicates_segments_and_reports_archive_of_first_segment(spark, tmp_path):
    segment_records = segments("copied")
    for name, records in {
        "a": segment_records[1:],
        "b": segment_records,
        "c": segment_records,
    }.items():
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records * 500))
    (record,) = warc.read_warc(spark, str(tmp_path)).collect()
    assert (record.n_segments, record.payload, record.problem) == (
        12,
        b"Wiki\r\n0\r\n\r\nped",
        None,
    )
    assert record.archive.endswith("/b.warc")


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nWiki\r\n0\r\n\r\n",
        b"4\r\nWiki\r\n",
        b"x\r\n",
        b"f" * 40 + b"\r\nWiki",
    ],
)
def test_malformed_chunked_encoding_raises_format_error(body):
    with pytest.raises(warc_format.FormatError):
        warc_format.extract_response_payload(CHUNKED_HEADERS + body)


def test_non_chunked_body_is_returned_unchanged():
    assert (
        warc_format.extract_response_payload(b"HTTP/1.0 200 OK\nServer: x\n\n4\r\nWiki")
        == b"4\r\nWiki"
    )


@pytest.mark.parametrize(
    "archive",
    [
        b"junk",
        b"WARC/1.1\r\n\r\n",
        gzip.compress(build_raw_record(b"x" * 99))[:-12],
        b"\x1f\x8bjunkjunkjunk",
    ],
)
def test_corrupt_archive_raises_format_error(archive):
    with pytest.raises(warc_format.FormatError):
        list(warc_format.read_records(archive))


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, as_if_huge
):
    duplicate_html = "é" * 500
    edge_case_html = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00😀" * 9
    rows = [(n, f"http://a.example/{n}", duplicate_html) for n in range(30)] + [
        (None, "http://n.example/", duplicate_html)
    ]
    rows += [
        (40, None, None),
        (41, "http://b.example/a b\r\nX: é", edge_case_html),
        (42, "u", duplicate_html[1:]),
        (43, "u", duplicate_html[1:]),
    ]
    rows += [(44, "u", generate_text(0, 30_000))]
    layout = warc.WarcLayout(
        segment_bytes=301, chunk_bytes=77, captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    output_dir = tmp_path / "archives"
    warc.write_warc(
        with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"])),
        str(output_dir),
        layout,
    )

    records_df = warc.resolve_revisits(
        materialize(warc.read_warc(spark, str(output_dir)))
    )
    records_by_page = {
        row.page_id and int(row.page_id): row for row in records_df.collect()
    }
    assert {
        page_id: row.payload.decode() for page_id, row in records_by_page.items()
    } == {page_id: html or "" for page_id, _, html in rows}
    revisits = {
        page_id: row.original_page_id
        for page_id, row in records_by_page.items()
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(29), "29")
    assert (records_by_page[40].url, records_by_page[41].url) == (
        "about:blank",
        "http://b.example/a%20b%0D%0AX:%20%C3%A9",
    )
    assert (
        records_by_page[44].n_segments > 500
        and records_by_page[44].date == "2025-01-02T00:00:00Z"
    )

    for data in (path.read_bytes() for path in output_dir.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            headers, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and len(body) - 4
                == int(re.search(rb"Content-Length: (\d+)", headers)[1])
                <= 301
            )
            data = decompressor.unused_data
