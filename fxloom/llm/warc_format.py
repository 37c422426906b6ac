"""Byte-level encoding and parsing of WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r\n")
_CHUNK_END = re.compile(_LINE_END)
_READ_BYTES = 1 << 20


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name."""
    pairs = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + 2 * _LINE_END
    )


def read_records(archive: bytes | memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block from a plain or gzipped archive. Raise ``FormatError`` on corrupt data."""
    stream = io.BytesIO(archive)
    if bytes(archive[:2]) == _GZIP_MAGIC:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise FormatError("a record does not start with a version line")
            fields = _fields(
                b"\n".join(iter(lambda: stream.readline().rstrip(_LINE_END), b""))
            )
            yield fields, _read_block(stream, fields.get("content-length", ""))
    except (EOFError, OSError, zlib.error) as error:
        raise FormatError(f"the compressed stream is damaged: {error}") from error


def _read_block(stream: io.BufferedIOBase, content_length: str) -> bytes:
    if not content_length.isdecimal():
        raise FormatError("a record does not state its length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise FormatError("the archive ends inside a record")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def encode_response_header(content_type: str) -> bytes:
    return _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Transfer-Encoding": "chunked"},
    )


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_response_payload(response: bytes) -> bytes:
    """Return the HTTP body without chunk framing, extensions or trailers. Content encodings are not decoded."""
    delimiter = _HEADER_END.search(response)
    if not delimiter or not response.startswith(b"HTTP/"):
        raise FormatError("the block is no HTTP response")
    if (
        not _fields(response[: delimiter.start()])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return response[delimiter.end() :]
    chunks = []
    while delimiter and (
        chunk_header := _CHUNK_HEADER.match(response, delimiter.end())
    ):
        chunk_end = chunk_header.end() + int(chunk_header[1], 16)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        chunks.append(response[chunk_header.end() : chunk_end])
        delimiter = chunk_end < len(response) and _CHUNK_END.match(response, chunk_end)
    raise FormatError("the chunk framing is broken")
