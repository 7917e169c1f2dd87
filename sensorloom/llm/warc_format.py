"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their embedded HTTP responses."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_READ_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcError(ValueError):
    """Raised when a WARC record or its HTTP response is malformed."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_text = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + 2 * CRLF


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in a plain or gzip file, lowercasing header names."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.strip(CRLF):
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError("a record does not begin with a WARC version")
        headers = _read_fields(stream)
        if not re.fullmatch("[0-9]{1,19}", length := headers.get("content-length", "")):
            raise WarcError("a record has no valid Content-Length")
        block = _read_block(stream, int(length))
        if stream.read(4) != 2 * CRLF:
            raise WarcError("a record does not end where its Content-Length says")
        yield headers, block


def build_response_header(content_type: str) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        f"Content-Type: {content_type}",
        "Transfer-Encoding: chunked",
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_response_payload(message: bytes) -> bytes:
    """Return the body of an HTTP response, stripping chunk sizes, chunk extensions and trailers."""
    stream = io.BytesIO(message)
    if not stream.readline().startswith(b"HTTP/"):
        raise WarcError("the block is no HTTP response")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks, offset = [], stream.tell()
    while size_match := _CHUNK_SIZE_PATTERN.match(message, offset):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if message[end : end + 2] != CRLF:
            break
        chunks.append(message[start:end])
        offset = end + 2
    raise WarcError("the chunked framing is broken")


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so memory use is bounded by the data even if ``length`` is corrupt."""
    chunks = []
    while chunk := stream.read(min(length, _READ_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = None
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers
