"""Write web pages to WARC archives and read them back, including segmented records.

All I/O uses Spark's built-in writer and reader, so archives can be on any storage accessible to the
cluster, and task retries leave no partial files. Each file is read by a single task and must fit in
that task's memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.llm import warc_format
from sensorloom.llm.frames import apply_bloom_filter, stage
from sensorloom.llm.text import null_to_empty
from sensorloom.llm.warc_format import WarcError
from sensorloom.operators.rows import (
    with_column_computed_once,
    prepare_for_skew_join,
    union_all,
)
from sensorloom.workspace import Folder

Row = dict[str, Any]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER = warc_format.build_response_header("text/html; charset=utf-8")
_MISSING_URL_PLACEHOLDER = "urn:sensorloom:no-url"
_BATCH_BYTES = 4 << 20

_COMMON_FIELDS = "file string, record_id string, record_type string, page_id long, url string, error string"
_SEGMENT_SCHEMA = (
    f"{_COMMON_FIELDS}, stated_digest string, content_type string,"
    " origin_id string, number long, total_length long, block binary"
)
_CAPTURE_SCHEMA = f"{_COMMON_FIELDS}, stated_digest string, payload_bytes long, payload_digest string, payload binary"


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write options. Each file holds at most ``file_records`` records or segments."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    file_records: int = 8192
    min_revisit_bytes: int = 100
    date: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes, self.file_records) < 1:
            raise ValueError("sizes must be positive")


def write_archives(
    pages: DataFrame, path: str, layout: ArchiveLayout | None = None
) -> None:
    """Write pages (page_id, url, html) to a new directory of ``.warc.gz`` files.

    Each page becomes a chunked HTTP response whose payload is its UTF-8 HTML, or empty if html is
    null. Large records are split into continuation records, which may extend into the next file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the lowest
    page_id (nulls last) are written as responses, and the rest as revisit records. Whitespace and
    control characters in URLs are percent-encoded. Other columns are ignored. Empty input produces
    an archive with no records.
    """
    layout = layout or ArchiveLayout()
    records = _flat_map_rows(
        _with_original_references(pages, layout),
        lambda page: (
            {"member": _gzip_for_text_writer(record)}
            for record in _serialize_page(page, layout)
        ),
        "member binary",
    )
    writer = records.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.file_records).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per logical record in the archives under ``path``; see `reassemble`."""
    return reassemble(read_segments(spark, path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read physical records. A corrupt file yields records up to the failure, then an error row."""
    files = spark.read.format("binaryFile").load(path)
    return _flat_map_rows(
        files.select("path", "content"), _parse_segments, _SEGMENT_SCHEMA
    )


def reassemble(segments: DataFrame) -> DataFrame:
    """Reassemble segmented records, then decode and validate all payloads.

    Returns file, record_id, record_type, page_id, url, error, stated_digest, payload_bytes,
    payload_digest (SHA-256 in hex) and payload. Only segmented records are shuffled, and duplicate
    segments are dropped. A record with a missing or conflicting segment, a total length mismatch,
    invalid framing or a digest mismatch has an ``error`` and no payload. Revisit records also have
    no payload until `resolve_revisits` populates it.
    """
    segment_set = F.collect_set(F.struct("*")).alias("parts")
    segmented_df = (
        segments.where("origin_id IS NOT NULL").groupBy("origin_id").agg(segment_set)
    )
    reassembled_df = _flat_map_rows(
        segmented_df,
        lambda row: [_decode_capture(_joined(row["parts"]))],
        _CAPTURE_SCHEMA,
    )
    unsegmented_df = _flat_map_rows(
        segments.where("origin_id IS NULL"),
        lambda row: [_decode_capture(row)],
        _CAPTURE_SCHEMA,
    )
    return unsegmented_df.union(reassembled_df)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Populate each revisit record's payload columns from the response with the same digest.

    Adds ``refers_to``, the page_id of that response, or the lowest page_id if several match.
    Unmatched revisits get an ``error``. ``captures`` is scanned three times, so stage it first,
    dropping ``payload`` if it isn't needed.
    """
    payload_cols = [name for name in captures.columns if name.startswith("payload")]
    first_response = F.min_by(
        F.struct("page_id", *payload_cols), F.struct(F.isnull("page_id"), "page_id")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit)
    original = F.col("original")
    responses = captures.where("record_type = 'response' AND error IS NULL")
    candidates = apply_bloom_filter(
        responses, F.col("stated_digest"), revisits.select("stated_digest")
    )
    originals = candidates.groupBy("stated_digest").agg(
        first_response.alias("original")
    )
    resolved_df = revisits.join(
        prepare_for_skew_join(originals), "stated_digest", "left"
    ).withColumns(
        {name: original[name] for name in payload_cols}
        | {
            "refers_to": original["page_id"],
            "error": F.coalesce(
                "error", F.when(original.isNull(), "no response has this digest")
            ),
        }
    )
    return union_all([captures.where(~is_revisit), resolved_df.drop("original")])


def _with_original_references(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return page_id, url, payload, digest, a unique serial and each duplicate's original page."""
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    hashed_df = with_column_computed_once(payloads, "digest", F.sha2("payload", 256))
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "url")
    )
    digest_groups = (
        hashed_df.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("count"))
    )
    duplicates = stage(
        digest_groups.where("count > 1").drop("count"), "shared-payloads"
    )
    digest = F.col("digest")
    duplicate_digests = duplicates.select("digest")
    candidates = apply_bloom_filter(hashed_df, digest, duplicate_digests).join(
        duplicates, "digest", "left"
    )
    annotated_df = union_all(
        [
            candidates,
            apply_bloom_filter(hashed_df, digest, duplicate_digests, passing=False),
        ]
    )
    return annotated_df.withColumn("serial", F.monotonically_increasing_id())


def _serialize_page(page: Row, layout: ArchiveLayout) -> Iterator[bytes]:
    date = layout.date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_key = f"{layout.date} {page['serial']} {page['page_id']} {page['digest']}"

    def build_headers(record_type: str, segment_number: int) -> Row:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key} {segment_number}').urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": _encode_target_uri(page["url"]),
        }

    payload_headers = {
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": _HTTP_RESPONSE,
        "Page-ID": page["page_id"],
    }
    if (original := page["original"]) and original["page_id"] != page["page_id"]:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield warc_format.serialize_record(
            build_headers("revisit", 1) | payload_headers | revisit_headers,
            _HTTP_HEADER,
        )
        return
    block = _HTTP_HEADER + warc_format.chunked(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    origin_headers = (
        build_headers("response", 1)
        | payload_headers
        | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None}
    )
    yield warc_format.serialize_record(origin_headers, block[:segment_bytes])
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        segment_headers = {
            "WARC-Segment-Origin-ID": origin_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield warc_format.serialize_record(
            build_headers("continuation", segment_number) | segment_headers,
            block[offset : offset + segment_bytes],
        )


def _encode_target_uri(url: str | None) -> str:
    return (
        _MISSING_URL_PLACEHOLDER
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _gzip_for_text_writer(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the final zero byte that the text writer adds.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. For larger
    records, an empty member is appended so that the output still ends in zero.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _parse_segments(file: Row) -> Iterator[Row]:
    try:
        for headers, block in warc_format.iter_records(file["content"]):
            segment_number, url = _parse_int_field(
                headers, "warc-segment-number"
            ), headers.get("warc-target-uri")
            record_id = headers.get("warc-record-id")
            yield {
                "file": file["path"],
                "record_id": record_id,
                "record_type": headers.get("warc-type"),
                "page_id": _parse_int_field(headers, "page-id"),
                "url": None if url == _MISSING_URL_PLACEHOLDER else url,
                "stated_digest": headers.get("warc-payload-digest"),
                "content_type": headers.get("content-type"),
                "origin_id": headers.get(
                    "warc-segment-origin-id", record_id if segment_number else None
                ),
                "number": segment_number,
                "total_length": _parse_int_field(headers, "warc-segment-total-length"),
                "block": block,
            }
    except (WarcError, EOFError, OSError, zlib.error) as error:
        yield {"file": file["path"], "error": str(error)}


def _parse_int_field(headers: dict[str, str], name: str) -> int | None:
    if name not in headers:
        return None
    if (
        not re.fullmatch("-?[0-9]{1,19}", headers[name])
        or not -(2**63) <= int(headers[name]) < 2**63
    ):
        raise WarcError(f"{name} is no 64-bit number")
    return int(headers[name])


def _joined(segments: list[Row]) -> Row:
    unique_segments = {
        (segment["number"] or 0, segment["block"]): segment for segment in segments
    }
    sorted_segments = [unique_segments[key] for key in sorted(unique_segments)]
    block = b"".join(segment["block"] for segment in sorted_segments)
    if [segment["number"] for segment in sorted_segments] != list(
        range(1, len(sorted_segments) + 1)
    ):
        return sorted_segments[0] | {"error": "segments are missing or in conflict"}
    if sorted_segments[-1]["total_length"] != len(block):
        return sorted_segments[0] | {
            "error": "the segments don't add up to a stated total length"
        }
    return sorted_segments[0] | {"block": block}


def _decode_capture(record: Row) -> Row:
    if record["error"] or record["record_type"] == "revisit":
        return record
    payload = record["block"]
    if record["record_type"] == "response" and "application/http" in (
        record["content_type"] or ""
    ):
        try:
            payload = warc_format.extract_response_payload(payload)
        except WarcError as error:
            return record | {"error": str(error)}
    if not _matches_digest(payload, record["stated_digest"] or ""):
        return record | {"error": "the payload doesn't have its stated digest"}
    digest = hashlib.sha256(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Check a payload against a hex or Base32 digest. Unsupported algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or (
        value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def _flat_map_rows(
    df: DataFrame, transform: Callable[[Row], Iterable[Row]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, limiting output batches by the last column's byte size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    binary_col = arrow_schema.names[-1]

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for result in (
                result for row in batch.to_pylist() for result in transform(row)
            ):
                buffer.append(result)
                buffer_bytes += len(result.get(binary_col) or b"") + 512
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)
