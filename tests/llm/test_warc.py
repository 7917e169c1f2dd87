import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorloom.llm import warc_format
from sensorloom.llm.warc import (
    ArchiveLayout,
    read_archives,
    read_segments,
    resolve_revisits,
    write_archives,
)
from sensorloom.llm.warc_format import WarcError
from tests.compare import collect_sorted_rows
from tests.llm.corpora import create_dataframe, sort_rows, add_conflicting_columns

RESPONSE_HEADER = warc_format.build_response_header("text/html")


def pages(spark, rows):
    schema = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return add_conflicting_columns(create_dataframe(spark, schema, rows))


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        warc_format.extract_response_payload(
            RESPONSE_HEADER + warc_format.chunked(payload, chunk_size)
        )
        == payload
    )


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"A;note=1\r\n0123456789\r\n2 \r\n\r\n\r\n0\r\nExpires: never\r\n\r\n"
    assert (
        warc_format.extract_response_payload(RESPONSE_HEADER + body)
        == b"0123456789\r\n"
    )
    assert (
        warc_format.extract_response_payload(b"HTTP/1.0 200 OK\r\n\r\n1\r\na")
        == b"1\r\na"
    )


# These bodies are intentionally malformed.
@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"-1\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcError):
        warc_format.extract_response_payload(RESPONSE_HEADER + body)


# These Content-Length values are intentionally corrupt.
@pytest.mark.parametrize("digits", [15, 25, 5000])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_rejects_oversized_content_length_without_allocating(digits, pack):
    corrupt_record = (
        b"WARC/1.1\r\nContent-Length: " + b"9" * digits + b"\r\n\r\nblock\r\n\r\n"
    )
    records = warc_format.iter_records(
        pack(warc_format.serialize_record({}, b"intact") + corrupt_record)
    )
    assert next(records)[1] == b"intact"
    with pytest.raises(WarcError):
        next(records)


def test_ignores_extra_newlines_between_records():
    archive = b"".join(
        warc_format.serialize_record({}, block) + b"\r\n\n" for block in (b"a", b"b")
    )
    assert [block for _, block in warc_format.iter_records(archive)] == [b"a", b"b"]


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    duplicate_html = "é𝔴" * 200
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n0\r\n\r\n\x00" * 9
    rows = [
        (3, "http://a.example/", duplicate_html, None),
        (3, "http://a.example/", duplicate_html, None),
        (4, "http://b.example/é", duplicate_html, 3),
        (None, None, duplicate_html, 3),
        (5, "", warc_like_html, None),
        (6, None, None, None),
        (7, None, "", None),
        *((n, None, "x" * 99, None) for n in (8, 9)),
        (-1, None, "x" * 100, None),
        (10, None, "x" * 100, -1),
    ]
    path = str(tmp_path / "out")
    layout = ArchiveLayout(segment_bytes=101, chunk_bytes=37, file_records=5)
    write_archives(pages(spark, [row[:3] for row in rows]), path, layout)

    segment_files_df = (
        read_segments(spark, path).select("origin_id", "file").distinct().dropna()
    )
    assert (
        segment_files_df.count()
        > segment_files_df.select("origin_id").distinct().count()
    )
    captures_df = resolve_revisits(read_archives(spark, path))
    assert collect_sorted_rows(
        captures_df, "page_id", "url", "payload", "refers_to", "error"
    ) == sort_rows(
        (page_id, url, (html or "").encode(), original_id, None)
        for page_id, url, html, original_id in rows
    )
    files = list((tmp_path / "out").glob("*.warc.gz"))
    gzip_members = [
        zlib.decompressobj(31).decompress(file.read_bytes()) for file in files
    ]
    assert gzip_members and all(
        len(list(warc_format.iter_records(member))) == 1 for member in gzip_members
    )


def test_handles_large_record_and_escapes_url_header_injection(spark, tmp_path):
    rows = [(1, "http://a.example/x y\r\nPage-ID: 2", "long " * 3_500_000)]
    write_archives(
        pages(spark, rows), str(tmp_path / "out"), ArchiveLayout(segment_bytes=1 << 30)
    )
    captures_df = read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(captures_df, "page_id", "url", "payload_bytes") == [
        (1, "http://a.example/x%20y%0D%0APage-ID:%202", 17_500_000)
    ]


def test_reports_corruption_per_record(spark, tmp_path):
    block = RESPONSE_HEADER + warc_format.chunked(b"payload", 3)
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"payload").digest()).decode()

    def build_segments(record_id, total_length=len(block), digest=sha1):
        response_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Payload-Digest": digest,
        }
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        segment_headers = [
            response_headers | {"Content-Type": "application/http"},
            continuation_headers,
            continuation_headers | {"WARC-Segment-Total-Length": total_length},
        ]
        segments = enumerate(
            zip(segment_headers, (block[:20], block[20:-9], block[-9:]), strict=True), 1
        )
        return [
            warc_format.serialize_record(headers | {"WARC-Segment-Number": n}, body)
            for n, (headers, body) in segments
        ]

    # All of these synthetic records except "intact" are intentionally corrupt.
    orphan_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "orphan",
        "WARC-Payload-Digest": "sha1:X",
    }
    records = [
        *build_segments("intact")[::-1],
        *build_segments("intact"),
        *build_segments("gap")[::2],
    ]
    records += [
        *build_segments("no end")[:2],
        *build_segments("too short", len(block) + 1),
    ]
    records += [
        *build_segments("altered", digest="sha1:Y"),
        warc_format.serialize_record(orphan_headers, b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(records[1::2]) + b"junk\r\n")
    )
    captures_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(captures_df, "record_id", "payload", "error") == [
        (None, None, "a record does not begin with a WARC version"),
        ("altered", None, "the payload doesn't have its stated digest"),
        ("gap", None, "segments are missing or in conflict"),
        ("intact", b"payload", None),
        ("no end", None, "the segments don't add up to a stated total length"),
        ("orphan", None, "no response has this digest"),
        ("too short", None, "the segments don't add up to a stated total length"),
    ]


def test_handles_empty_table(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).isEmpty()
