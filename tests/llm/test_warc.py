"""Tests for WARC archives: round trips, third-party files and corrupt input."""

import gzip
import hashlib
import re

import pytest

from ledgerloom.llm import warc_format
from ledgerloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import sort_nulls_first, random_words, table
from tests.support.compare import tuples_of

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADER
    + b"5;name=value\r\nHello\r\nA\r\n,\r\n0\r\nall!\r\n0\r\nTrailer: x\r\n\r\n"
)


def record(block, **headers):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    ]
    header = f"WARC/1.0\r\n{''.join(lines)}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(name, total=len(CHUNKED_RESPONSE)):
    """Split ``CHUNKED_RESPONSE`` into three records, inside a chunk's size line and its data."""
    continuation = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(
            CHUNKED_RESPONSE[:50], Type="response", Record_ID=name, Segment_Number=1
        ),
        record(CHUNKED_RESPONSE[50:63], **continuation, Segment_Number=2),
        record(
            CHUNKED_RESPONSE[63:],
            **continuation,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_round_trip_preserves_all_pages(spark, tmp_path):
    shared_html = "é" * 50
    long_html = " ".join(random_words(0, 100_000))
    edge_case_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\0😀"
    # Page ID, URL, HTML, expected record type and expected referenced page ID.
    cases = [
        (2, "http://a/", shared_html, "response", None),
        (2, "http://a/", shared_html, "response", None),
        (3, "http://b/", shared_html, "revisit", 2),
        (None, None, shared_html, "revisit", 2),
        (4, "http://c/", "x" * 99, "response", None),
        (5, "http://d/", "x" * 99, "response", None),
        (6, None, None, "response", None),
        (-7, "http://e/é", edge_case_html, "response", None),
        (8, None, long_html, "response", None),
        (9, "http://g/", long_html, "revisit", 8),
    ]
    archive_dir = tmp_path / "crawl 1"
    pages_df = table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    write_archives(pages_df, str(archive_dir), segment_bytes=120, chunk_bytes=17)
    result_df = resolve_revisits(read_archives(spark, str(archive_dir)), "payload")
    columns = ("page_id", "url", "payload", "record_type", "refers_to", "fault")
    assert tuples_of(result_df, *columns) == sort_nulls_first(
        (page_id, url, (html or "").encode(), *meta, None)
        for page_id, url, html, *meta in cases
    )

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    record_ids = re.findall(rb"WARC-Record-ID: (<urn:uuid:.*>)", content)
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    assert (
        len(set(record_ids))
        == sum(count for (count,) in tuples_of(result_df, "segments"))
        > 5000
    )


def test_reassembles_segments_across_files_and_reports_faults(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupted.
    valid, gap, no_first, no_last, conflict = map(
        segments, ["sound", "gap", "head", "end", "clash"]
    )
    wrong_digest = f"sha256:{hashlib.sha256(b'other').hexdigest()}"
    first_file = [
        valid[2],
        valid[1],
        gap[0],
        gap[2],
        *no_first[1:],
        *no_last[:2],
        *segments("sum", 5),
    ]
    second_file = [
        record(b"software: made up", Type="warcinfo", Record_ID="info"),
        *[valid[0], valid[1], *conflict, conflict[1].replace(b"value", b"VALUE")],
        record(
            b"HTTP/1.0 200 OK\r\n\r\nplain", Type="response", Record_ID="fol\r\n\tded"
        ),
        record(
            CHUNKED_HEADER + b"9\r\nshort\r\n0\r\n\r\n",
            Type="response",
            Record_ID="chunks",
        ),
        record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest=wrong_digest,
        ),
    ]
    (tmp_path / "first.warc").write_bytes(
        b"".join(first_file) + record(CHUNKED_RESPONSE)[:-20]
    )
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_file)))

    assert tuples_of(
        read_archives(spark, str(tmp_path)), "record_id", "fault", "payload"
    ) == [
        (None, f"truncated record in file:{tmp_path}/first.warc", None),
        ("chunks", "broken chunks", None),
        ("clash", "conflicting segments", None),
        ("digest", "wrong digest", None),
        ("end", "missing segment", None),
        ("fol ded", None, b"plain"),
        ("gap", "missing segment", None),
        ("head", "missing segment", None),
        ("sound", None, b"Hello,\r\n0\r\nall!"),
        ("sum", "wrong total length", None),
    ]
    size_limited_df = read_archives(spark, str(tmp_path), max_record_bytes=70)
    assert tuples_of(size_limited_df.filter("record_id = 'sound'"), "fault") == [
        ("too large",)
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
        gzip.compress(record(CHUNKED_RESPONSE))[:-12],
    ],
    ids=["no archive", "bad length", "cut short"],
)
def test_corrupt_file_raises_format_error(content):
    with pytest.raises(warc_format.WarcFormatError):
        list(warc_format.records(content))


def test_large_record_ends_with_separator():
    block = bytes(17 << 20)
    member = warc_format.gzip_member({"WARC-Target-URI": "a b\r\nWARC-Type: x"}, block)
    [(headers, parsed_block)] = warc_format.records(member)
    assert member.endswith(warc_format.LAST_BYTE) and parsed_block == block
    assert headers["warc-target-uri"] == "a%20b%0D%0AWARC-Type:%20x"


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/crawl")
    assert read_archives(spark, f"{tmp_path}/crawl").collect() == []
