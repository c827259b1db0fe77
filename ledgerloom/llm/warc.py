"""Read and write web archives (WARC 1.1), including segmented and revisit records.

A response too large for one record is split into continuation records, which may be in other files.
The reader groups segments by origin id, sorts them by segment number, validates the total length
and then decodes the HTTP chunked transfer encoding. Unsegmented records are not shuffled.

I/O uses Spark's built-in data sources, so any file system Spark supports will work, and a failed
task leaves no partial archive. Each read task holds one raw file in memory, which must be under
2 GB, and decompresses it one record at a time.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm import warc_format as warc
from ledgerloom.operators.keyed import join_null_safe, look_up
from ledgerloom.scratch import Scratch
from ledgerloom.store.files import FileSystem

_SEGMENT_SCHEMA = pa.schema(
    {
        "origin_id": pa.string(),
        "number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "stated_digest": pa.string(),
        "segments": pa.int64(),
        "fault": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 4096,
    min_revisit_bytes: int = 100,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per row to new ``.warc.gz`` files. ``output_dir`` must not already exist.

    Among rows with identical payloads, those with the smallest id (nulls last) are written as
    responses and the rest as revisits. A null ``html`` becomes an empty payload, large payloads are
    segmented as needed, and the header for a null id or URL is omitted. Whitespace in URLs is
    percent-encoded. Duplicate rows each get a record, other columns are ignored, and empty input
    produces an empty archive.

    Args:
        pages: Rows with an integer ``page_id``, ``url`` and ``html``.
        segment_bytes: Maximum content size of a single record.
        chunk_bytes: Chunk size for the payload's HTTP chunked transfer encoding.
        min_revisit_bytes: Smaller payloads are always stored, as a revisit would save no space.
        records_per_file: Maximum records per file. Each task writes its own files.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", sha2("payload", 256)
    )
    encode = partial(
        _encode_records,
        date=datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    with Scratch(spark, "revisits") as scratch:
        digests = captures.where(length("payload") >= min_revisit_bytes).drop("payload")
        revisits = scratch.table(_find_revisits(scratch.table(digests)))
        records = join_null_safe(captures, revisits, ["page_id", "digest"], "left")
        members = records.mapInArrow(encode, "member binary").select(
            col("member").cast("string")
        )
        writer = members.write.option("maxRecordsPerFile", records_per_file)
        writer.text(output_dir, lineSep=warc.LAST_BYTE.decode(), compression="none")
    fs = FileSystem(spark, output_dir)
    for name in fs.names(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, returning one row per response or revisit.

    The columns are ``record_id, record_type, page_id, url, stated_digest, segments, fault,
    payload``. The payload is null for revisits (see ``resolve_revisits``) and for invalid records,
    where ``fault`` gives the error: a missing or conflicting segment, a total length mismatch,
    malformed chunks, a SHA-256 digest mismatch, or a size over ``max_record_bytes``. Identical
    segments are deduplicated. A corrupt file yields the records before the corruption, followed by
    one row with ``fault`` set.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    capture_schema = from_arrow_schema(_CAPTURE_SCHEMA)
    reassembled = (
        files.mapInArrow(_parse_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("origin_id")
        .sortWithinPartitions("origin_id", "number")
        .mapInArrow(
            partial(_reassemble_segments, max_bytes=max_record_bytes), capture_schema
        )
    )
    return files.mapInArrow(_parse_unsegmented_records, capture_schema).unionByName(
        reassembled
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, whose page id is ``refers_to``.

    These are null if no valid response matches the revisit's digest. ``captures`` is scanned twice.
    """
    is_revisit = col("record_type") == "revisit"
    sort_key = struct(isnull("page_id"), "page_id")
    originals = (
        captures.where(~is_revisit & isnull("fault"))
        .groupBy("stated_digest")
        .agg(min_by(struct("page_id", *columns), sort_key).alias("original"))
    )
    original = col("original")
    resolved = {
        name: when(is_revisit, original[name]).otherwise(col(name)) for name in columns
    }
    resolved["refers_to"] = when(is_revisit, original["page_id"])
    return (
        look_up(captures, originals, ["stated_digest"])
        .withColumns(resolved)
        .drop("original")
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    first_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias("original")
    originals = digests.groupBy("digest").agg(first_page, count("*").alias("count"))
    return (
        look_up(digests, originals.where("count > 1"), ["digest"])
        .where(
            isnotnull("original") & ~col("page_id").eqNullSafe(col("original.page_id"))
        )
        .select("page_id", "digest", struct("original.url").alias("original"))
        .distinct()
    )


def _encode_records(
    batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode pages as gzip members, omitting the last byte that the text sink adds as ``lineSep``."""

    def iter_records() -> Iterator[warc.Record]:
        for page in _rows(batches):
            headers = {
                "WARC-Date": date,
                "WARC-Target-URI": page["url"],
                "WARC-Payload-Digest": f"sha256:{page['digest']}",
                "Page-ID": page["page_id"],
            }
            if page["original"]:
                yield warc.revisit(headers, page["original"]["url"])
            else:
                yield from warc.response(
                    headers, page["payload"], segment_bytes, chunk_bytes
                )

    members = (
        (warc.gzip_member(*record).removesuffix(warc.LAST_BYTE),)
        for record in iter_records()
    )
    return _to_record_batches(members, pa.schema({"member": pa.binary()}))


def _parse_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_captures() -> Iterator[tuple]:
        for file in _rows(batches, rows_at_once=1):
            try:
                for headers, block in warc.records(file["content"]):
                    if "warc-segment-number" not in headers:
                        yield from _parse_capture(headers, [block])
            except warc.WarcFormatError as error:
                yield *[None] * 6, f"{error} in {file['path']}", None

    return _to_record_batches(iter_captures(), _CAPTURE_SCHEMA)


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_segments() -> Iterator[tuple]:
        for file in _rows(batches, rows_at_once=1):
            try:
                for headers, block in warc.records(file["content"]):
                    if "warc-segment-number" in headers:
                        record_id = headers.get("warc-record-id")
                        origin_id = headers.get("warc-segment-origin-id", record_id)
                        yield origin_id, warc.number(
                            headers, "warc-segment-number"
                        ), headers, block
            except warc.WarcFormatError:
                # Corrupt files are reported by _parse_unsegmented_records.
                continue

    return _to_record_batches(iter_segments(), _SEGMENT_SCHEMA)


def _reassemble_segments(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_captures() -> Iterator[tuple]:
        for origin_id, segments in groupby(_rows(batches), itemgetter("origin_id")):
            first = next(segments)
            headers = dict(first["headers"]) | {"warc-record-id": origin_id}
            yield from _parse_capture(
                headers, _iter_validated_blocks(chain([first], segments), max_bytes)
            )

    return _to_record_batches(iter_captures(), _CAPTURE_SCHEMA)


def _iter_validated_blocks(segments: Iterable[dict], max_bytes: int) -> Iterator[bytes]:
    """Yield the blocks of one record's sorted segments. Raise if they are incomplete or invalid."""
    num_segments = 0
    total_length = 0
    block = None
    declared_length = None
    for segment in segments:
        if segment["number"] == num_segments:
            if segment["block"] != block:
                raise warc.WarcFormatError("conflicting segments")
            continue
        num_segments = num_segments + 1
        block = segment["block"]
        total_length += len(block)
        if segment["number"] != num_segments:
            raise warc.WarcFormatError("missing segment")
        if total_length > max_bytes:
            raise warc.WarcFormatError("too large")
        declared_length = warc.number(
            dict(segment["headers"]), "warc-segment-total-length"
        )
        yield block
    if declared_length != total_length:
        raise warc.WarcFormatError(
            "missing segment" if declared_length is None else "wrong total length"
        )


def _parse_capture(headers: dict[str, str], blocks: Iterable[bytes]) -> Iterator[tuple]:
    """Yield a row if the record is a capture. A continuation here is missing its first segment."""
    record_type = headers.get("warc-type")
    digest = headers.get("warc-payload-digest")
    if record_type not in ("response", "revisit", "continuation"):
        return
    num_segments = fault = payload = None
    try:
        blocks = list(blocks)
        num_segments = len(blocks)
        if record_type == "response":
            payload = warc.payload(b"".join(blocks), digest)
    except warc.WarcFormatError as error:
        fault = str(error)
    page_fields = warc.number(headers, "page-id"), headers.get("warc-target-uri")
    yield headers.get(
        "warc-record-id"
    ), record_type, *page_fields, digest, num_segments, fault, payload


def _rows(batches: Iterator[pa.RecordBatch], rows_at_once: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), rows_at_once):
            yield from batch.slice(start, rows_at_once).to_pylist()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-limited batches, assuming the last column dominates the row size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
