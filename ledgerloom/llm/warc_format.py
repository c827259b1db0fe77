"""Serialization and parsing of WARC records and the HTTP responses they contain."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

Record = tuple[dict, bytes]

# A gzip member ends with its 4-byte uncompressed size, whose last byte is zero below 16 MiB.
LAST_BYTE = b"\0"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_GZIP_LEVEL = 1
_HTTP_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CHUNKED_ENCODING_RE = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_INVALID_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")


class WarcFormatError(ValueError):
    """Raised when a WARC file or record is malformed."""


def response(
    headers: dict, body: bytes, segment_bytes: int, chunk_bytes: int
) -> Iterator[Record]:
    """Yield a response record with a chunked ``body``, then continuation records if needed."""
    chunks = (
        body[offset : offset + chunk_bytes]
        for offset in range(0, len(body), chunk_bytes)
    )
    chunked_body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    block = (
        _HTTP_RESPONSE_HEADER
        + b"Transfer-Encoding: chunked\r\n\r\n"
        + chunked_body
        + b"0\r\n\r\n"
    )
    origin_headers = (
        _new_record_headers("response") | headers | {"Content-Type": _HTTP_CONTENT_TYPE}
    )
    if len(block) <= segment_bytes:
        yield origin_headers, block
        return
    yield origin_headers | {"WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_headers = _new_record_headers("continuation") | {
            "WARC-Date": origin_headers["WARC-Date"],
            "WARC-Target-URI": origin_headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield continuation_headers, block[start:end]


def revisit(headers: dict, original_url: str | None) -> Record:
    """Build a revisit record for an identical payload stored for another URL on the same date."""
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": headers["WARC-Date"],
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    return (
        _new_record_headers("revisit") | headers | revisit_headers,
        _HTTP_RESPONSE_HEADER + b"\r\n",
    )


def gzip_member(headers: dict, block: bytes) -> bytes:
    """Serialize and gzip one record so that it ends in ``LAST_BYTE``. Null headers are omitted."""
    lines = ["WARC/1.1"]
    for name, value in (headers | {"Content-Length": len(block)}).items():
        if value is not None and name.endswith("-URI"):
            value = _INVALID_URI_CHARS_RE.sub(
                lambda match: f"%{ord(match[0]):02X}", value
            )
        if value is not None:
            lines.append(f"{name}: {value}")
    record = b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)
    member = zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW)
    return member if member.endswith(LAST_BYTE) else member + gzip.compress(b"")


def records(content: bytes) -> Iterator[Record]:
    """Parse the records in a WARC file, lowercasing the header names."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("no record where one should begin")
            headers = _read_headers(stream)
            length = number(headers, "content-length")
            if length is None or not 0 <= length < 1 << 31:
                raise WarcFormatError("record without a usable length")
            if len(block := stream.read(length)) < length:
                raise WarcFormatError("truncated record")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("damaged compression") from error


def payload(block: bytes, expected_digest: str | None) -> bytes:
    """Return the dechunked HTTP response body, or the whole block if it is not an HTTP response."""
    body = block
    if block.startswith(b"HTTP/"):
        http_headers, _, body = block.partition(b"\r\n\r\n")
        if _CHUNKED_ENCODING_RE.search(http_headers):
            body = b"".join(_decode_chunks(body))
    digest_match = re.fullmatch("sha256:([0-9a-f]{64})", expected_digest or "")
    if digest_match and digest_match[1] != hashlib.sha256(body).hexdigest():
        raise WarcFormatError("wrong digest")
    return body


def number(headers: dict[str, str], name: str) -> int | None:
    """Parse a header as a 64-bit integer, returning None if it is missing or invalid."""
    value = headers.get(name, "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_int64 else None


def _new_record_headers(record_type: str) -> dict:
    return {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>"}


def _read_headers(stream: io.IOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def _decode_chunks(chunked_body: bytes) -> Iterator[bytes]:
    """Decode HTTP chunked transfer encoding, skipping chunk extensions and trailers."""
    position = 0
    while size_match := _CHUNK_SIZE_RE.match(chunked_body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return
        if chunked_body[end : end + 2] != b"\r\n":
            break
        yield chunked_body[size_match.end() : end]
        position = end + 2
    raise WarcFormatError("broken chunks")
