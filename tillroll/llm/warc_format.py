"""Serialize and parse WARC 1.1 records, and archives that store each record in its own Zstandard frame.

An archive may begin with a skippable frame that holds the dictionary for all other frames. Small records then compress
nearly as well as a single stream would, while still allowing random access by offset.
"""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

RESPONSE, REVISIT = "response", "revisit"
# Magic numbers for the skippable dictionary frame and for a regular frame, followed by the skippable frame's header.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
FRAME_HEADER = struct.Struct("<II")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The id and URL that identify a page in a WARC record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record_id(self, digest: str, date: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.uri} {digest} {date}').urn}>"


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has the payload's size and digest, but not the payload itself."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Serialize a response record with ``payload``, or a revisit record if an ``original`` already stores it."""
    digest = payload_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    block = http_headers if original else http_headers + payload
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(
    records: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on ``records``, or return None if there are too few samples."""
    size = min(max_bytes, max(sum(map(len, records)) // 20, 1024))
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8, level=level)
    except zstandard.ZstdError:
        return None


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


def create_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the archive's dictionary frame, if present, and return a decompressor for the remaining frames."""
    magic, size = FRAME_HEADER.unpack(
        archive.read(FRAME_HEADER.size).ljust(FRAME_HEADER.size)
    )
    if magic != DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary_data = archive.read(size)
    if dictionary_data.startswith(FRAME_MAGIC):
        dictionary_data = (
            zstandard.ZstdDecompressor().decompressobj().decompress(dictionary_data)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary_data))


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records in an archive. A corrupt record raises an error."""
    stream = io.BufferedReader(
        create_decompressor(archive).stream_reader(archive, read_across_frames=True),
        1 << 20,
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        headers = _parse_headers(header_lines)
        block = stream.read(_parse_int_header(headers, "content-length") or 0)
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut short")
        if headers.get("warc-type") in (RESPONSE, REVISIT):
            yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> Record:
    http_headers, _, payload = (
        block.partition(BLANK_LINE) if block.startswith(b"HTTP/") else (b"", b"", block)
    )
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = (
        expected_digest if algorithm == "sha1" and len(expected_digest) == 32 else None
    )
    page = _parse_int_header(headers, "warc-page-id"), headers.get("warc-target-uri")
    if headers["warc-type"] == REVISIT:
        size = _parse_int_header(
            _parse_headers(http_headers.splitlines()), "content-length"
        )
        return Record(
            *page,
            REVISIT,
            _parse_int_header(headers, "warc-refers-to-page-id"),
            size,
            expected_digest,
            None,
        )
    digest = payload_digest(payload)
    if expected_digest not in (None, digest):
        raise ValueError(
            f"Record {headers.get('warc-record-id')} doesn't match its digest"
        )
    return Record(*page, RESPONSE, None, len(payload), digest, payload)


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None
