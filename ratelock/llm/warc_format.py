"""Low-level WARC 1.0 and 1.1 parsing: locate the records in a file and decode their contents."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP = 16 + zlib.MAX_WBITS

# Magic bytes at the start of a gzip member and of an uncompressed record.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block without HTTP headers or chunk framing. Content encoding is preserved, per the standard."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header, body, *_ = *_HEAD_END.split(self.block, 1), b""
        return (
            _decode_chunked(body)
            if "chunked" in _fields(header).get("transfer-encoding", "").lower()
            else body
        )


def _fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Other bodies are returned as is, since some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return body


def _read_plain_record(stream: BinaryIO, end: int) -> Record:
    lines = [stream.read(len(_WARC_MAGIC))]
    if lines != [_WARC_MAGIC]:
        raise ValueError("No WARC record begins here")
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = _fields(b"".join(lines))
    length = int(fields.get("content-length", -1))
    if "warc-type" not in fields or not 0 <= length <= end - stream.tell():
        raise ValueError("A WARC record lacks its type or its content")
    record = Record(fields, stream.read(length))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("A WARC record does not end at its stated length")
    return record


def _read_gzip_record(stream: BinaryIO) -> Record:
    decompressor = zlib.decompressobj(GZIP)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (data := stream.read(_READ_BYTES)):
            raise ValueError("Cannot decompress a WARC record that is cut off")
        content.write(decompressor.decompress(data))
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    size = content.tell()
    content.seek(0)
    record = _read_plain_record(content, size)
    if content.read().strip():
        raise ValueError(
            "Records that share a gzip member cannot be read by byte range"
        )
    return record


def parse_record(data: bytes | memoryview) -> Record:
    """Parse a single record from gzip-compressed or uncompressed bytes."""
    stream = io.BytesIO(data)
    return (
        _read_gzip_record(stream)
        if data[: len(_GZIP_MAGIC)] == _GZIP_MAGIC
        else _read_plain_record(stream, len(data))
    )


def _find_next_record_offset(
    stream: BinaryIO, magic: bytes, after_offset: int, file_size: int
) -> int:
    for offset in range(after_offset + 1, file_size, _READ_BYTES):
        stream.seek(offset)
        if (position := stream.read(_READ_BYTES + len(magic)).find(magic)) >= 0:
            return offset + position
    return file_size


def scan_records(
    stream: BinaryIO, is_compressed: bool
) -> Iterator[tuple[int, int, Record | None]]:
    """Yield (offset, length, record) for each record in a file, holding one record in memory at a time.

    The ranges cover the whole file. A corrupt range has None as its record and ends at the next valid record.
    """
    file_size = stream.seek(0, io.SEEK_END)
    offset = 0
    prev_end = 0
    while offset < file_size:
        stream.seek(offset)
        try:
            record = (
                _read_gzip_record(stream)
                if is_compressed
                else _read_plain_record(stream, file_size)
            )
        except (ValueError, zlib.error):
            offset = _find_next_record_offset(
                stream, _GZIP_MAGIC if is_compressed else _WARC_MAGIC, offset, file_size
            )
            continue
        if prev_end < offset:
            yield prev_end, offset - prev_end, None
        prev_end = stream.tell()
        yield offset, prev_end - offset, record
        offset = prev_end
    if prev_end < file_size:
        yield prev_end, file_size - prev_end, None
