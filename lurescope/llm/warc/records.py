"""Serialize and lazily parse WARC records, either uncompressed or as gzip members.

A record's content block is decoded only on demand. In an uncompressed file, unread bytes are skipped
with a seek. Gzip members written by this module store their length in an extra header field, which
other readers ignore, so they can also be skipped with a seek. Members written by other tools must be
decompressed to find their end; this is done in small chunks, which are discarded.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one eight-byte extra field, "ML", that stores the total member length.
GZIP_MEMBER_PREFIX = (
    GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"ML", 8)
)
MEMBER_HEADER = struct.Struct(f"<{len(GZIP_MEMBER_PREFIX)}sQ")
MEMBER_TRAILER = struct.Struct("<II")
COMPRESSION_LEVEL = 4
MAX_HEADER_BYTES = 16 * 1024 * 1024
READ_AHEAD_BYTES, PIECE_BYTES = 1024, 16 * 1024


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a web archive."""


def serialize_headers(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize header fields and a closing blank line, percent-encoding line breaks in fields."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    escaped_lines = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return CRLF.join([*escaped_lines, CRLF])


def serialize_record(
    fields: Iterable[tuple[str, object]], block: bytes, compress: bool
) -> bytes:
    """Serialize a complete record, as its own gzip member if `compress` is set."""
    header_bytes = serialize_headers([*fields, ("Content-Length", len(block))])
    record = b"".join([b"WARC/1.1", CRLF, header_bytes, block, CRLF, CRLF])
    if not compress:
        return record
    body = zlib.compress(record, COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    gzip_header = MEMBER_HEADER.pack(
        GZIP_MEMBER_PREFIX, MEMBER_HEADER.size + len(body) + MEMBER_TRAILER.size
    )
    return (
        gzip_header
        + body
        + MEMBER_TRAILER.pack(zlib.crc32(record), len(record) % 2**32)
    )


def read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse header fields up to a blank line, or return None if no blank line is found.

    Names are lower-cased. Folded lines are joined with a space, and repeated fields with a comma.
    """
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (CRLF, b"\n"):
        if not line.endswith(b"\n"):
            return None
        remaining_bytes -= len(line)
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
            continue
        key, _, value = (
            part.strip().decode(errors="replace") for part in line.partition(b":")
        )
        name = key.lower()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


@dataclass(frozen=True)
class Record:
    """A record's offset and headers. Its block can be read once, and only before the next record."""

    offset: int
    headers: dict[str, str]
    read_line: Callable[[int], bytes]
    read_block: Callable[[], bytes]


class _GzipMemberReader(io.RawIOBase):
    """A streaming reader for one gzip member. At EOF, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(PIECE_BYTES)
            if not compressed:
                raise CorruptArchiveError("a gzip member is cut short")
            data = self.inflater.decompress(compressed, len(buffer))
            if self.inflater.eof:
                self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)


class _RecordStream:
    """A lazy reader of uncompressed records. `unread` counts the bytes left in the current block."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.unread = stream, 0

    def next_headers(self) -> dict[str, str] | None:
        """Advance to the next record's block and return its headers, or None at EOF."""
        self.skip_to_next()
        version = self.stream.readline(READ_AHEAD_BYTES)
        if not version:
            return None
        headers = (
            read_header_fields(self.stream) if version.startswith(b"WARC/") else None
        )
        if not headers or not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("expected the headers of a record")
        self.unread = int(headers["content-length"])
        return headers

    def read_line(self, max_bytes: int) -> bytes:
        line = self.stream.readline(min(self.unread, max_bytes))
        self.unread -= len(line)
        return line

    def read_block(self, max_bytes: int | None = None) -> bytes:
        read_size = min(self.unread, max_bytes or self.unread)
        block = self.stream.read(read_size)
        if len(block) < read_size:
            raise CorruptArchiveError("a record is cut short")
        self.unread -= read_size
        return block

    def skip_to_next(self) -> None:
        if self.unread and self.stream.seekable():
            # Still read the last byte to detect a truncated file.
            self.stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self.read_block(PIECE_BYTES)
        while self.stream.peek(1).startswith((b"\r", b"\n")):
            self.stream.read(1)


def read_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield records that begin in the byte range [start, end). `start` must be a record boundary."""
    file.seek(start)
    while (offset := file.tell()) < end:
        leading_bytes = file.read(MEMBER_HEADER.size).ljust(MEMBER_HEADER.size, b"\0")
        file.seek(offset)
        is_compressed = leading_bytes.startswith(GZIP_MAGIC)
        records = _RecordStream(
            io.BufferedReader(_GzipMemberReader(file), READ_AHEAD_BYTES)
            if is_compressed
            else file
        )
        member_prefix, member_length = MEMBER_HEADER.unpack(leading_bytes)
        while headers := records.next_headers():
            yield Record(offset, headers, records.read_line, records.read_block)
            if not is_compressed:
                records.skip_to_next()
                break
            if member_prefix == GZIP_MEMBER_PREFIX and records.unread:
                file.seek(offset + member_length - 1)
                if not file.read(1):
                    raise CorruptArchiveError("a gzip member is cut short")
                break
        if file.tell() <= offset:
            raise CorruptArchiveError(
                "the file is shorter than its listing or its headers say"
            )
