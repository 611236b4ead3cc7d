"""Parse the HTTP message in a WARC record, reading the headers first and the body lazily."""

import io
import re
import zlib
from enum import StrEnum, auto
from functools import cached_property
from typing import NamedTuple

from lurescope.llm.warc.records import (
    CRLF,
    MAX_HEADER_BYTES,
    Record,
    read_header_fields,
)

# Guard against decompression bombs: a few kilobytes can expand to gigabytes.
MAX_DECODED_BYTES = 256 * 1024 * 1024
# zlib wbits values to try per encoding. Servers send "deflate" with and without the zlib wrapper.
WBITS_BY_ENCODING = {
    "gzip": (16 + zlib.MAX_WBITS,),
    "x-gzip": (16 + zlib.MAX_WBITS,),
    "deflate": (zlib.MAX_WBITS, -zlib.MAX_WBITS),
}

_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})\b")
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;[^\n]*)?\r?\n")


class DecodingStatus(StrEnum):
    """The outcome of decoding a body's transfer and content encodings."""

    OK = auto()
    DAMAGED = auto()
    TOO_LARGE = auto()
    UNKNOWN_CODING = auto()


def _decode_chunked(body: bytes) -> bytes | DecodingStatus:
    stream, chunks = io.BytesIO(body), []
    while size_match := _CHUNK_LINE.fullmatch(stream.readline()):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (CRLF, b"\n"):
            break
    return DecodingStatus.DAMAGED


def _decompress(body: bytes, wbits: int, max_bytes: int) -> bytes | DecodingStatus:
    """Decompress all members; return an error status if one is corrupt or they exceed `max_bytes`."""
    members, remaining_bytes = [], max_bytes
    while body:
        decompressor = zlib.decompressobj(wbits)
        try:
            members.append(decompressor.decompress(body, remaining_bytes + 1))
        except zlib.error:
            return DecodingStatus.DAMAGED
        remaining_bytes -= len(members[-1])
        if remaining_bytes < 0:
            return DecodingStatus.TOO_LARGE
        if not decompressor.eof:
            return DecodingStatus.DAMAGED
        body = decompressor.unused_data
    return b"".join(members)


def _decode_body(encoding: str, body: bytes, max_bytes: int) -> bytes | DecodingStatus:
    if encoding == "chunked":
        return _decode_chunked(body)
    if encoding not in WBITS_BY_ENCODING:
        return DecodingStatus.UNKNOWN_CODING
    attempts = (
        _decompress(body, wbits, max_bytes) for wbits in WBITS_BY_ENCODING[encoding]
    )
    return next(
        (result for result in attempts if result is not DecodingStatus.DAMAGED),
        DecodingStatus.DAMAGED,
    )


class HttpHead(NamedTuple):
    """HTTP status and headers. `left_over` holds unparseable bytes to prepend to the body."""

    status: int | None = None
    fields: dict[str, str] | None = None
    left_over: bytes = b""


class Message:
    """A lazy view of a record's content block. Valid only until the next record is read."""

    def __init__(self, record: Record, max_decoded: int = MAX_DECODED_BYTES):
        self.record = record
        self.max_decoded = max_decoded

    @cached_property
    def head(self) -> HttpHead:
        """The HTTP status and header fields; both are None if the block is not an HTTP message."""
        if (
            not self.record.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return HttpHead()
        start_line = self.record.read_line(MAX_HEADER_BYTES)
        header_bytes = bytearray()
        while line := self.record.read_line(MAX_HEADER_BYTES - len(header_bytes)):
            header_bytes += line
            if line in (CRLF, b"\n"):
                break
        status_match = _STATUS_LINE.match(start_line)
        fields = read_header_fields(io.BytesIO(header_bytes))
        unparsed = start_line + header_bytes if fields is None else b""
        return HttpHead(status_match and int(status_match[1]), fields, unparsed)

    @cached_property
    def payload(self) -> bytes:
        """The raw HTTP body, or the whole block if it has no HTTP header section."""
        return self.head.left_over + self.record.read_block()

    @cached_property
    def decoded(self) -> tuple[bytes | None, DecodingStatus]:
        """The dechunked, decompressed body and its status. On failure it is None, never partial."""
        fields = self.head.fields or {}
        body = self.payload
        encodings = f"{fields.get('content-encoding', '')},{fields.get('transfer-encoding', '')}"
        for encoding in reversed(re.findall(r"[^,\s]+", encodings.lower())):
            if body and encoding != "identity":
                body = _decode_body(encoding, body, self.max_decoded)
            if isinstance(body, DecodingStatus):
                return None, body
        return body, DecodingStatus.OK
