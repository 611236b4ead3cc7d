"""Map DataFrame columns to and from WARC records, and evaluate pushed-down filters."""

import operator
import re
from collections.abc import Callable, Iterable
from http.client import responses

import pyarrow as pa
from pyspark.sql import datasource as filters

from lurescope.llm.warc.messages import Message
from lurescope.llm.warc.records import CRLF, serialize_headers

DEFAULT_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, date string, "
    "target_uri string, content_type string, content_length bigint, payload_digest string, "
    "refers_to string, headers map<string,string>, http_status int, "
    "http_headers map<string,string>, payload binary"
)
HTTP_PREFIX = "http_"
BODY_COLUMNS = ("payload", "decoded_payload", "decoding")
BLOCK_COLUMNS = ("http_status", "http_headers", *BODY_COLUMNS)
LOCATION_COLUMNS = ("path", "offset")
HEADERS_COLUMN = "headers"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

# Short column names for the most common standard WARC header fields.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}

_COMPARISONS = {
    filters.EqualTo: operator.eq,
    filters.GreaterThan: operator.gt,
    filters.GreaterThanOrEqual: operator.ge,
    filters.LessThan: operator.lt,
    filters.LessThanOrEqual: operator.le,
    filters.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    filters.StringStartsWith: str.startswith,
    filters.StringEndsWith: str.endswith,
    filters.StringContains: operator.contains,
}
_NULL_FILTERS = (filters.IsNull, filters.IsNotNull, filters.EqualNullSafe)


def get_header_name(column: str) -> str:
    """Return a column's header name. Supports any header, e.g. `warc_ip_address`, `http_server`."""
    return (
        HEADER_NAMES.get(column)
        or column.removeprefix(HTTP_PREFIX).replace("_", "-").title()
    )


def _parse_int(text: str | None, bits: int) -> int | None:
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return (
        number
        if number is not None and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        else None
    )


def make_column_reader(column: pa.Field, path: str) -> Callable[[Message], object]:
    """Return a function that extracts `column` from a record in `path`, reading only as needed."""
    readers = {
        "path": lambda message: path,
        "offset": lambda message: message.record.offset,
        HEADERS_COLUMN: lambda message: message.record.headers,
        "http_status": lambda message: message.head.status,
        "http_headers": lambda message: message.head.fields,
        "payload": lambda message: message.payload,
        "decoded_payload": lambda message: message.decoded[0],
        "decoding": lambda message: message.decoded[1].value,
    }
    read_headers = readers[
        "http_headers" if column.name.startswith(HTTP_PREFIX) else HEADERS_COLUMN
    ]
    header_name = get_header_name(column.name).lower()
    bits = column.type.bit_width if pa.types.is_integer(column.type) else None

    def read_header_value(message: Message) -> object:
        text = (read_headers(message) or {}).get(header_name)
        return _parse_int(text, bits) if bits else text

    return readers.get(column.name, read_header_value)


def _fields(
    row: dict, map_entries: Iterable | None, of_http: bool
) -> dict[str, tuple[str, object]]:
    """Return a row's WARC or HTTP headers by lower-case name. Columns override `map_entries`."""
    reserved_columns = (*LOCATION_COLUMNS, *BLOCK_COLUMNS, HEADERS_COLUMN)
    column_entries = [
        (get_header_name(name), value)
        for name, value in row.items()
        if name not in reserved_columns and name.startswith(HTTP_PREFIX) == of_http
    ]
    return {
        name.lower(): (name, value)
        for name, value in [*(map_entries or []), *column_entries]
    }


def build_record_block(row: dict) -> bytes:
    """Build a row's content block: its payload, wrapped in an HTTP response if it has a status."""
    status = row.get("http_status")
    payload = row.get("payload") or b""
    if status is None:
        return payload
    status_line = f"HTTP/1.1 {status} {responses.get(status, '')}".encode()
    fields = _fields(row, row.get("http_headers"), of_http=True)
    return status_line + CRLF + serialize_headers(fields.values()) + payload


def build_header_fields(row: dict) -> list[tuple[str, object]]:
    """Build a row's WARC header fields, except Content-Length, which is derived from the block."""
    fields = _fields(row, row.get(HEADERS_COLUMN), of_http=False)
    fields.pop("content-length", None)
    _, content_type = fields.get("content-type", (None, None))
    if content_type is None and row.get("http_status") is not None:
        fields["content-type"] = "Content-Type", HTTP_RESPONSE_CONTENT_TYPE
    return list(fields.values())


def get_filter_column(condition: filters.Filter) -> str | None:
    """Return the top-level column a filter tests, or None if `evaluate_filter` cannot handle it."""
    if isinstance(condition, filters.Not):
        return get_filter_column(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, *_NULL_FILTERS))
    return (
        condition.attribute[0]
        if is_supported and len(condition.attribute) == 1
        else None
    )


def evaluate_filter(condition: filters.Filter, value: object) -> bool | None:
    """Evaluate a filter on a value using SQL three-valued logic; None means unknown."""
    if isinstance(condition, filters.Not):
        child_result = evaluate_filter(condition.child, value)
        return None if child_result is None else not child_result
    if isinstance(condition, filters.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_FILTERS):
        return (value is None) == isinstance(condition, filters.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
