"""Decode HTML character references such as `&amp;` and `&#39;` without leaving the JVM."""

import json
import zlib
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.strings import evaluate_once

_ENTRIES_PER_BUCKET = 8
_LAST_CODE_POINT = 0x10FFFF
_CONTROLS_AND_NONCHARACTERS = (
    r"[\x01-\x08\x0b\x0e-\x1f\x7f\p{IsNoncharacter_Code_Point}]"
)

# Legacy entities are also recognised without a semicolon. Sorted so the longest name matches first.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# Browsers interpret numeric references 128 to 159 as Windows-1252 bytes.
_WINDOWS_1252 = {
    code: bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def _hash_lookup(mapping: dict, key: Column) -> Column:
    """Look up `key` in a constant hash table, avoiding the linear scan of a plain Spark map."""
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_BUCKET)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(str(entry_key).encode()) % len(buckets)][entry_key] = value
    hash_table = F.from_json(
        F.lit(json.dumps(buckets, ensure_ascii=False, separators=",:")),
        "array<map<string,string>>",
    )
    return hash_table[(F.crc32(key) % len(buckets)).cast("int")][key]


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, _LAST_CODE_POINT) & ~code.between(0xD800, 0xDFFF)
    hex_with_bom = F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))
    decoded = F.decode(F.unhex(hex_with_bom), "UTF-32")
    return F.coalesce(
        _hash_lookup(_WINDOWS_1252, code.cast("string")),
        F.when(is_valid, F.regexp_replace(decoded, _CONTROLS_AND_NONCHARACTERS, "")),
        F.lit("\ufffd"),
    )


def _decode_numeric_entity(piece: Column) -> Column:
    decimal = F.regexp_extract(piece, r"^&#([0-9]+)", 1).try_cast("int")
    hex_digits = F.regexp_extract(piece, r"(?i)^&#x0*([0-9a-f]{1,6})(?![0-9a-f])", 1)
    code = F.coalesce(decimal, F.conv(hex_digits, 16, 10).try_cast("int"))
    return F.concat(
        evaluate_once(code, _decode_code_point),
        F.regexp_replace(piece, r"(?i)^&#([0-9]+|x[0-9a-f]+);?", ""),
    )


def _decode_named_entity(piece: Column, name_pattern: str) -> Column:
    name = F.regexp_extract(piece, f"^&({name_pattern})", 1)
    return F.concat(_hash_lookup(html5, name), F.substr(piece, F.length(name) + 2))


def _decode_leading_entity(piece: Column) -> Column:
    return F.coalesce(
        F.when(~piece.rlike("^&[#A-Za-z]"), piece),
        F.when(piece.rlike(r"(?i)^&#([0-9]|x[0-9a-f])"), _decode_numeric_entity(piece)),
        _decode_named_entity(piece, "[A-Za-z0-9]++;"),
        _decode_named_entity(piece, "|".join(_LEGACY_ENTITY_NAMES)),
        piece,
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references in one pass, leaving unknown names unchanged."""
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)
