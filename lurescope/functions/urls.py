"""URL parsing, filtering, normalisation and extraction of the 14 URL features.

Feeds contain many malformed URLs that Spark's `parse_url` rejects, so these functions use
regular expressions and accept any string.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.entities import decode_entities
from lurescope.functions.strings import (
    count_substring,
    null_if_empty,
    evaluate_once,
    coalesce_or_empty,
    trim,
)

SCHEMES = ("http", "https")
SAMPLE_NAME_LENGTH = 140

# Keywords common in phishing URLs.
SUSPICIOUS_WORDS = (
    "login",
    "secure",
    "account",
    "update",
    "verify",
    "bank",
    "confirm",
    "signin",
    "password",
)

# Patterns indicating that a feed URL points to malware or a bare server rather than a web page.
REJECTION_PATTERNS = {
    "ip_host": r"^https?://[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?/",
    "odd_port": r"^https?://[^/]+:(?!80(/|\z)|443(/|\z))[0-9]{2,5}(/|\z)",
    "binary_ext": r"\.(exe|scr|dll|bin|sh|bat|ps1|apk|msi|com|dat)(\?|\z)",
    "bad_path": r"/(sshd|tftp|bin\.sh)(\?|\z|/)",
}

# URL feature names, in model input order.
URL_FEATURES = (
    "url_len",
    "hostname_len",
    "path_len",
    "num_digits",
    "num_hyphen",
    "num_underscore",
    "num_dots",
    "has_at",
    "is_ip",
    "is_https",
    "host_entropy",
    "path_depth",
    "has_suspicious_kw",
    "suspicious_token_count",
)

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+"
_USER_INFO = "(?:[^/?#]*@)?"


def is_http(url: Column) -> Column:
    """Check whether the URL starts with http:// or https:// (case-insensitive)."""
    return url.rlike("(?i)^https?://")


def is_https(url: Column) -> Column:
    """Check whether the URL starts with https: (case-insensitive)."""
    return url.rlike("(?i)^https:")


def rejection_flags(url: Column) -> dict[str, Column]:
    """Return one boolean column per entry in `REJECTION_PATTERNS`."""
    return {
        name: url.rlike(f"(?i){pattern}")
        for name, pattern in REJECTION_PATTERNS.items()
    }


def resolve_final_url(
    url: Column | str = "url", final_url: Column | str = "final_url"
) -> Column:
    """Return the URL after redirects if one was recorded, otherwise the requested URL."""
    return coalesce_or_empty(null_if_empty(final_url), url)


def sample_id(list_index: Column, url: Column) -> Column:
    """Build a sample's directory name from its list index and a filename-safe form of its URL."""
    name = F.regexp_replace(
        F.substring(url, 1, SAMPLE_NAME_LENGTH), r"[^A-Za-z0-9_.-]", "_"
    )
    return F.concat_ws("_", list_index.cast("string"), name)


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the scheme, host and path. Missing parts are empty; scheme and host are lowercased."""
    for control_char in "\t\r\n":
        url = F.replace(url, F.lit(control_char))
    host_pattern = r"\[?+((?<=\[)[^\]/?#]*|[^:/?#]*)"
    path = F.regexp_extract(url, f"^(?:{_SCHEME}:)?(?://[^/?#]*)?([^?#]*)", 1)
    return {
        "scheme": F.lower(F.regexp_extract(url, f"^({_SCHEME}):", 1)),
        "host": F.lower(
            F.regexp_extract(url, f"^(?:{_SCHEME}:)?//{_USER_INFO}{host_pattern}", 1)
        ),
        "path": F.regexp_replace(path, r";[^/]*+\z|(;[^/]*+)", "$1"),
    }


def site_host(url: Column) -> Column:
    """Extract the host for domain lookup. The scheme is optional and IPv6 brackets are kept."""
    pattern = rf"^(?:(?:{_SCHEME}:)?//)?{_USER_INFO}(\[[^\]/?#]*\]|[^:/?#]*)"
    return F.lower(F.rtrim(trim(F.regexp_extract(url, pattern, 1)), F.lit(".")))


def is_ip_address(host: Column) -> Column:
    """Check whether a lowercase host is an IPv4 address or a bracketed IPv6 address."""
    octet = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return host.rlike(
        rf"^({octet}(\.{octet}){{3}}|\[[0-9a-f]*:[0-9a-f:.]*(%[^\]]+)?\])\z"
    )


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits; 0 for an empty string."""
    length = F.length(text)
    characters = F.array_distinct(F.split(text, ""))
    probabilities = F.transform(
        characters,
        lambda character: (length - F.length(F.replace(text, character))) / length,
    )
    bits = F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    return F.when(length > 0, bits).otherwise(0.0)


@cache
def url_features(url_column: str) -> tuple[Column, ...]:
    """Compute `URL_FEATURES` for a URL column. Requires its `url_parts` columns to be present."""
    url = F.col(url_column)
    host = F.col("host")
    path = F.col("path")
    keyword_count = sum(
        F.lower(url).contains(word).cast("int") for word in SUSPICIOUS_WORDS
    )
    features = {
        "url_len": F.length(url),
        "hostname_len": F.length(host),
        "path_len": F.length(path),
        "num_digits": F.regexp_count(url, F.lit(r"\p{Nd}")),
        "num_hyphen": count_substring(url, "-"),
        "num_underscore": count_substring(url, "_"),
        "num_dots": count_substring(host, "."),
        "has_at": url.contains("@").cast("int"),
        "is_ip": host.rlike(r"^\p{Nd}++(\.\p{Nd}++){3}\z").cast("int"),
        "is_https": (F.col("scheme") == "https").cast("int"),
        "host_entropy": entropy(host),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "has_suspicious_kw": (keyword_count > 0).cast("int"),
        "suspicious_token_count": keyword_count,
    }
    return tuple(features[name].alias(name) for name in URL_FEATURES)


def validate_scheme(scheme: str) -> str:
    """Return `scheme` if it is supported in URL lists, otherwise raise `ValueError`."""
    if scheme not in SCHEMES:
        raise ValueError(f"scheme must be one of {SCHEMES}, not {scheme!r}")
    return scheme


def normalize_url(raw_url: Column, default_scheme: str = "https") -> Column:
    """Normalise a spreadsheet cell value to an absolute URL, or null if it has no host."""

    def to_absolute_url(text: Column) -> Column:
        explicit_scheme = F.lower(F.regexp_extract(text, "(?i)^(https?)://", 1))
        remainder = F.regexp_replace(text, r"(?i)^https?://|[ \t\r\n]", "")
        remainder = F.regexp_replace(remainder, r"^([^#]*+)#\z", "$1")
        remainder = F.regexp_replace(remainder, r"^([^?#]*+)\?(?=#|\z)", "$1")
        scheme = F.coalesce(
            null_if_empty(explicit_scheme), F.lit(validate_scheme(default_scheme))
        )
        return F.concat(
            scheme, F.lit("://"), F.regexp_substr(remainder, F.lit("(?s)^[^/?#].*"))
        )

    return evaluate_once(evaluate_once(trim(raw_url), decode_entities), to_absolute_url)
