"""Reference implementations of scalar functions for URLs, domains, HTML, metadata and terms."""

import csv
import hashlib
import html
import ipaddress
import json
import math
import re
import unicodedata
from collections import Counter
from datetime import datetime
from itertools import groupby, pairwise
from string import ascii_letters, whitespace

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
TAG_WHITESPACE = "\t\n\f\r "


def trim(text):
    return text.strip(WHITESPACE)


def is_http(url):
    return url.lower().startswith(("http://", "https://"))


def seeded_shuffle(seed, values):
    return sorted(
        values,
        key=lambda value: (hashlib.md5(f"{seed}|{value}".encode()).hexdigest(), value),
    )


def parse_csv_line(line):
    return next(csv.reader([line]), [])


def url_filter_flags(url):
    patterns = {
        "ip_host": r"^https?://\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(:\d+)?/",
        "binary_ext": r"\.(exe|scr|dll|bin|sh|bat|ps1|apk|msi|com|dat)(\?|\Z)",
        "bad_path": r"/(sshd|tftp|bin\.sh)([?/]|\Z)",
    }
    flags = {
        name: bool(re.search(pattern, url, re.I | re.A))
        for name, pattern in patterns.items()
    }
    host, _, port = url.split("/")[2].rpartition(":")
    return flags | {
        "odd_port": bool(host and re.fullmatch("[0-9]{2,5}", port))
        and port not in ("80", "443")
    }


def normalize_url(raw_url):
    url = html.unescape(trim(raw_url))
    scheme, _, rest = re.sub(
        "[ \t\r\n]", "", url if is_http(url) else f"https://{url}"
    ).partition("://")
    rest, _, fragment = rest.partition("#")
    rest, _, query = rest.partition("?")
    if rest and rest[0] != "/":
        return (
            f"{scheme.lower()}://{rest}"
            + (query and f"?{query}")
            + (fragment and f"#{fragment}")
        )
    return None


def sample_id(index, url):
    return f"{index}_" + "".join(
        c if c.isascii() and (c.isalnum() or c in "-_.") else "_" for c in url[:140]
    )


def split_url(url):
    cleaned_url = re.sub("[\t\r\n]", "", url)
    scheme, authority, path = re.match(
        r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)", cleaned_url
    ).groups("")
    host = authority.rpartition("@")[2]
    host = (
        host[1:].partition("]")[0] if host.startswith("[") else host.partition(":")[0]
    )
    parent_path, slash, last_segment = path.rpartition("/")
    return (
        scheme.lower(),
        host.lower(),
        parent_path + slash + last_segment.partition(";")[0],
    )


def url_features(url):
    scheme, host, path = split_url(url)
    keyword_count = sum(
        keyword in url.lower()
        for keyword in "login secure account update verify bank confirm signin password".split()
    )
    return {
        "url_len": len(url),
        "hostname_len": len(host),
        "path_len": len(path),
        "num_digits": sum(map(str.isdecimal, url)),
        "num_hyphen": Counter(url)["-"],
        "num_underscore": Counter(url)["_"],
        "num_dots": Counter(host)["."],
        "has_at": min(1, Counter(url)["@"]),
        "is_ip": int([part.isdecimal() for part in host.split(".")] == [True] * 4),
        "is_https": int(scheme == "https"),
        "host_entropy": math.fsum(
            math.log2(len(host) / host.count(c)) / len(host) for c in host
        ),
        "path_depth": sum(map(bool, path.split("/"))),
        "has_suspicious_kw": min(1, keyword_count),
        "suspicious_token_count": keyword_count,
    }


def _is_ip_address(host):
    try:
        (
            ipaddress.IPv6Address(host[1:-1])
            if host.startswith("[")
            else ipaddress.IPv4Address(host)
        )
    except ValueError:
        return False
    return True


def suffix_and_domain(url, suffix_rules):
    host = re.split("[/?#]", re.sub("^([A-Za-z][A-Za-z0-9+.-]*:)?//", "", url or ""))[
        0
    ].rpartition("@")[2]
    host = (
        host[: host.index("]") + 1]
        if host.startswith("[") and "]" in host
        else host.partition(":")[0]
    )
    host = trim(host).rstrip(".").lower()
    if _is_ip_address(host):
        return "", host
    labels, best_match = host.split("."), (False, 0)
    for row in suffix_rules:
        if row["section"] == "public":
            is_exception, rule = row["rule"].startswith("!"), row["rule"].removeprefix(
                "!"
            ).split(".")
            if len(rule) <= len(labels) and all(
                part in ("*", label) for part, label in zip(rule, labels[-len(rule) :])
            ):
                best_match = max(best_match, (is_exception, len(rule) - is_exception))
    return ".".join(labels[len(labels) - best_match[1] :]), ".".join(
        labels[-best_match[1] - 1 :]
    )


def _skip_while(markup, pos, predicate):
    while pos < len(markup) and predicate(markup[pos]):
        pos += 1
    return pos


def _read_tag(markup, start):
    """Return the name, attributes and closing `>` index of the tag whose name begins at `start`."""
    pos = _skip_while(markup, start, lambda c: c not in TAG_WHITESPACE + "/>")
    name, attributes = markup[start:pos].lower(), {}
    while (pos := _skip_while(markup, pos, lambda c: c in TAG_WHITESPACE + "/")) < len(
        markup
    ) and markup[pos] != ">":
        end = _skip_while(markup, pos + 1, lambda c: c not in TAG_WHITESPACE + "/>=")
        key = markup[pos:end].lower()
        value = ""
        pos = _skip_while(markup, end, lambda c: c in TAG_WHITESPACE)
        if markup.startswith("=", pos):
            pos = _skip_while(markup, pos + 1, lambda c: c in TAG_WHITESPACE)
            if markup.startswith(("'", '"'), pos):
                end = _skip_while(markup, pos + 1, markup[pos].__ne__)
                value, pos = markup[pos + 1 : end], end + 1
            else:
                end = _skip_while(markup, pos, lambda c: c not in TAG_WHITESPACE + ">")
                value, pos = markup[pos:end], end
        attributes.setdefault(key, value)
    return name, attributes, pos


def _find_match_end(markup, pattern, pos):
    match = re.compile(pattern).search(markup, pos)
    return match.end() if match else len(markup)


def parse_page(markup):
    """Scan HTML character by character and return its visible text and complete start tags."""
    text_nodes = [""]
    tags = []
    template_depth = 0
    pos = 0
    while pos < len(markup):
        next_char = markup[pos + 1 : pos + 2]
        if (
            markup[pos] != "<"
            or not next_char
            or next_char not in ascii_letters + "/!?"
        ):
            text_nodes[-1] += "" if template_depth else markup[pos]
            pos += 1
            continue
        text_nodes.append("")
        if next_char in ascii_letters:
            name, attributes, end = _read_tag(markup, pos + 1)
            pos = end + 1
            if end < len(markup):
                tags.append((name, attributes))
                template_depth += name == "template"
                if name in ("script", "style"):
                    pos = _find_match_end(
                        markup, f"(?ia)(?=</{name}[{TAG_WHITESPACE}/>])", pos
                    )
        elif re.match("</[A-Za-z]", markup[pos : pos + 3]):
            name, _, end = _read_tag(markup, pos + 2)
            template_depth = max(0, template_depth - (name == "template"))
            pos = end + 1
        elif markup.startswith("<!--", pos) and not markup.startswith(
            (">", "->"), pos + 4
        ):
            pos = _find_match_end(markup, "--!?>", pos + 4)
        else:
            pos = _find_match_end(markup, ">", pos)
    return (
        " ".join(filter(None, (trim(html.unescape(node)) for node in text_nodes))),
        tags,
    )


def html_features(markup):
    text, tags = parse_page(markup or "")
    tag_counts = Counter(name for name, _ in tags)
    normalized_html = ":".join(
        part.strip(whitespace) for part in (markup or "").lower().split(":")
    )
    script_sources = [
        attributes.get("src", "") for name, attributes in tags if name == "script"
    ]
    return {
        "text_len": len(text),
        **{
            f"num_{name}s": tag_counts[name]
            for name in ("form", "input", "script", "iframe")
        },
        "num_links": tag_counts["a"],
        "has_hidden_styles": int(
            "display:none" in normalized_html or "visibility:hidden" in normalized_html
        ),
        "has_login_keywords": int(
            any(
                keyword in text.lower()
                for keyword in "login signin password 아이디 비밀번호 계정".split()
            )
        ),
        "external_script_count": sum(
            bool(re.match("https?://", source)) for source in script_sources
        ),
    }


def quick_text_length(markup):
    for pattern in (
        "<script.*?>.*?</script>",
        "<style.*?>.*?</style>",
        "<[^>]+>",
        f"[{WHITESPACE}]+",
    ):
        markup = re.sub(pattern, " ", markup, flags=re.I | re.S)
    return len(trim(markup))


def count_terms(text):
    char_groups = groupby(
        text.lower(), lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    )
    words = [
        word
        for word in ("".join(chars) for is_word, chars in char_groups if is_word)
        if len(word) > 1
    ]
    return Counter(words + [" ".join(bigram) for bigram in pairwise(words)])


def metadata(content):
    try:
        parsed = json.loads(content, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def page_columns(meta):
    def get_typed_field(key, expected_type):
        return meta[key] if type(meta.get(key)) is expected_type else None

    status = get_typed_field("status", int)
    raw_timestamp = get_typed_field("fetched_at", str) or ""
    try:
        fetched_at = (
            datetime.strptime(raw_timestamp, "%Y-%m-%d %H:%M:%S")
            if len(raw_timestamp) == 19
            else None
        )
    except ValueError:
        fetched_at = None
    return {
        **{key: get_typed_field(key, str) for key in ("url", "final_url", "domain")},
        "is_https": get_typed_field("is_https", bool),
        "status": status if status is not None and -(2**31) <= status < 2**31 else None,
        "fetched_at": fetched_at,
    }


def label(value):
    if isinstance(value, str) and re.fullmatch(" *[+-]?[0-9]+ *", value):
        value = int(value)
    return (
        int(value)
        if isinstance(value, int | float) and -(2**31) - 1 < value < 2**31
        else None
    )


def strip_tags(markup):
    return " ".join(re.split("<[^<]+?>", markup))
