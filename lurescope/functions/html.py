"""Column expressions for extracting text and structure from HTML pages.

A single linear pass reduces a page to its *outline*: the text, with every tag, comment, script and
style replaced by a bare marker such as `<!form>`, `<!/p>` or `<!>`. Page text cannot contain `<!`,
so later steps can count and remove markers without false matches on markup inside comments,
scripts or attribute values. Possessive quantifiers prevent backtracking on huge or truncated tags.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.entities import decode_entities
from lurescope.functions.strings import (
    contains_any,
    count_substring,
    evaluate_once,
    coalesce_or_empty,
    normalize_whitespace,
    trim,
)

# Login page keywords, in English and Korean.
LOGIN_WORDS = ("login", "signin", "password", "아이디", "비밀번호", "계정")

# CSS declarations that hide an element.
HIDDEN_STYLE_PATTERN = r"display\s*:\s*none|visibility\s*:\s*hidden"

# HTML feature names, in model input order.
HTML_FEATURES = (
    "text_len",
    "num_forms",
    "num_inputs",
    "num_links",
    "num_scripts",
    "num_iframes",
    "has_hidden_styles",
    "has_login_keywords",
    "external_script_count",
)

MARKER = r"<![^>]*+>"

_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"(?:[{_SPACE}/]++|[^>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+)"
_ATTRIBUTES = f"{_ATTRIBUTE}*+"
_ABSOLUTE_SOURCE = (
    rf"""(?:(?!src[{_SPACE}/>=]){_ATTRIBUTE})*+src{_EQUALS}["']?(?-i:https?)(:)//"""
)

_RAW_TEXT = rf"(?:[^<]++|<(?!/\1{_NAME_END}))*+(?:</\1{_ATTRIBUTES}>?)?"
_SCRIPT_OR_STYLE = (
    rf"(script|style){_NAME_END}(?={_ABSOLUTE_SOURCE}|){_ATTRIBUTES}>{_RAW_TEXT}"
)
_PLAIN_TAG = rf"(/?[a-z][a-z0-9]*+)(?:>|{_NAME_END}{_ATTRIBUTES}>)"
_CUSTOM_OR_TRUNCATED_TAG = rf"/?[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}>?"
_COMMENT = r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP_PATTERN = f"<(?i:{_SCRIPT_OR_STYLE}|{_PLAIN_TAG}|{_CUSTOM_OR_TRUNCATED_TAG}|{_COMMENT}|{_DECLARATION})"

# Matches one markup token. For tags, groups 2-5 capture the slash, name, attributes and `>`.
TAG_PATTERN = (
    rf"<(?i:(script|style){_NAME_END}{_ATTRIBUTES}>{_RAW_TEXT}"
    rf"|(/?)([a-z][^{_SPACE}/>]*+)({_ATTRIBUTES})(>?)|{_COMMENT}|{_DECLARATION})"
)


def build_outline(html: Column | str) -> Column:
    """Build the page outline. Scripts loaded from an absolute URL are marked `<!script:>`."""
    return F.regexp_replace(coalesce_or_empty(html), _MARKUP_PATTERN, "<!$1$2$3>")


def _join_outside_elements(segments: Column, start_tag: str) -> Column:
    """Concatenate the segments, split before each tag, that leave no element open.

    A non-opening segment's `surplus` is the running count of non-opening segments minus start
    tags. Unmatched end tags close nothing, so a segment is outside all elements if no earlier one
    had a greater surplus. This is checked against the first position of each surplus value, and
    no text is copied twice.
    """

    def with_surplus(position: Column, prior_ends: Column) -> Column:
        return F.struct(
            (2 * prior_ends + 1 - position).alias("surplus"), position.alias("place")
        )

    def get_first_positions(sorted_ends: Column) -> Column:
        return F.filter(
            sorted_ends,
            lambda end, i: end.surplus
            > F.zeroifnull(F.get(sorted_ends, i - 1).surplus),
        )["place"]

    def join_segments(ends: Column, first_positions: Column) -> Column:
        def get_segment_if_outside(end: Column) -> Column:
            is_inside = F.get(first_positions, end.surplus) < end.place
            return F.when(is_inside, None).otherwise(segments[end.place])

        return F.array_join(F.transform(ends, get_segment_if_outside), "")

    def build_outside_text(ends: Column) -> Column:
        return evaluate_once(
            evaluate_once(F.sort_array(ends), get_first_positions),
            lambda first_positions: join_segments(ends, first_positions),
        )

    start_pattern = f"^{start_tag}"
    positions = F.transform(
        segments,
        lambda segment, i: F.when(~segment.substr(1, 40).rlike(start_pattern), i),
    )
    ends = F.transform(F.array_compact(positions), with_surplus)
    return evaluate_once(
        F.filter(ends, lambda end: end.surplus >= 0), build_outside_text
    )


def remove_elements(page_outline: Column, names: str) -> Column:
    """Remove elements whose tag name matches `names` from an outline, at any nesting depth."""
    start_tag = f"(?i)<!(?:{names})>"
    segments = F.split(page_outline, f"(?i)(?=<!/?(?:{names})>)")
    filtered_outline = evaluate_once(
        segments, lambda parts: _join_outside_elements(parts, start_tag)
    )
    return F.when(page_outline.rlike(start_tag), filtered_outline).otherwise(
        page_outline
    )


@cache
def visible_text(outline_column: str) -> Column:
    """Return decoded, trimmed text runs outside scripts, styles and templates, joined by spaces."""
    runs = F.split(
        remove_elements(F.col(outline_column), "template"),
        rf"{MARKER}(?:\s*+{MARKER})*+",
    )
    return F.array_join(
        F.array_remove(F.transform(runs, lambda run: trim(decode_entities(run))), ""),
        " ",
    )


@cache
def html_features(
    html_column: str, text_column: str, lower_outline_column: str
) -> tuple[Column, ...]:
    """Compute `HTML_FEATURES` from a page's HTML, `visible_text` and lowercased outline."""
    outline = F.col(lower_outline_column)
    html = coalesce_or_empty(html_column)
    external_script_count = count_substring(outline, "<!script:>")
    has_style_keyword = evaluate_once(
        F.lower(html),
        lambda lower_html: contains_any(lower_html, ("display", "visibility")),
    )
    features = {
        "text_len": F.length(text_column),
        "num_forms": count_substring(outline, "<!form>"),
        "num_inputs": count_substring(outline, "<!input>"),
        "num_links": count_substring(outline, "<!a>"),
        "num_scripts": count_substring(outline, "<!script>") + external_script_count,
        "num_iframes": count_substring(outline, "<!iframe>"),
        "has_hidden_styles": (
            has_style_keyword & html.rlike(f"(?i){HIDDEN_STYLE_PATTERN}")
        ).cast("int"),
        "has_login_keywords": evaluate_once(
            F.lower(text_column), lambda text: contains_any(text, LOGIN_WORDS)
        ).cast("int"),
        "external_script_count": external_script_count,
    }
    return tuple(features[name].alias(name) for name in HTML_FEATURES)


def strip_tags(html: Column | str) -> Column:
    """Replace each tag with a space, leaving script code and character references unchanged."""
    return F.regexp_replace(coalesce_or_empty(html), "<[^<][^<>]*+>", " ")


def _replace_with_space(text: Column, pattern: str, start_pattern: str) -> Column:
    """Replace each `pattern` match with a space, stopping at an unclosed `start_pattern`.

    Without the early stop, every later `start_pattern` match would rescan the rest of the page.
    """
    return F.regexp_replace(text, f"(?is){pattern}|({start_pattern}.*+)", "$1 ")


def estimate_text_length(html: Column) -> Column:
    """Estimate text length at crawl time, excluding scripts, styles, tags and repeated spaces."""
    for name in ("script", "style"):
        html = _replace_with_space(
            html, f"<{name}[^>]*+>(?:[^<]++|<(?!/{name}>))*+</{name}>", f"<{name}"
        )
    text = _replace_with_space(html, "<[^>]++>", "<[^>]")
    return F.length(normalize_whitespace(text))
