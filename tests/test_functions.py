"""Fuzz tests comparing column functions with pure Python reference implementations.

Inputs are random concatenations of edge-case fragments. All malformed markup, URLs and JSON
are synthetic test data.
"""

import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from lurescope.functions import html, urls
from lurescope.functions.csv_records import parse_csv_fields
from lurescope.functions.html import remove_elements
from lurescope.functions.main_text import main_text
from lurescope.operators import features, terms
from lurescope.operators.domains import SuffixRules
from tests.brute_force import group_by, values
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import assert_same_rows, collect_records, table

HTML_FRAGMENTS = (
    "<|>|<|>|/|</|<!|<?|<!--|-->|--|-|=|\"|'| | |\n|\xa0|a|<a|<A>|<form|<input |<iframe>|<script"
    "|<script>|</script>|</SCRIPT|<style>|</style>|<template>|</template>| src=|http://|https://"
    "|&amp;|&|;|#|&#|x|65|not|lt|nbsp|Login|display:|none|가🔒"
).split("|")
URL_FRAGMENTS = (
    "http://|HTTPS://|//|/|/|.|.|:|@|?|#|;|[|]|a|co|test|.test|zone|town|*|!|80|8|1.2|.exe|&amp;"
    "| |\t|É|٣|bank"
).split("|")
JSON_FRAGMENTS = (
    '{|}|[|]|,|:|"label":|"status":|"url":|1|-|0|.5|e2|true|null|"|" 7"|\\|\n| '.split(
        "|"
    )
)


def generate_fuzz_df(
    spark, fragments, column, count=4000, max_fragments=14, template="{}"
):
    rng = random.Random(1)
    texts = {
        template.format(
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        )
        for _ in range(count)
    }
    return table(spark, f"{column} string", [(text,) for text in texts])


def test_html_features_and_text_match_reference(spark):
    pages_df = features.with_visible_text(
        features.with_html_features(
            generate_fuzz_df(spark, HTML_FRAGMENTS, "html", 20_000)
        )
    ).drop("outline")
    rows = collect_records(
        pages_df.withColumns(
            {
                "quick": html.estimate_text_length(F.col("html")),
                "stripped": html.strip_tags("html"),
            }
        )
    )
    for row in rows:
        page = row.pop("html")
        expected_text_fields = {
            "quick": values.quick_text_length(page),
            "stripped": values.strip_tags(page),
        }
        assert row == values.html_features(page) | expected_text_fields | {
            "visible_text": values.parse_page(page)[0]
        }, page


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a x='",
        "<script",
        "<script>",
        "<style ",
        "<!--",
        "&",
        "&x;",
        "&#1",
        "<b>",
        "<article>",
    ],
)
def test_pathological_html_takes_linear_time(spark, piece):
    pages_df = table(spark, "html string", [(piece * 100_000,)])
    text_cols = {
        "quick": html.estimate_text_length(F.col("html")),
        "main": main_text("html"),
        "stripped": html.strip_tags("html"),
    }
    start_time = time.monotonic()
    assert (
        len(
            collect_records(
                features.with_html_features(pages_df).withColumns(text_cols)
            )
        )
        == 1
    )
    assert time.monotonic() - start_time < 20


def test_url_functions_match_reference(spark):
    rules_df = table(spark, "suffix_rules", EDGE_CASE_TABLES["suffix_rules"])
    url_col = F.col("url")
    rule_rows = collect_records(rules_df)
    features_df = SuffixRules(rules_df).with_domain(
        features.with_url_features(
            generate_fuzz_df(spark, URL_FRAGMENTS, "url", 20_000, 9)
        ),
        suffix="suffix",
    )
    rows = collect_records(
        features_df.withColumn("normalized", urls.normalize_url(url_col))
    )
    expected = [
        values.url_features(url)
        | dict(zip(("suffix", "domain"), values.suffix_and_domain(url, rule_rows)))
        | {"url": url, "normalized": values.normalize_url(url)}
        for url in (row["url"] for row in rows)
    ]
    for row, expected_row in zip(rows, expected):
        assert_same_rows([row], [expected_row])


def test_rejection_flags_match_reference(spark):
    urls_df = generate_fuzz_df(
        spark,
        [*URL_FRAGMENTS, ".3.4", "443", "/sshd", "\n"],
        "url",
        20_000,
        6,
        "http://{}",
    )
    for row in collect_records(urls_df.withColumns(urls.rejection_flags(F.col("url")))):
        assert row == values.url_filter_flags(row["url"]) | {"url": row["url"]}


def test_parse_csv_fields_unquotes_values(spark):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a,"\n ', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(2000)
    ]
    lines = [
        ",".join(
            '"' + field.replace('"', '""') + '"' if field.strip("a ") else field
            for field in row
        )
        for row in rows
    ]
    parsed_df = table(
        spark, "line string, wanted array<string>", zip(lines, rows)
    ).withColumn("cells", parse_csv_fields(F.col("line")))
    assert collect_records(parsed_df.where("cells != wanted")) == []


def test_term_counts_match_reference(spark):
    texts_df = generate_fuzz_df(
        spark,
        ["ab", "AB", "c", " ", " ", "_", "́", "İ", "가", "𐐀", "½", "-", "\n"],
        "text",
        2000,
    )
    counts_by_text = group_by(
        collect_records(terms.term_counts(texts_df.withColumn("id", F.col("text")))),
        "id",
    )
    for row in collect_records(texts_df):
        assert {
            entry["term"]: entry["tf"] for entry in counts_by_text[row["text"]]
        } == values.count_terms(row["text"])


PROSE = "This sentence is long enough to be taken for the running text of a page."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, ""),
        (
            "<title>Only a title</title><nav><a href='/'>Home</a></nav><footer>Imprint</footer>",
            "",
        ),
        (
            "<nav>Menu</nav><article><h1>Fish &amp; chips</h1><p>Very <b>go</b>od.</p>"
            f"<aside>Ad</aside></article><p>{PROSE}</p>",
            "Fish & chips\nVery good.",
        ),
        (
            f"<header>{PROSE}</header><div><a>{PROSE}</a> | <a>Two</a></div><h2>News</h2>"
            f"<div>{PROSE}</div><div>Share</div><p>© {PROSE}</p>",
            f"News\n{PROSE}",
        ),
        (
            f"<p>Outside. {PROSE}</p><main><script>var x = '{PROSE}';</script>"
            f"<p>{PROSE} <a>More</a>",
            f"{PROSE} More",
        ),
        (
            f"<article>One. {PROSE}</article><div>Accept our biscuits. {PROSE}</div>"
            f"<article>Two. {PROSE}<p>© 2025 Someone</p><p>We use cookies.</p></article>",
            f"One. {PROSE}\nTwo. {PROSE}",
        ),
        (f"<main><p>{PROSE}</p></main><article>Related teaser</article>", PROSE),
        (f"<div>{PROSE} {PROSE}</div><article>Teaser</article>", f"{PROSE} {PROSE}"),
        (
            "<main><h1>Verify your account</h1><p>Your password expires today.</p>"
            "<form><label>Name</label><button>Go</button></form></main>",
            "Verify your account\nYour password expires today.",
        ),
        (
            "<article>Post<article>Reply</article>Ending</article>",
            "Post\nReply\nEnding",
        ),
        (
            f'<div class="with-sidebar"><DIV ID=SideBar><div>{PROSE}</div><p>{PROSE}</p></DIV>'
            f"<td>One. {PROSE}<br><br>Two. {PROSE}</td></div><div class='wide cookie-bar'>{PROSE}",
            f"One. {PROSE}\nTwo. {PROSE}",
        ),
    ],
)
def test_main_text(spark, page, expected):
    assert (
        table(spark, "html string", [(page,)]).select(main_text("html")).first()[0]
        == expected
    )


def test_remove_elements_handles_nested_and_unmatched_tags(spark):
    def build_expected_outline(tags):
        depth, outline = 0, "<!>start"
        for i, is_opening in enumerate(tags):
            depth = max(depth + (1 if is_opening else -1), 0)
            outline += f"<!/nav>{i}" if depth == 0 else ""
        return outline

    cases = [tags for size in range(8) for tags in product((True, False), repeat=size)]
    outlines = [
        "<!>start"
        + "".join(
            f"<!{'/' * (not is_opening)}nav>{i}" for i, is_opening in enumerate(tags)
        )
        for tags in cases
    ]
    pages_df = table(spark, "page string", zip(outlines))
    actual = dict(
        pages_df.select("page", remove_elements(pages_df.page, "nav")).collect()
    )
    assert actual == dict(zip(outlines, map(build_expected_outline, cases)))


def test_remove_elements_takes_linear_time(spark):
    def measure_runtime(count):
        page_df = table(spark, "page string", [(f"<!nav>x<!/nav>{PROSE}" * count,)])
        start_time = time.perf_counter()
        assert (
            len(page_df.select(remove_elements(page_df.page, "nav")).collect()[0][0])
            > 70 * count
        )
        return time.perf_counter() - start_time

    assert min(measure_runtime(80_000) for _ in range(2)) < 20 * max(
        measure_runtime(10_000) for _ in range(2)
    )
