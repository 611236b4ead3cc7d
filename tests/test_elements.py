"""Tests for stack-based tag matching and main text extraction on malformed HTML.

All pages and their markup errors are synthetic test data.
"""

import random
import time

import pytest

from lurescope.functions.elements import parse_html
from lurescope.functions.main_text import classify_blocks, main_text
from lurescope.plans.features import layout_main_text, layout_text_blocks
from tests.brute_force import group_by, values
from tests.support import collect_records, table
from tests.test_functions import HTML_FRAGMENTS, PROSE

PARAGRAPH = f"<p>{PROSE}</p>"
COOKIE_NOTICE = (
    "<p>Wir legen Kekse auf Ihrem Rechner ab, sobald Sie hier weiterlesen.</p>"
)
LINKS = (
    "<ul>" + "<li><a href=/x/>Another page that may be worth a visit</a>" * 5 + "</ul>"
)


def shape(markup):
    """Serialize the parsed element tree as nested parentheses."""
    page = parse_html(markup)
    return "".join(
        (
            step[1]
            if isinstance(step, tuple)
            else f"{page.names[step]}(" if step > 0 else ")"
        )
        for step in page.steps[:-1]
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<P>1<p>2<div>3</DIV>", "p(1)p(2)div(3)"),
        ("<p><b>1<br><p>2", "p(b(1br()))p(2)"),
        (
            "<ul><li>1<ul><li>2<li>3</ul><li><div>4<li>5</ul>",
            "ul(li(1ul(li(2)li(3)))li(div(4))li(5))",
        ),
        ("<dl><dt>1<dd>2<dt>3</dl>", "dl(dt(1)dd(2)dt(3))"),
        ("<table><tr><td>1<td>2<tr><th>3</table>4", "table(tr(td(1)td(2))tr(th(3)))4"),
        ("<table><td><table><td>1</table>2<td>3", "table(td(table(td(1))2)td(3))"),
        ("<div><table><td>1</div>2</table></div>3", "div(table(td(12)))3"),
        ("<select><option>1<option>2</select>", "select(option(1)option(2))"),
        ("<head><title>1<body>2</body>3", "head(title(1))body(23)"),
        ("<h1>1</h2>2<h3>3<h4>4", "h1(1)2h3(3)h4(4)"),
        ("<svg class='i'/>1<x-y />2<a href=/b/>3</a>", "svg()1x-y()2a(3)"),
        ("<nav><button>1</nav>2</button></nav>3", "nav(button(1))23"),
        ("<b><div>1</b>2</div>3", "b(div(12)3)"),
        (
            "1</p>2<img src='>'>3<script>'<p>'</script><!--<p>-->4<p class='cut",
            "1p()2img()34",
        ),
    ],
)
def test_parses_implied_unmatched_and_self_closing_tags(markup, expected):
    assert shape(markup) == expected


def test_parser_balances_random_markup_and_preserves_visible_text():
    rng = random.Random(3)
    fragments = [
        fragment
        for fragment in HTML_FRAGMENTS
        if "template" not in fragment and "&" not in fragment
    ]
    fragments += [
        "<p>",
        "</p>",
        "<li>",
        "<td>",
        "<table>",
        "</table>",
        "</a>",
        "<div>",
        "</div>",
    ]
    for _ in range(20_000):
        markup = "".join(rng.choices(fragments, k=rng.randrange(16)))
        page, open_elements = parse_html(markup), [0]
        for step in page.steps:
            if isinstance(step, tuple):
                assert step[0] == open_elements[-1]
            elif step > 0:
                open_elements.append(step)
            else:
                assert open_elements.pop() == ~step
        text = "".join(block.text for block in page.blocks([False] * len(page.names)))
        assert not open_elements
        assert "".join(text.split()) == "".join(
            values.parse_page(markup)[0].split()
        ), markup


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b></i>",
        "<b><div></b>",
        "<ul><li>",
        "<nav>x</nav>y",
        "<a>x",
        "&#1",
        "1",
    ],
)
def test_tag_matching_takes_linear_time(piece):
    def measure_runtime(count):
        start_time = time.process_time()
        page = parse_html("<p>&#" + piece * count + "</table></li></span>" * count)
        list(page.blocks([False] * len(page.names)))
        return time.process_time() - start_time

    assert min(measure_runtime(32_000) for _ in range(2)) < 30 * measure_runtime(4_000)


PAGES_WITH_MAIN_TEXT = [
    f'<div class="page sidebar-left"><main>{PARAGRAPH}</main></div>',
    f'<div class="site menu-closed"><article>{PARAGRAPH}</article></div>',
    f'<main><div class="consent-form">{PARAGRAPH}</div></main>',
    f'<main><svg class="i"/>{PARAGRAPH}</main>',
    f"<form><label>Name<input></form><main>{PARAGRAPH}</main>",
    f"<nav><button>Menu</nav><main>{PARAGRAPH}</main>",
    f'<div class="page sidebar-left">{PARAGRAPH}</div>',
    f'<div class="page sidebar-left">{PARAGRAPH}</div><footer>{COOKIE_NOTICE * 5}</footer>',
    f"<div class=menu-closed><article>{PARAGRAPH}</article></div><aside>{COOKIE_NOTICE * 5}</aside>",
    f"<div id=menu-page><article>{PARAGRAPH}</article></div><ul id=consent>{COOKIE_NOTICE * 3}</ul>{LINKS}",
    f"<div class='menu-open'><div id=sidebar>{COOKIE_NOTICE}</div>{PARAGRAPH}"
    f"<div class=cookies>{COOKIE_NOTICE}</div></div>",
    f"<main>{PARAGRAPH}<p hidden>Stuffing</p><div style='DISPLAY: none'>More of it</div></main>",
    f"<body style='display:none'><div class='wide hidden'>{PARAGRAPH}</div>",
    f"<nav>{LINKS}{PARAGRAPH}",
    f"<aside><main>{PARAGRAPH}</main></aside>{COOKIE_NOTICE}",
    f"<label>Search<input><button>Go<div>{PARAGRAPH}</div>",
    f"<head><title>Never closed<body><a name=top>{PARAGRAPH}",
    f"<svg><path d='M0 0'>{PARAGRAPH}",
    f"<table><tr><td class=menu>{COOKIE_NOTICE}<td>{PARAGRAPH}</table>",
    f"<article>{PARAGRAPH}<aside>{COOKIE_NOTICE}{COOKIE_NOTICE}</aside></article>",
    f"<template><main>{COOKIE_NOTICE}</main></template>{PARAGRAPH}",
    "<div class=footer>" + "<div>" * 300 + COOKIE_NOTICE + "</div>" * 301 + PARAGRAPH,
    f"<header><a href=/>Home</a><div>{PARAGRAPH}</div>",
    f"<div>{PARAGRAPH}</div><main>...</main>",
    f"<main><article>{PARAGRAPH}</article><section id=comments><h2>Replies</h2>{COOKIE_NOTICE * 4}</section>",
    f"<article>{PARAGRAPH}</article><ol class=comment-list>{f'<li><article>{COOKIE_NOTICE}</article>' * 4}</ol>",
    f"<article class='post comments-open tag-ads'>{PARAGRAPH}</article><div id=comments>{COOKIE_NOTICE * 5}</div>",
    f"<div id=left-sidebar>{COOKIE_NOTICE}</div><div>{PARAGRAPH}</div><div class=SITE_FOOTER>{COOKIE_NOTICE}</div>",
    f"<div class=commentary>{PARAGRAPH}</div><div id=gdprCookieBar>{COOKIE_NOTICE}</div>",
    f"<div role=banner>{COOKIE_NOTICE}</div><div>{PARAGRAPH}</div><div ROLE='complementary'>{COOKIE_NOTICE * 3}</div>",
    f"<div>{COOKIE_NOTICE}</div><div role=main>{PARAGRAPH}</div>",
    f"<main>{PARAGRAPH}<div class=ad>{COOKIE_NOTICE}</div><p class=newsletter>Subscribe</p></main>",
    f"<p>{PROSE[:7]}<span style='display:none'>filler</span>{PROSE[7:]}</p>",
    f"<article>{PARAGRAPH}<p>Copyright 2025 Someone<p>Copyright Someone Else</article>",
    f"<div class='x4ad kAdXq'>{PARAGRAPH}</div><div class=SideBar2>{COOKIE_NOTICE}</div>{LINKS}<aside>{COOKIE_NOTICE}",
    f"<p>{' | '.join(['<a href=/>순훌</a>'] * 9)}</p>{PARAGRAPH}",
]
PAGES_WITHOUT_MAIN_TEXT = [
    f"<div class=cookie-bar>{COOKIE_NOTICE}</div>{LINKS}",
    f"<aside>{PARAGRAPH}</aside>",
    f"<footer><article>{PARAGRAPH}</article></footer>",
    f"<a href='/'><div>{PARAGRAPH}</div></a>",
]


def test_removes_only_boilerplate_despite_wrappers_and_malformed_tags(spark):
    expected = dict.fromkeys(PAGES_WITH_MAIN_TEXT, PROSE) | dict.fromkeys(
        PAGES_WITHOUT_MAIN_TEXT, ""
    )
    pages_df = table(spark, "html string", zip(expected))
    assert dict(pages_df.select("html", main_text("html")).collect()) == expected


def test_keeps_short_blocks_adjacent_to_prose(spark):
    chinese_text = "港务局周一开放了新船闸，工程历时四年，其间经历了两次洪水。"
    copyright_prose = "Copyright law changed in March, and the harbour museum had to close its archive."
    expected = {
        f"<div><h1>a</h1><h2>b</h2>{PARAGRAPH}<ul><li>c<li>d</ul></div><div>e</div>": f"a|b|{PROSE}|c|d",
        f"<div>{PARAGRAPH}<table><tr><td>1<td>2<tr><td>3</table>{PARAGRAPH}</div>": f"{PROSE}|1|2|3|{PROSE}",
        f"<table><tr><td>{PARAGRAPH}<p>End<td><p>Beside<p>it</table>": f"{PROSE}|End",
        f"<main><h1>a</h1>{f'<div class=menu-item>{PARAGRAPH}</div>' * 3}</main>": "a"
        + f"|{PROSE}" * 3,
        f"<div><p>{chinese_text}</div><div>首页</div>": chinese_text,
        f"<p>{copyright_prose}": copyright_prose,
    }
    pages_df = table(spark, "html string", zip(expected))
    actual = pages_df.select("html", main_text("html")).collect()
    assert {page: text.replace("\n", "|") for page, text in actual} == expected


def test_main_text_selection_takes_linear_time(spark):
    def measure_runtime(count):
        page_df = table(
            spark,
            "html string",
            [(f"<div>{PARAGRAPH}<p>End</div><p class=ad>x</p>" * count,)],
        )
        start_time = time.perf_counter()
        assert page_df.select(main_text("html")).collect()[0][0].count("End") == count
        return time.perf_counter() - start_time

    assert 20 * max(measure_runtime(2_500) for _ in range(2)) > measure_runtime(20_000)


def test_classifies_every_block(spark):
    page = f"<nav>Menu</nav><h1>Title</h1>{PARAGRAPH}<p><a href=/>More</a><p>Thanks<p>© Someone"
    actual = (
        table(spark, "html string", [(page,), (None,)])
        .select(classify_blocks("html"))
        .collect()
    )
    assert [blocks for (blocks,) in actual] == [
        [
            (1, "Menu", "furniture"),
            (2, "Title", "kept"),
            (3, PROSE, "kept"),
            (4, "More", "links"),
            (5, "Thanks", "stray"),
            (6, "© Someone", "notice"),
        ],
        [],
    ]


def test_kept_layout_blocks_match_main_text(spark, medium_dir):
    blocks_by_page = group_by(
        collect_records(layout_text_blocks(spark, medium_dir)), "page_id"
    )
    for page in collect_records(layout_main_text(spark, medium_dir)):
        blocks = blocks_by_page[page["page_id"]]
        assert [row["block_no"] for row in blocks] == list(range(1, len(blocks) + 1))
        assert (
            "\n".join(row["text"] for row in blocks if row["verdict"] == "kept")
            == page["text"]
        )
