"""Test template deduction on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from lurescope.llm import queries
from lurescope.llm.tables import SCHEMAS
from lurescope.llm.templates import deduction
from lurescope.llm.templates.deduction import deduce_templates, extract_main_text
from lurescope.llm.templates.slots import (
    INCONSISTENT,
    Entry,
    Overlay,
    hash_arrangements,
)
from lurescope.llm.templates.tokens import Kind, TokenPage
from lurescope.operators.joins import BROADCAST_LIMIT_SETTING
from tests.brute_force import Tables
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import setting, table

BLURB, PLEA, QUOTE = (prose(random.Random(seed), 25) for seed in range(3))


def boxes(draw, title, body):
    """Render a page with opaque class names, in-article boilerplate and comments that may outweigh the article."""
    comments = "".join(
        f"<div class=k><b>{prose(draw, 1)}</b><p>{prose(draw, 60)}</p><div>Answer</div></div>"
        for _ in range(draw.randrange(6))
    )
    return (
        f"<body class=p{draw.random()}><div class=q>{BLURB}</div>"
        f"<div class=r>{prose(draw, 12)}</div>"
        f"<div class='s-{draw.randrange(99)} t{title[0]}'><h1>{title}</h1>{body}<p>{PLEA}</p>"
        f"<div class=u>Posted by {prose(draw, 2)}</div>{comments}</div>"
    )


def cells(draw, title, body):
    """Render a table layout with no classes or IDs and a per-page teaser beside the article."""
    return (
        f"<table><tr><td>{BLURB}<tr><td><a href=/>Home</a><td><h2>{title}</h2>{body}"
        f"<td><p>{prose(draw, 15)}</table>"
    )


def flat(draw, title, body):
    return (
        f"<p>{BLURB}<hr><h1>{title}</h1>{body}<hr><address>© {prose(draw, 5)}</address>"
    )


def semantic(draw, title, body):
    """Render semantic markup wrapped in a form and a div with a misleading class name."""
    noise = "".join(
        f"<{tag}><p>{prose(draw, 200 if 'comments' in tag else 20)}</{tag.split()[0]}>"
        for tag in (
            "header",
            "aside",
            "div class=ad",
            "form",
            "section id=comments",
            "footer",
        )
    )
    article = f"<article><header><h1>{title}</h1></header>{body}<aside>{PLEA}</aside></article>"
    return f"<form><div class='sidebar-left'>{article}{noise}</div></form>"


def generate_site_pages(layouts, n_pages, seed=0):
    """Generate pages as `(url, html, text)`. A third of the articles quote the same passage."""
    rng, pages = random.Random(seed), []
    for i in range(n_pages):
        blocks = [prose(rng, rng.choice([1, 30, 90])) for _ in range(rng.randint(1, 6))]
        blocks += [QUOTE, "1 < 2 & 'é'"] * (i % 3 == 0)
        title = prose(rng, 4)
        html_blocks = (
            html.escape(block).replace(" ", "  <i></i>", 1) for block in blocks
        )
        body = "".join(f"<p>\n {block}</p>" for block in html_blocks)
        url = f"https://{'-'.join(layout.__name__ for layout in layouts)}.test/{i}"
        page = layouts[i % len(layouts)](rng, title, body)
        pages.append((url, page, "\n\n".join([title, *blocks])))
    return pages


def create_pages_df(spark, pages):
    return table(
        spark, SCHEMAS["pages"], [(i, *page[:2]) for i, page in enumerate(pages)]
    )


def texts(df):
    return [row.text for row in sorted(df.collect())]


SITES = [[boxes], [cells], [flat], [semantic], [boxes, cells]]
PAGES = [page for layouts in SITES for page in generate_site_pages(layouts, 40)]


@pytest.fixture(scope="module")
def templates(spark):
    return deduce_templates(create_pages_df(spark, PAGES))


def test_equivalence_classes_group_tokens_by_occurrence_vector(templates):
    """Only the paragraph class is invalid: one paragraph holds `PLEA`, from the page-level class."""
    counts = [TokenPage(page).counts() for _, page, _ in PAGES[:40]]
    tokens_by_vector = defaultdict(set)
    actual = defaultdict(set)
    for token in set().union(*counts):
        tokens_by_vector[tuple(page[token] for page in counts)].add(token)
    expected = [
        {token for token, _ in members}
        for vector, members in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 4 and max(kind for _, kind in members) >= Kind.TAG
    ]
    first_page = TokenPage(PAGES[0][1])
    expected.remove({first_page.roles[first_page.page.names.index("p")]})
    (host,) = templates.where("host = 'boxes.test'").collect()
    for entry in host.template:
        actual[entry.class_id].add(entry.token)
    assert host.n_pages == 40
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_equivalence_class_requires_consistent_order_and_nesting():
    def get_arrangement_hashes(markup, **classes):
        page = TokenPage(markup)
        template = {
            role: Entry(class_id, False)
            for class_id, names in enumerate(classes.values())
            for role, name in zip(page.roles, page.page.names)
            if name in names.split()
        }
        return dict(zip(classes, map(hash_arrangements(page, template).get, range(9))))

    once, twice, swapped, mixed = (
        get_arrangement_hashes(markup, pair="b i")["pair"]
        for markup in ("<b/><i/>", "<b/><i/><b/><i/>", "<i/><b/>", "<b/><i/><i/><b/>")
    )
    assert once == twice != swapped != mixed == INCONSISTENT
    nested, sequential, interleaved = (
        get_arrangement_hashes(markup, outer="s u", pair="b i")["pair"]
        for markup in ("<s/><b/><i/><u/>", "<s/><u/><b/><i/>", "<s/><b/><u/><i/>")
    )
    assert INCONSISTENT != nested != sequential != interleaved == INCONSISTENT


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post comments-open'>{body}</article><div id=comments>{noise}</div>",
        "<div><h1>Site</h1></div><article class='post share-enabled tag-ads'>{body}</article>",
        "<div><h1>Site</h1></div><div class='content sidebar-right'>{body}</div>",
        "<h1>Site</h1><form><div><a href=/>Home</a></div><div>{body}</div></form>",
        "<div class='content sidebar-right'>{body}</div><ol class=commentList>{noise}</ol>",
        "<div class=x4ad><h1>Site</h1>{body}</div><div id=pageFooter>{noise}</div>",
        "<div><h1>Site</h1>{body}</div><div role=complementary>{noise}</div>",
    ],
)
def test_extracts_article_despite_misleading_names_and_long_comments(layout):
    page = layout.format(body=f"<p>{QUOTE}<p>{BLURB}", noise=f"<p>{PLEA}" * 6)
    blocks = Overlay(TokenPage(page), {}).main_blocks()
    assert [block for block in blocks if block != "Site"] == [QUOTE, BLURB]


def test_exact_extraction_of_all_articles_requires_templates(spark, templates):
    pages = create_pages_df(spark, PAGES)
    expected = [text for *_, text in PAGES]
    assert texts(extract_main_text(pages, templates)) == expected
    baseline = texts(extract_main_text(pages, templates.limit(0)))
    assert baseline[120:160] == expected[120:160]
    assert all(
        article in text != article
        for text, article in zip(baseline[80:120], expected[80:120])
    )


def test_stored_templates_apply_to_new_pages_with_salted_join(
    spark, templates, monkeypatch
):
    new_pages = [
        page for layouts in SITES for page in generate_site_pages(layouts, 6, seed=1)
    ]
    monkeypatch.setattr(deduction, "PAGES_PER_LANE", 10)
    with setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        actual = texts(extract_main_text(create_pages_df(spark, new_pages), templates))
    assert actual == [text for *_, text in new_pages]


def test_extraction_handles_edge_cases(spark):
    long_text = prose(random.Random(5), 60_000)
    duplicate_html = f"<nav>Menu</nav><article><h1>Title</h1><blockquote>{QUOTE}</blockquote></article>"
    page_format = "<nav>Menu</nav><article><h1>{0}</h1><p>{0}!</p></article>"
    titles = [prose(random.Random(seed), 30) for seed in range(10, 16)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "https://a.test/", "<nav>Only a menu</nav><script>'<p>'</script>", ""),
        (3, "no url", "plain &lt;text&gt;&#x1F600; <p class='cut", "plain <text>😀"),
        (4, "https://a.test/", "<div>" * 3000 + long_text, long_text),
        (5, None, "<div id=a>left</div><div id=b>tied</div>", "left\n\ntied"),
        *[(6, "https://copies.test/", duplicate_html, f"Title\n\n{QUOTE}")] * 5,
        *[(7, "https://some-copies.test/", duplicate_html, f"Title\n\n{QUOTE}")] * 4,
        *(
            (8, "//SOME-copies.test", page_format.format(title), f"{title}\n\n{title}!")
            for title in titles
        ),
    ]
    pages = with_conflicting_columns(
        table(spark, SCHEMAS["pages"], [case[:3] for case in cases])
    )
    actual = Counter(map(tuple, extract_main_text(pages).collect()))
    assert actual == Counter((i, url, text) for i, url, _, text in cases)
    assert extract_main_text(table(spark, SCHEMAS["pages"], [])).collect() == []


def test_query_returns_text_blocks_of_each_article_element(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, text_blocks))

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in Tables(medium_dir).pages
    ]
    actual = queries.template_main_text(spark, medium_dir)
    assert actual.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(actual.collect()) == sorted((*page, len(page[-1])) for page in pages)
