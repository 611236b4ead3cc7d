"""Small input tables of edge-case rows.

All URLs, credentials, pages and corrupted files are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from itertools import cycle

# 02:30 on this date falls in the DST gap of the test session's time zone.
START = datetime(2025, 3, 9, 2, 30, 0, 750_000)

URLS = [
    "http://10.0.0.1/x",
    "http://10.0.0.1",
    "http://999.1.1.1/",
    "https://a.example.com",
    "https://a.example.com/",
    "https://a.test:8080/x",
    "https://a.test:443/x",
    "https://a.test:8/",
    "https://b.test:8080?x",
    "http://h.test/run.EXE?x=1",
    "http://h.test/sshd/",
    "HTTPS://UP.Co.Test./Login;p=1/SignIn;q?x#y",
    "https://user:pw@x@shop.co.test/p",
    "https://h_o.test/a b",
    "https://한글.가람.test/길/🔒٣",
    "http://[2001:db8::1]:8080/x",
    "http://[unclosed/x",
    "https://site.any.zone.test/?",
    "https://any.zone.test/#",
    "https://zone.test/?#top",
    "https://www.town.zone.test/?a=1&amp;b=2&copy=3",
    "https://x.deep.mid.wild.test/",
    "https://one.hosted.example/passwordbank",
    "https://two.hosted.example/securelogin-login",
    "http://intranet/",
    "http://a.b.unknown/",
    "http://",
    "http:///path",
    "//bare.test/x",
    "noscheme.test/x",
    "mailto:someone@mail.test",
    "ftp://files.test/",
    " \xa0https://padded.test\u3000",
    "https://tab\t.test/li\nne",
    "https://long.test/" + "é/" * 3000,
    "",
]

PAGES = [
    None,
    "",
    "<p> \xa0</p>",
    "pass<b>word</b> Ab, c AB",
    "<FORM ACTION='/q'><Input\n/><input-box><abbr>x</abbr><A>Log&#105;n</a></form><iframe src=x>",
    '<a title="a > b" data-x=\'<form>\'>link text</a> 3 < 5 and 7 > 2 <3 <a ="x>y">',
    "<!-- <form> display : NONE --><script>var s = '<input></scripts>';</script>비밀번호 확인",
    "<script async SRC=https://c.test/a.js></script><script src='HTTP://c.test'></script >"
    "<script src=//c></script>"
    '<script data-src="http://c"></script><script title="src=http://c" src></script>'
    '<script/src="http://c">x',
    "<template><a>in</a><template>deep</template>still</template>"
    "out</template>after<template>never",
    "&amp;lt; &notit; &notin; &#128; &#0; &#xD800; &#x1F512; &#99999999999; &bogus; "
    "&copy 2025&nbsp;",
    "<!DOCTYPE html><?xml v?><!--->one<!-- a --!>two</>three</ x>four\r\nfive<style>p{}</style>",
    "cut off <input type='text",
    "cut off <!-- comment <a>",
    "before <script>never closed <a> <style>x</style>",
    "İSTANBUL ΟΔΟΣ e\u0301te\u0301 𐐀𐐁 ａｂ x_y 12 ½½ a-b <> <>>",
    "<p>" + "long words here " * 7000 + "tail</p>",
    '<img src="data:' + "A" * 200_000 + '">after the image',
    " " * 100_001 + "late words",
]

METADATA = [
    None,
    "",
    "[]",
    "null",
    '{"url": "https://a.example.com/", "label": 1',
    '{"label": 1} trailing',
    '{"label": 1}]',
    '{"label": 1},{"label": 0}',
    "{'label': 1}",
    '{"label": NaN}',
    "{}",
    ' {"url": "https:\\/\\/a.example.com\\u002f", "note": "no \\"label\\": here", '
    '"nested": {"label": 1}}\n',
    '{"url": "http://intranet/", "Label": 1, "status": 200.0, "is_https": "true", "domain": 7}',
    '{"url": "unlisted", "final_url": "http://intranet/", "status": 4294967296, '
    '"fetched_at": "2025-02-30 00:00:00"}',
    '{"url": 1, "url": "https://last.test/", "label": 0, "label": "1", '
    '"fetched_at": "2025-03-09T02:30:00"}',
    '{"url": "# comment", "domain": "", "status": "200", "fetched_at": "2025-3-9 2:30:00"}',
    '{"label": 1e400}',
    *(
        json.dumps(
            {
                "url": URLS[i],
                "label": label,
                "is_https": i % 2 == 0,
                "status": 200,
                "fetched_at": "2025-03-09 02:50:00",
            }
        )
        for i, label in enumerate(
            [
                0,
                -1,
                1.9,
                -1.9,
                True,
                False,
                " +1 ",
                "1.0",
                "x",
                "",
                None,
                [1],
                {"a": 1},
                2**31,
                "true",
            ]
        )
    ),
]


def _timestamp_at(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


def _quote_csv_field(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'


def _build_file_rows(
    file_order: int, constants: tuple, lines: list[str]
) -> list[tuple]:
    """Build one row per line, in reverse order and with non-consecutive line numbers."""
    return [(file_order, 7 * i + 3, *constants, line) for i, line in enumerate(lines)][
        ::-1
    ]


def _feed_lines():
    return [
        *_build_file_rows(
            5,
            ("first", "text"),
            ["# header", "", *URLS, URLS[4] + " # note", *[URLS[23]] * 30],
        ),
        *_build_file_rows(
            2,
            ("reports", "csv"),
            [
                "Url,note,URL\r",
                *(
                    f'{i},"a,""b""\nc",{_quote_csv_field(url)}'
                    for i, url in enumerate(URLS)
                ),
                "x",
            ],
        ),
        *_build_file_rows(
            9,
            ("reports", "csv"),
            [
                "https://header.test/,2",
                "https://c.test/1, https://c.test/2",
                "",
                ",",
                "c.test/1",
            ],
        ),
        *_build_file_rows(10**12, ("silent", "other"), ["nothing here"]),
    ]


def _ranking_lines():
    return [
        *_build_file_rows(
            1,
            (),
            [" 1 , shop.co.test", "2,WWW.Shop.co.test", '3,"quoted.test"', "4,", "5"],
        ),
        *_build_file_rows(
            2,
            (),
            [
                "site,rank,domain,domain",
                "s.test,1,hosted.example,x.test",
                "s.test,2",
                ",,\xa0pad.test ",
            ],
        ),
        *_build_file_rows(3, (), ["rank,site", "1,a.example.com", "2,/"]),
        *_build_file_rows(4, (), ["host,Domain", "first.test,second.test"]),
    ]


def _url_lists():
    return [
        *_build_file_rows(1, ("benign",), ["# comment", " ", *URLS[:28], URLS[4]]),
        *_build_file_rows(2, ("phish",), [*URLS[20:], URLS[4], "not a url"]),
        *_build_file_rows(3, ("other",), ["https://other.test/#kept"]),
    ]


def _url_probes():
    responses = [
        (200, "TEXT/HTML; x", None, 500, None),
        (None, None, "Timeout", 399, None),
        (399, "application/xhtml+xml", None, None, None),
        (400, "text/html", None, None, None),
        (200, "text/plain", None, None, None),
        (200, None, None, 200, None),
        (200, "Image/" + "🔒" * 50, None, None, None),
        (None, "text/html", "Timeout", 400, None),
        (None, None, "Timeout", None, "SSLError"),
        (None, None, None, None, None),
        (204, "text/html", None, None, None),
    ]
    probes = [
        (i, i % 2, i + 1, url, i % 3 - 1, _timestamp_at(i), *response)
        for i, (url, response) in enumerate(zip(URLS, cycle(responses)))
    ]
    return probes + [
        (
            100 + run,
            run,
            1,
            "https://again.test/",
            run % 2,
            _timestamp_at(run),
            *responses[0],
        )
        for run in (2, 3, 4)
    ]


def _render_attempts():
    rows = [
        (1000 + i, 1, _timestamp_at(i), 200, None, page) for i, page in enumerate(PAGES)
    ]
    retry_histories = [
        (True,),
        (False, True),
        (False, False),
        (True, True),
        (False, False, True),
        (),
        (True, False),
    ]
    for probe_id, history in zip(range(len(URLS)), cycle(retry_histories)):
        for attempt, succeeded in enumerate(history, 1):
            page = PAGES[1 + (probe_id + attempt) % 14] if succeeded else None
            rows.append(
                (
                    probe_id,
                    attempt,
                    _timestamp_at(probe_id - attempt),
                    404 if probe_id % 2 else None,
                    f"Error: try {attempt}",
                    page,
                )
            )
    rows += [
        (100 + run, 1, _timestamp_at(minutes), 200, None, f"run {run}")
        for run, minutes in ((2, 5), (3, 9), (4, 7))
    ]
    return [
        *rows,
        *rows[::3],
        (2000, 3, START, None, None, "late"),
        (2001, 0, START, None, None, "early"),
    ]


def _fetch_log():
    paths = [
        "s/p1/page.html",
        None,
        "",
        "s\\gone\\page.html",
        "page.html",
        None,
        "s//page.html",
    ]
    errors = [
        None,
        "",
        "not_http",
        "precheck:head_404",
        "Timeout: a:\nb",
        "precheck:",
        ": odd",
        "Precheck:x",
    ]
    domains = ["hot.test", "hot.test", "", None, "Hot.test"]
    labels = [0, 1, -1, None, 1, 1]
    prechecks = ["ok", "fail", "ok", None]
    rows = [
        (
            i % 2,
            URLS[i % 20],
            label,
            path,
            domain,
            i % 3 == 0,
            None,
            i % 4 or None,
            _timestamp_at(i % 9 * 400) if i % 11 else None,
            i,
            error,
            i % 13 or None,
            precheck,
        )
        for i, path, error, domain, label, precheck in zip(
            range(45), *map(cycle, (paths, errors, domains, labels, prechecks))
        )
    ]
    timestamp_ties = [
        (run, "https://tie.test/", 1, path, "", True, 200, 1, START, 1, error, 1, "ok")
        for run, path, error in ((1, "s/p2/x", None), (2, None, None), (2, "", ""))
    ]
    return [*rows, *rows[::4], *timestamp_ties]


def _sample_files():
    rows = [
        ("lonely", "shot.png", START, None),
        ("cased", "Page.html", START, "x"),
        ("cased", "page.meta.json", START, "{}"),
    ]
    for i, (metadata, page) in enumerate(zip(METADATA, cycle(PAGES[1:15]))):
        rows += [
            (f"p{2 * i}", "page.meta.json", _timestamp_at(i % 3), metadata),
            (f"p{2 * i}", "page.html", _timestamp_at(1), page),
        ]
    return [
        *rows,
        ("p40", "notes.txt", _timestamp_at(900), "later"),
        ("unread", "page.html", START, None),
        ("unread", "page.meta.json", START, "{"),
    ]


def _collected_pages():
    domains = [
        "hot.test",
        None,
        "hot.test",
        "",
        "__NA__",
        "hot.test",
        *(f"d{i}.test" for i in range(13)),
    ]
    final_urls = [
        None,
        "",
        "https://landing.test/",
        None,
        "https://a.example.com:1/other",
    ]
    columns = zip(
        range(50), cycle([*URLS, None]), cycle(final_urls), cycle(domains), cycle(PAGES)
    )
    return [
        (
            f"p{i}",
            url,
            final_url,
            domain,
            (True, False, None)[i % 3],
            200 if i % 4 else None,
            _timestamp_at(i - 20).replace(microsecond=0) if i % 7 else None,
            page,
        )
        for i, url, final_url, domain, page in columns
    ]


def _page_labels():
    label_lists = [[0], [1], [1, 1], [0], [0, 1], [1], [0, None, 2], [], [0], [-1], [1]]
    rows = [
        (f"p{i}", label)
        for i, labels in zip(range(50), cycle(label_lists))
        for label in labels
    ]
    return [*rows, ("P1", 0), ("p1 ", 0), ("gone", None), *[("p1", 1)] * 30]


def _model_scores():
    scores = [
        0.05,
        0.15,
        0.15,
        0.3,
        0.35,
        0.7,
        0.7,
        0.95,
        1.0,
        0.0,
        -0.0,
        0.149999999,
        None,
        float("nan"),
        7.5,
        -2.0,
        float("inf"),
    ]
    rows = [
        (
            f"p{i}",
            "ties",
            ("val", "test", "Test")[i % 3],
            (0, 1, 1, 0, 1, None, -1)[i % 7],
            score,
        )
        for i, score in zip(range(150), cycle(scores))
    ]
    rows += [
        (f"p{i}", "even", ("val", "test")[i % 2], int(i % 20 > 9), i / 80)
        for i in range(80)
    ]
    rows += [
        (f"p{i}", "constant", ("val", "test")[i % 2], int(i % 3 == 0), 0.5)
        for i in range(12)
    ]
    rows += [(f"p{i}", "no_phish", ("val", "test")[i % 2], 0, i / 10) for i in range(6)]
    rows += [(f"p{i}", "no_benign", "test", 1, i / 4) for i in range(4)]
    return [
        *rows,
        *rows[:9],
        ("p0", "val_only", "val", 1, 0.2),
        ("p0", "unusable", "test", None, 0.2),
    ]


def build_bundle_row(
    name: str, threshold: float, features: list[tuple], trees: list
) -> tuple:
    """Build a `model_bundles` row with the trees flattened into an unsorted node list.

    Each tree is a leaf value or a `(feature, split_at, left, right)` tuple.
    """

    def flatten_tree(tree_no, tree, node_id):
        if not isinstance(tree, tuple):
            return [(tree_no, node_id, None, None, None, None, tree)]
        feature, split_at, left, right = tree
        children = flatten_tree(tree_no, left, 3 * node_id + 2) + flatten_tree(
            tree_no, right, 3 * node_id + 1
        )
        return [
            *children,
            (
                tree_no,
                node_id,
                feature,
                split_at,
                3 * node_id + 2,
                3 * node_id + 1,
                None,
            ),
        ]

    return (
        name,
        threshold,
        features,
        [
            node
            for i, tree in enumerate(trees)
            for node in flatten_tree(9 - 2 * i, tree, 0)
        ],
    )


def _model_bundles():
    url_features = [
        ("url_len", 2.0, None, None),
        ("num_dots", 0.0, None, None),
        ("has_at", None, None, None),
    ]
    url_tree = (
        "url_len",
        10.0,
        ("num_dots", 1.0, -1.0, ("url_len", 8.0, 0.25, 2.0)),
        ("url_len", 4.0, 9.0, 0.5),
    )
    mixed_features = [
        ("tfidf_1", None, "ab ab", 2.0),
        ("status", 100.0, None, None),
        ("tfidf_0", None, "cut", 1.5),
        ("tfidf_2", None, "ab", 1.0),
        ("text_len", 1.0, None, None),
    ]
    mixed_tree = (
        "tfidf_0",
        0.0,
        ("status", 1.0, ("tfidf_1", 0.5, -0.5, 1.5), ("text_len", 7.0, -1.0, 0.75)),
        1.0,
    )
    return [
        build_bundle_row("url", 0.5, url_features, [url_tree, -0.5]),
        build_bundle_row(
            "mixed", 0.4, mixed_features, [mixed_tree, ("text_len", 20.0, -0.25, 0.25)]
        ),
        build_bundle_row("needs_more", 0.5, [("page_rank", 1.0, None, None)], [0.5]),
    ]


EDGE_CASE_TABLES = {
    "feed_lines": _feed_lines(),
    "ranking_lines": _ranking_lines(),
    "layout_pages": [
        (1, None, None),
        (2, "", "<nav><a>Only a menu</a></nav>"),
        (3, "https://a.test/", "<main><p>Sign in</main><div class=cookie-bar>Accept"),
    ],
    "suffix_rules": [
        *(
            (rule, "public")
            for rule in (
                "test",
                "example",
                "com",
                "co.test",
                "*.zone.test",
                "!town.zone.test",
                "deep.*.wild.test",
                "가람.test",
            )
        ),
        ("hosted.example", "private"),
    ],
    "url_lists": _url_lists(),
    "url_probes": _url_probes(),
    "render_attempts": _render_attempts(),
    "fetch_log": _fetch_log(),
    "sample_files": _sample_files(),
    "collected_pages": _collected_pages(),
    "page_labels": _page_labels(),
    "model_scores": _model_scores(),
    "model_bundles": _model_bundles(),
}
