"""Test that each query matches its SQL definition on every column the SQL selects."""

import random

import duckdb
import pytest

from lurescope.llm import queries, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, collect_records

FRAGMENTS = [
    *[
        "a ",
        "a ",
        "b ",
        "a b c d e ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#",
        "<é>",
        "😀",
        "-",
        "K",
    ],
    *["CC", " BY", "cc by ", "general public ", "License", "all\nrights, reserved"],
]


@pytest.fixture(scope="module")
def spliced_dir(spark, tmp_path_factory):
    """Write texts built from random edge-case fragments and pages near the revisit size limit."""
    corpus_dir = tmp_path_factory.mktemp("spliced")
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)]
    pages = [None, "", "", "é" * 49 + "x", "é" * 50, "\r\n\r\nWARC/1.1\r\n" * 20] * 3
    texts, urls = texts + EDGE_CASE_TEXTS[:-1], [None, "", "https://é.test/ x"]
    tables = {
        "documents": [(i, text, None, None, None) for i, text in enumerate(texts)],
        "benchmark": list(enumerate(texts[::50])),
        "pages": [(-i, urls[i % 3], html) for i, html in enumerate(pages)],
    }
    return write_corpus(corpus_dir, **tables)


@pytest.mark.parametrize("data", ["small_dir", "spliced_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.host_rule_verdicts, "text_rule_counts"),
        (queries.archive_round_trip, "archived_payloads"),
        (queries.license_notices, "exact_license_phrases"),
        (queries.benchmark_matches, "best_matching_documents"),
        (queries.phrase_collocations, "firmest_phrases"),
    ],
)
def test_query_matches_its_sql(spark, request, data, query, statement):
    corpus_dir = request.getfixturevalue(data)
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql.load_sql(statement))
    actual = query(spark, corpus_dir)
    assert actual.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(
        collect_records(actual.select(expected.columns)),
        [dict(zip(expected.columns, row)) for row in expected.fetchall()],
    )
