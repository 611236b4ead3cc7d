"""Test beta priors, host rules and the hierarchical quality classifier."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurescope.llm import queries
from lurescope.llm.quality import shrinkage
from lurescope.llm.quality.classifier import classify_quality, drop_low_quality
from lurescope.llm.quality.host_rules import apply_host_rules, compute_text_statistics
from tests.brute_force import Tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_records, table

GROUPS_SCHEMA = "n bigint, total bigint, squares bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fit_prior_recovers_simulated_host_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 80, 5000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist()
    prior = shrinkage.fit_prior(
        table(spark, GROUPS_SCHEMA, zip(sizes.tolist(), failures, failures))
    )
    assert tuple(prior.first()) == pytest.approx((0.2, 15), rel=0.08)


@pytest.mark.parametrize(
    "groups", [[(9, 3, 3)], [(1, 0, 0), (1, 1, 1)], [(4, 0, 0)] * 3]
)
def test_indistinguishable_groups_are_pooled(spark, groups):
    prior = shrinkage.fit_prior(table(spark, GROUPS_SCHEMA, groups)).first()
    assert prior.strength == shrinkage.MAX_STRENGTH


def test_blocks_spam_host_but_not_small_sample_host(spark):
    rng = random.Random(1)
    hosts = {f"good{i}": (28, 2) for i in range(20)} | {
        "Spam ": (10, 50),
        "tiny": (1, 2),
    }
    rows = [
        (host, generate_text(rng, 40))
        for host, counts in hosts.items()
        for generate_text, count in zip((prose, lambda *_: "too short"), counts)
        for _ in range(count)
    ]
    sources, texts = zip(*rows)
    actual = collect_records(apply_host_rules(documents(spark, texts, sources)))
    assert {row["host"] for row in actual if row["host_blocked"]} == {"spam"}
    assert all(
        row["kept"] == (row["n_words"] == 40 and row["host"] != "spam")
        for row in actual
    )
    rates = {row["host"]: row["host_failure_rate"] for row in actual}
    assert (
        2 / 30
        < rates["good0"]
        < 92 / len(rows)
        < rates["tiny"]
        < 0.5
        < rates["spam"]
        < 50 / 60
    )
    assert {row["host_worst_rule"] for row in actual} == {"too_short"}


def test_each_rule_enforces_its_threshold(spark):
    def generate_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    expected = {
        generate_distinct_words(9): ["too_short"],
        generate_distinct_words(10): [],
        f"a b c d e {generate_distinct_words(40)} a b c d e": [],
        f"a b c d e {generate_distinct_words(39)} a b c d e": ["repetitive"],
        generate_distinct_words(10) + "####": ["symbol_heavy"],
        generate_distinct_words(30) + "\nmenu" * 4: ["duplicate_lines"],
        generate_distinct_words(10) + "x" * 300: ["overlong_words"],
    }
    actual = collect_records(
        apply_host_rules(documents(spark, list(expected))).orderBy("doc_id")
    )
    assert [row["failed_rules"] for row in actual] == list(expected.values())


def test_rules_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1], "word " * 50_000]
    docs = documents(spark, texts, [None, " "] * 6, ids=[None, *[1] * 10])
    actual = collect_records(
        apply_host_rules(with_conflicting_columns(docs)).orderBy("n_words")
    )
    assert [row["kept"] for row in actual] == [False] * 9 + [True] * 2
    assert actual[8]["n_repeat_words"] == 50_000
    assert not any(row["host_blocked"] or row["host_failure_rate"] for row in actual)
    assert apply_host_rules(documents(spark, [])).collect() == []


def test_rule_plans_have_no_python_operators(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for df in (
        compute_text_statistics(docs, "doc_id", "text", "source"),
        apply_host_rules(docs),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in Tables(medium_dir).labels}
    predictions = collect_records(queries.quality_posteriors(spark, medium_dir))
    assert len(predictions) == len(Tables(medium_dir).documents)
    held_out = [row for row in predictions if row["held_out"]]
    for label in (0, 1):
        kept_flags = [
            row["kept"] for row in held_out if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(kept_flags) == pytest.approx(label, abs=0.1 - 0.08 * label)


def test_score_of_identical_text_depends_on_site_and_section(spark):
    rng, rows = random.Random(2), []
    sections = {(f"good{i}", path): (10, 1) for i in range(10) for path in ("a", "b")}
    sections |= {
        ("spam", "a"): (2, 40),
        ("spam", "new"): (0, 0),
        ("unknown", "a"): (0, 0),
    }
    sections |= {
        ("mixed", "blog"): (40, 1),
        ("mixed", "forum"): (3, 40),
        (None, "a"): (0, 0),
    }
    for section, counts in sections.items():
        for label, generate_text, count in zip((1, 0), (prose, junk), counts):
            rows += [(*section, generate_text(rng, 50), label) for _ in range(count)]
    unlabeled_text = prose(rng, 50)
    rows += [(*section, unlabeled_text, None) for section in sections]
    docs = table(
        spark,
        "doc_id bigint, site string, section string, text string, quality int",
        [(i, *row) for i, row in enumerate(rows)],
    )
    predictions = classify_quality(
        docs, docs.where("doc_id % 2 = 0"), "site", "section"
    )
    actual = {
        (row["site"], row["section"]): row
        for row in collect_records(
            predictions.join(docs.where("quality IS NULL"), "doc_id")
        )
    }
    for expected_order in (
        [("spam", "a"), ("spam", "new"), ("unknown", "a"), ("good0", "a")],
        [("mixed", "forum"), ("unknown", "a"), ("mixed", "blog")],
    ):
        assert (
            np.diff([actual[section]["score"] for section in expected_order]) > 0
        ).all()
    corpus_rate = np.mean([row[3] != 0 for row in rows])
    assert actual["unknown", "a"]["prior"] == pytest.approx(actual[None, "a"]["prior"])
    assert actual[None, "a"]["prior"] == pytest.approx(corpus_rate, abs=0.02)
    assert len({row["document_score"] for row in actual.values()}) == 1


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 1), (None, 0), (1, None), (7, 0)]])
def test_classifier_handles_edge_cases_with_missing_classes(spark, labels):
    n_docs = len(EDGE_CASE_TEXTS)
    docs = documents(
        spark, EDGE_CASE_TEXTS, [None, "a"] * n_docs, ids=[0, 0, 0, None, *[1] * n_docs]
    )
    docs = with_conflicting_columns(docs.withColumn("lang", F.lit(None).cast("string")))
    filtered_df = drop_low_quality(
        docs, table(spark, LABELS_SCHEMA, labels), "source", "lang"
    )
    assert filtered_df.columns == docs.columns
    assert sorted(row["text"] for row in collect_records(filtered_df)) == sorted(
        EDGE_CASE_TEXTS[3:]
    )


def test_classifier_handles_empty_table(spark):
    predictions = classify_quality(
        documents(spark, []), table(spark, LABELS_SCHEMA, []), "source", "lang"
    )
    assert predictions.collect() == []
