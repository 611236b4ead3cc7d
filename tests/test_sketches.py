"""Tests that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lurescope.operators import ranking_metrics, sketches
from lurescope.plans import evaluation, features
from tests.brute_force import Tables, metrics, pages, values
from tests.support import collect_records, setting, table


def test_distinct_counts(spark):
    log_df = spark.range(300_000).selectExpr(
        "int(nullif(id % 4, 3)) AS label",
        "IF(id % 3 = 0, '', concat('d', id % 30000)) AS domain",
        "string(id % 100000) AS url",
    )
    exact = {"all": (300_000, 20_000, 100_000), "unlabelled": (150_000, 10_000, 50_000)}
    estimates = {
        scope: counts
        for scope, *counts in sketches.estimate_crawl_coverage(log_df).collect()
    }
    assert estimates.keys() == {"all", "phish", "benign", "unlabelled"}
    for scope, counts in estimates.items():
        assert counts == pytest.approx(
            exact.get(scope, (75_000, 5000, 25_000)), rel=0.05
        )
    assert (
        sketches.estimate_crawl_coverage(log_df.where("domain = ''"))
        .where("domains != 0 OR domains IS NULL")
        .isEmpty()
    )


def test_ranking_metrics_on_pathological_score_distributions(spark):
    y_true = (F.rand(1) < 0.3).cast("int")
    signal = F.col("signal")
    distributions = {
        "spread": signal,
        "narrow": 0.5 + signal * 1e-9,
        "crowded": 1 / (1 + F.exp(-30 * signal)),
        "tied": F.round(signal),
        "half_tied": F.greatest(signal, F.lit(0.5)),
        "constant": F.lit(0.5),
        "interleaved": F.floor(F.rand(3) * 3000) + F.col("y_true") / 2,
    }
    df = (
        spark.range(60_000)
        .withColumn("y_true", y_true)
        .withColumn("signal", F.randn(2) + F.col("y_true"))
    )
    scores_df = (
        df.withColumns(distributions)
        .unpivot("y_true", list(distributions), "model", "score")
        .withColumn("split", F.lit("test"))
    )
    exact = {
        row["model"]: row
        for row in collect_records(ranking_metrics.summarize_ranking(scores_df))
    }
    for row in collect_records(sketches.estimate_ranking_metrics(scores_df)):
        assert row["positives"] == exact[row["model"]]["positives"]
        assert row["auc"] == pytest.approx(exact[row["model"]]["auc"], abs=0.001)
        assert row["ap"] == pytest.approx(exact.pop(row["model"])["ap"], abs=0.005)
    assert not exact


def test_ranking_metrics_are_exact_for_small_inputs(spark, odd_dir):
    estimates = {
        (row["model"], row["split"]): row
        for row in collect_records(evaluation.approx_ranking_metrics(spark, odd_dir))
    }
    for metric, reference_fn in (
        ("auc", metrics.roc_auc),
        ("ap", metrics.average_precision),
    ):
        exact = {
            (row["model"], row["split"]): row[metric]
            for row in reference_fn(Tables(odd_dir))
        }
        assert {key: row[metric] for key, row in estimates.items()} == pytest.approx(
            exact
        )


def test_frequent_terms_with_evictions(spark):
    rng, capacity, top_k = random.Random(1), 500, 100
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(60))
        for _ in range(400)
    ]
    exact = sum(map(values.count_terms, texts), Counter())
    error_bound = exact.total() / capacity
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        top_terms = collect_records(
            sketches.estimate_frequent_terms(
                table(spark, "text string", zip(texts)).repartition(3), top_k, capacity
            )
        )
    assert len(exact) > 10 * capacity and sorted(
        row["term_rank"] for row in top_terms
    ) == list(range(1, top_k + 1))
    assert all(
        0 <= exact[row["term"]] - row["estimated_count"] <= error_bound
        for row in top_terms
    )
    min_top_count = min(exact.pop(row["term"]) for row in top_terms)
    assert max(exact.values()) <= min_top_count + error_bound


def test_feature_quantiles(spark, small_dir):
    tables = Tables(small_dir)
    profile = collect_records(features.approx_feature_quantiles(spark, small_dir))
    assert len(profile) == 50
    for row in profile:
        page_ids = (
            page["id"]
            for page in pages.training_labels(tables)
            if page["label"] == row["label"]
        )
        sorted_values = sorted(
            pages.scalars_by_page(tables)[page_id][row["feature"]]
            for page_id in page_ids
        )
        assert (row["pages"], row["min_value"], row["max_value"]) == pytest.approx(
            (len(sorted_values), sorted_values[0], sorted_values[-1])
        )
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            index = int(quantile * len(sorted_values))
            assert any(
                row[column] == pytest.approx(value)
                for value in sorted_values[max(0, index - 1) : index + 2]
            )
