"""Approximate aggregations with proven error bounds, for when exact results are too expensive.

Every row is still scanned; the savings come from shuffling less data.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.strings import null_if_empty
from lurescope.functions.text import count_terms, tokens
from lurescope.operators.features import unpivot_features
from lurescope.operators.joins import broadcast_if_small
from lurescope.operators.ordering import top
from lurescope.operators.ranking_metrics import (
    KEYS,
    class_counts,
    curve_areas,
    is_valid_score_row,
)
from lurescope.operators.terms import VOCABULARY_SIZE
from lurescope.session import ship_package

HLL_PRECISION = 14
QUANTILE_ACCURACY = 10_000
SCORE_QUANTILES = 1023
TRACKED_TERMS = 500_000


def estimate_crawl_coverage(fetch_log: DataFrame) -> DataFrame:
    """Estimate distinct domains and URLs per label and overall, with a standard error below 1%."""
    label = F.col("label")
    scope = (
        F.when(label == 1, "phish").when(label == 0, "benign").otherwise("unlabelled")
    )
    sketches = fetch_log.groupBy(scope.alias("scope")).agg(
        F.count("*").alias("log_rows"),
        F.hll_sketch_agg(null_if_empty("domain"), HLL_PRECISION).alias("domains"),
        F.hll_sketch_agg(F.xxhash64("url"), HLL_PRECISION).alias("urls"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("domains", "urls")
    )
    with_overall = sketches.withColumn(
        "scope", F.explode(F.array("scope", F.lit("all")))
    )
    return with_overall.groupBy("scope").agg(
        F.sum("log_rows").alias("log_rows"), *estimates
    )


def estimate_feature_quantiles(labelled_features: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p05, p50 and p95 of each scalar feature per label."""
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        unpivot_features(labelled_features, ["label"])
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("pages"),
            F.min("value").alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
            F.max("value").alias("max_value"),
        )
    )


def _score_bin(score: Column, edges: Column) -> Column:
    """Find the score's bin index by binary search. Each edge is its own bin, so ties stay exact."""
    strides = F.lit([1 << bit for bit in reversed(range(SCORE_QUANTILES.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(edges, index + stride - 1) < score, index + stride
        ).otherwise(index),
        lambda index: index * 2 + F.get(edges, index).eqNullSafe(score).cast("int"),
    )


def estimate_ranking_metrics(scores: DataFrame) -> DataFrame:
    """Estimate ROC-AUC and average precision in two scans, without sorting the scores.

    Bin edges are quantiles of the positive class, so they adapt to the score distribution. A bin of
    unequal scores then holds about 0.1% of the positives, which keeps the AUC within 0.001 and the
    average precision within 0.01. There are at most 2,047 bins per model and split.
    """
    valid_scores = scores.where(is_valid_score_row())
    score = F.col("score")
    probabilities = F.from_json(
        F.lit(json.dumps(np.linspace(0, 1, SCORE_QUANTILES).tolist())), "array<double>"
    )
    quantiles = F.array_distinct(
        F.percentile_approx(score + 0.0, probabilities, QUANTILE_ACCURACY)
    )
    edges = (
        valid_scores.where(F.col("y_true") == 1)
        .groupBy(*KEYS)
        .agg(quantiles.alias("edges"))
    )
    bin_counts = (
        valid_scores.join(broadcast_if_small(edges), list(KEYS), "left")
        .groupBy(*KEYS, _score_bin(score, F.col("edges")).alias("bin"))
        .agg(*class_counts("new_tp", "new_fp"))
    )
    bin_window = Window.partitionBy(*KEYS).orderBy(F.desc("bin"))
    sweep = bin_counts.withColumns(
        {"tp": F.sum("new_tp").over(bin_window), "fp": F.sum("new_fp").over(bin_window)}
    )
    return sweep.groupBy(*KEYS).agg(*curve_areas())


def _build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries").

    `credit` is the algorithm's counter and determines evictions. `seen` is a term's count since it
    was last inserted, which undercounts by at most 1 / capacity of all occurrences.
    """
    summary = pa.table(
        {
            "term": pa.array([], pa.string()),
            "credit": np.zeros(0, int),
            "seen": np.zeros(0, int),
        }
    )
    for batch in batches:
        term_counts = count_terms(batch[0])
        batch_totals = np.bincount(term_counts.term, term_counts.count).astype(np.int64)
        merged = pa.concat_tables(
            [
                summary,
                pa.table(
                    [term_counts.terms, batch_totals, batch_totals],
                    schema=summary.schema,
                ),
            ]
        )
        sums = merged.group_by("term", use_threads=False).aggregate(
            [("credit", "sum"), ("seen", "sum")]
        )
        summary = pa.table(
            [sums["term"], sums["credit_sum"], sums["seen_sum"]], schema=summary.schema
        )
        if len(summary) > capacity:
            counters = summary["credit"].to_numpy()
            indices = np.argpartition(-counters, capacity)
            top_indices = indices[:capacity]
            cutoff_index = indices[capacity]
            summary = summary.take(top_indices).set_column(
                1, "credit", [counters[top_indices] - counters[cutoff_index]]
            )
    yield from summary.select(["term", "seen"]).to_batches()


def estimate_frequent_terms(
    texts: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    sketch_size: int = TRACKED_TERMS,
) -> DataFrame:
    """Estimate the `vocab_size` most frequent terms.

    Each term is undercounted by at most 1 / `sketch_size` of all term occurrences. Each task
    shuffles at most `max(vocab_size, sketch_size)` terms instead of its long tail of bigrams.
    """
    tokenized = texts.select(tokens("text").alias("words"))
    capacity = max(vocab_size, sketch_size)
    ship_package(texts.sparkSession)
    summaries = tokenized.mapInArrow(
        lambda batches: _build_misra_gries_summary(batches, capacity),
        "term string, seen bigint",
    )
    counts = summaries.groupBy("term").agg(F.sum("seen").alias("estimated_count"))
    ranked = top(counts, [-F.col("estimated_count"), "term"], vocab_size, "term_rank")
    return ranked.withColumn("term_rank", F.col("term_rank").cast("int"))
