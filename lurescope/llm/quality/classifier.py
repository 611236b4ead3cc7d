"""Score document quality by combining a text classifier with hierarchical host and path priors.

A logistic regression on text shape features gives each document a probability and, after dividing
out the training odds, a likelihood ratio. Aggregating those probabilities by group then gives

    corpus prior  ->  host posterior  ->  path posterior  ->  document prior.

Each level is the beta prior of the next, with a strength fitted from the between-group variance.
Small hosts are therefore shrunk toward the corpus rate, while large ones stay near their own rate.
Priors are leave-one-out to avoid double counting: a path's prior uses the rest of its host, and a
document's prior uses the rest of its path.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.joins import (
    bounded_sample,
    digest_key,
    join_group_facts,
    exclude_ids,
)
from lurescope.llm.quality.shrinkage import MAX_STRENGTH, fit_prior, shrunk_rate
from lurescope.llm.quality.text_shape import TEXT_SHAPE_FEATURES, text_shape
from lurescope.llm.tasks import make_batch_udf
from lurescope.sources.scratch import checkpoint, stage_to_parquet

MAX_TRAINING_ROWS = 100_000
RIDGE = 1.0
MIN_RATE = 1e-6


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class DocumentModel:
    """Weights for `TEXT_SHAPE_FEATURES`, and the log-odds of good documents in the training set."""

    weights: tuple[float, ...]
    intercept: float
    training_log_odds: float

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a text with these features is good."""
        terms = (
            features[i].cast("double") * weight for i, weight in enumerate(self.weights)
        )
        return sum(terms, F.lit(self.intercept))


def fit_document_model(examples: DataFrame, max_rows: int, seed: int) -> DocumentModel:
    """Fit on a seeded sample of at most `max_rows` rows of `doc_id`, `shape` and `label`.

    If either class is missing, all weights are zero and every text gets the smoothed training rate.
    """
    sample = bounded_sample(examples, "doc_id", max_rows, seed)
    n_good, n_bad = sample.agg(
        *(F.count_if(F.col("label") == value) for value in (1, 0))
    ).first()
    log_odds = math.log((n_good + 1) / (n_bad + 1))
    if not n_good or not n_bad:
        return DocumentModel((0.0,) * len(TEXT_SHAPE_FEATURES), log_odds, log_odds)
    estimator = LogisticRegression(
        regParam=RIDGE / (n_good + n_bad), maxIter=200, tol=1e-5
    )
    model = estimator.fit(
        sample.select("label", array_to_vector("shape").alias("features"))
    )
    return DocumentModel(
        tuple(model.coefficients.toArray().tolist()), model.intercept, log_odds
    )


def _fit_path_priors(scored: DataFrame) -> tuple[DataFrame, float, float]:
    """Return per-path aggregates and prior means, the corpus rate, and the path prior strength."""
    probability = F.col("document_score")
    sum_columns = ("n", "total", "squares")
    path_stats = checkpoint(
        scored.groupBy("host_key", "path_key").agg(
            F.count("*").alias("n_rows"),
            F.count(probability).alias("n"),
            F.coalesce(F.sum(probability), F.lit(0.0)).alias("total"),
            F.sum(probability * probability).alias("squares"),
        )
    )
    corpus_rate = (
        path_stats.agg((F.sum("total") + 0.5) / (F.sum("n") + 1)).first()[0] or 0.5
    )
    path_stats = path_stats.where(F.col("host_key").isNotNull())
    host_stats = checkpoint(
        path_stats.groupBy("host_key").agg(
            F.count("*").alias("n_paths"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )

    def fit_strength(groups: DataFrame, within: list[str]) -> float:
        prior = fit_prior(groups.where(F.col("n") > 0), within=within).first()
        return prior.strength if prior else MAX_STRENGTH

    host_strength = fit_strength(host_stats, [])
    path_strength = fit_strength(path_stats, ["host_key"])
    host_sums = host_stats.select(
        "host_key",
        "n_paths",
        F.col("n").alias("host_n"),
        F.col("total").alias("host_total"),
    )
    host_total = F.col("host_total")
    host_n = F.col("host_n")
    other_path_sums = host_total - F.col("total"), host_n - F.col("n")
    priors = join_group_facts(path_stats, host_sums, "host_key", "n_paths").select(
        "path_key",
        "n_rows",
        "n",
        "total",
        shrunk_rate(host_total, host_n, corpus_rate, host_strength).alias("host_rate"),
        shrunk_rate(*other_path_sums, corpus_rate, host_strength).alias("path_prior"),
    )
    return checkpoint(priors), corpus_rate, path_strength


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Return one row per document with its posterior quality `score`, its components and `kept`.

    `document_score` is the text classifier's probability. `host_rate` and `path_rate` are the shrunk
    rates of good documents, and `prior` is the path's rate excluding this document. `path` names a
    section of a host, such as the first URL path segment. `labels` has the id column and `label`, 1
    for good and 0 for bad; anything else is ignored. Only the classifier is fitted on a sample, of
    at most `max_training_rows` rows. The priors use all documents, and texts are never shuffled.

    Text that is null or has no words scores 0 and does not affect the priors. Text is never
    truncated. A null host falls back to the corpus prior, and a null path forms its own group within
    the host. All rows are counted, including duplicates and those with a null id. The threshold is
    inclusive. Without any labels, texts score 0.5. Empty input returns no rows, and all other
    columns are ignored.
    """
    host, path = (
        F.col(column) if isinstance(column, str) else column for column in (host, path)
    )
    host, path = F.lower(host), path.cast("string")
    features = stage_to_parquet(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.when(host.isNotNull(), digest_key(host)).alias("host_key"),
            F.when(host.isNotNull(), digest_key(host, path)).alias("path_key"),
            make_batch_udf(docs.sparkSession, text_shape, "array<float>")(text).alias(
                "shape"
            ),
        )
    )
    doc_labels = labels.select(
        F.col(id_column).alias("doc_id"), F.col(label).alias("label")
    )
    examples = features.where(F.col("shape").isNotNull()).join(
        doc_labels.where(F.col("label").isin(0, 1)).distinct(), "doc_id"
    )
    model = fit_document_model(
        examples.select("doc_id", "shape", "label"), max_training_rows, seed
    )
    scored = features.withColumn("log_odds", model.log_odds(F.col("shape"))).drop(
        "shape"
    )
    scored = scored.withColumn("document_score", _sigmoid(F.col("log_odds")))

    priors, corpus_rate, strength = _fit_path_priors(scored)
    has_host = F.col("path_key").isNotNull()
    with_priors = join_group_facts(
        scored.where(has_host), priors, "path_key", "n_rows"
    ).unionByName(scored.where(~has_host), allowMissingColumns=True)
    total = F.col("total")
    n = F.col("n")
    path_prior = F.col("path_prior")
    leave_one_out_rate = shrunk_rate(
        total - F.col("document_score"), n - 1, path_prior, strength
    )
    prior = F.coalesce(leave_one_out_rate, F.lit(corpus_rate))
    prior = F.least(F.greatest(prior, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))
    log_likelihood_ratio = F.col("log_odds") - model.training_log_odds
    score = F.coalesce(
        _sigmoid(log_likelihood_ratio + F.ln(prior / (1 - prior))), F.lit(0.0)
    )
    return with_priors.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        F.coalesce("document_score", F.lit(0.0)).alias("document_score"),
        "host_rate",
        shrunk_rate(total, n, path_prior, strength).alias("path_rate"),
        prior.alias("prior"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    id_column: str = "doc_id",
    **options: object,
) -> DataFrame:
    """Drop rows whose id `classify_quality` rejects, keeping all columns and rows with null ids."""
    predictions = classify_quality(docs, labels, host, path, id_column, **options)
    rejected_ids = predictions.where(~F.col("kept")).select(
        F.col("doc_id").alias(id_column)
    )
    return exclude_ids(docs, rejected_ids, id_column)
