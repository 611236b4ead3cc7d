"""Train the toxicity classifier on bounded samples of a corpus and score the full corpus.

Moderation confirms toxic documents but rarely labels clean ones, and treating all other documents
as clean would teach the model to miss unreported toxic text. The model is therefore trained on
confirmed positives and unlabelled text, using the PU risk in `lurescope.llm.toxicity.risk`.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.joins import bounded_sample, unique_column_name
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.toxicity.features import (
    ENTRIES_TYPE,
    all_features,
    copy_group,
    to_entry_lists,
    vectorize_texts,
)
from lurescope.llm.toxicity.risk import Examples, fit_weights, sigmoid
from lurescope.models.blocks import Blocks
from lurescope.operators.ordering import first_per_key
from lurescope.sources.scratch import checkpoint, stage_to_parquet
from lurescope.tasks import slice_by_bytes

POSITIVE = "positive"
UNLABELLED = "unlabelled"
RATED = "rated"
DEFAULT_PRIOR = 0.05
MIN_LIFT, MIN_POSITIVE_DOCUMENTS = 3.0, 2
# L1 penalty: one unit of weight costs this fraction of the loss of one false negative.
WEIGHT_PENALTY = 0.002
# The model is broadcast at 16 bytes per feature. Training fails above this limit.
MAX_FEATURES = 4_000_000


@dataclass(frozen=True)
class ToxicityOptions:
    """Training sample size limits and, if known, the fraction of toxic text in the corpus.

    If `class_prior` is unset, it is estimated from the labelled documents when some are labelled
    clean, and defaults to `DEFAULT_PRIOR` otherwise. Samples with up to `collected_entries` non-zero
    feature values are collected and fitted on the driver. Larger samples stay on the executors,
    which sum the gradients. Both paths produce the same model.
    """

    class_prior: float | None = None
    max_positives: int = 4_000
    max_unlabelled: int = 16_000
    collected_entries: int = 2_000_000
    seed: int = 42

    def __post_init__(self):
        if self.class_prior is not None and not 0 < self.class_prior < 1:
            raise ValueError("the class prior must lie between 0 and 1")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the densities of the features in its `vocabulary`."""

    vocabulary: pd.Index
    weights: np.ndarray
    bias: float
    class_prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text; 0.5 or higher predicts toxic."""
        return sigmoid(
            vectorize_texts(texts, self.vocabulary).margins(self.weights, self.bias)
        )


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, options: ToxicityOptions
) -> DataFrame:
    """Sample texts and tag them with their `roles`, removing near-duplicates within each role.

    Otherwise the harmless words in a heavily duplicated toxic text would be learned as toxic.
    Likewise, each id is sampled once and contributes one text, even if it has duplicate rows.
    """
    ids = checkpoint(texts.select("doc_id").distinct())
    labels = checkpoint(labels.join(ids, "doc_id", "left_semi"))
    pools = {
        POSITIVE: (labels.where(F.col("label") == 1), options.max_positives),
        UNLABELLED: (
            ids.withColumn("label", F.lit(None).cast("int")),
            options.max_unlabelled,
        ),
        RATED: (labels, options.max_unlabelled),
    }
    role_samples = (
        bounded_sample(pool, "doc_id", size, options.seed).withColumn(
            "role", F.lit(role)
        )
        for role, (pool, size) in pools.items()
    )
    roles = reduce(DataFrame.unionByName, role_samples)
    dedup_key = make_batch_udf(texts.sparkSession, copy_group, "bigint")("text")
    sampled = stage_to_parquet(
        texts.join(F.broadcast(roles), "doc_id", "left_semi").withColumns(
            {"group": dedup_key, "row": F.monotonically_increasing_id()}
        )
    )
    deduplicated = (
        first_per_key(sampled, ["doc_id"], ["group", "row"])
        .join(F.broadcast(roles), "doc_id")
        .groupBy("role", "group")
        .agg(*(F.min_by(name, "doc_id").alias(name) for name in ("row", "label")))
        .groupBy("row")
        .agg(F.collect_set("role").alias("roles"), F.max("label").alias("label"))
    )
    return sampled.join(F.broadcast(checkpoint(deduplicated)), "row")


def _has_role(role: str) -> Column:
    return F.array_contains("roles", role)


def _select_discriminative_features(
    sample: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    options: ToxicityOptions,
) -> tuple[pd.Index, int]:
    """Return features significantly denser in positives than in the corpus, and their entry count.

    A feature is significant if its likelihood-ratio test passes the Bayesian information criterion.
    """
    entries = make_batch_udf(sample.sparkSession, all_features, ENTRIES_TYPE)("text")
    role_flags = [
        _has_role(role).cast("int").alias(role) for role in (POSITIVE, UNLABELLED)
    ]
    corpus_density = F.sum(F.col("density") * F.col(UNLABELLED)) + 0.5
    observed = F.col("seen")
    expected = F.col("expected")
    # Lift cannot exceed 1 / prior, even for a feature that occurs only in toxic texts.
    min_lift = min(MIN_LIFT, (1 + 1 / prior) / 2)
    selected_features = checkpoint(
        sample.where(_has_role(POSITIVE) | _has_role(UNLABELLED))
        .select(*role_flags, F.inline(entries))
        .groupBy("feature")
        .agg(
            F.count("*").alias("entries"),
            F.sum(POSITIVE).alias("positives"),
            F.sum(F.col("density") * F.col(POSITIVE)).alias("seen"),
            (corpus_density * n_positive / n_unlabelled).alias("expected"),
        )
        .where(
            (F.col("positives") >= MIN_POSITIVE_DOCUMENTS)
            & (observed > min_lift * expected)
        )
        .withColumn(
            "evidence", 2 * (observed * F.ln(observed / expected) - observed + expected)
        )
        .where(F.col("evidence") > math.log(n_positive))
        .select("feature", "entries")
    )
    n_features, n_entries = selected_features.agg(
        F.count("*"), F.sum("entries")
    ).first()
    if n_features > MAX_FEATURES:
        raise ValueError(
            f"{n_positive:,} confirmed texts give {n_features:,} telling features, and a model may "
            f"have {MAX_FEATURES:,}; lower max_positives"
        )
    return (
        pd.Index(np.sort(selected_features.toArrow()["feature"].to_numpy())),
        n_entries or 0,
    )


def _build_examples(
    sample: DataFrame, role: str, size: int, vocabulary: pd.Index
) -> Examples:
    """Collect the sparse feature matrix for one role's texts, in a deterministic order."""

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        return to_entry_lists(vectorize_texts(texts, vocabulary))

    entries = make_batch_udf(sample.sparkSession, vectorize_batch, ENTRIES_TYPE)("text")
    table = sample.where(_has_role(role)).select("doc_id", F.inline(entries)).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    rows = np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1]
    return Examples(
        size, rows, table["feature"].to_numpy(), table["density"].to_numpy()
    )


def _fit(
    sample: DataFrame,
    sizes: dict[str, int],
    vocabulary: pd.Index,
    prior: float,
    collect: bool,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias on the two roles in `sizes`, on the driver or on the executors."""
    counts = np.array([*sizes.values()])[:, None]
    penalty = WEIGHT_PENALTY * prior / sizes[POSITIVE]

    def build_block(batch: pa.RecordBatch) -> list[list[Examples]]:
        role_texts = (batch["text"].filter(batch[role]) for role in sizes)
        return [
            [vectorize_texts(chunk, vocabulary) for chunk in slice_by_bytes(texts)]
            for texts in role_texts
        ]

    def compute_mean_stats(
        block: list[list[Examples]], weights: np.ndarray, bias: float
    ) -> np.ndarray:
        return [
            sum(chunk.flagging(weights, bias) for chunk in chunks) for chunks in block
        ] / counts

    if collect:
        local_block = [
            [_build_examples(sample, role, size, vocabulary)]
            for role, size in sizes.items()
        ]
        return fit_weights(
            partial(compute_mean_stats, local_block), len(vocabulary), prior, penalty
        )
    with Blocks(
        sample.select("text", *(_has_role(role).alias(role) for role in sizes)),
        build_block,
    ) as blocks:

        def aggregate_mean_stats(weights: np.ndarray, bias: float) -> np.ndarray:
            return blocks.sum(partial(compute_mean_stats, weights=weights, bias=bias))

        return fit_weights(aggregate_mean_stats, len(vocabulary), prior, penalty)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    options: ToxicityOptions = ToxicityOptions(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train with documents whose `label` is 1 as positives and all of `docs` as unlabelled text.

    Labels of 0 are used only to estimate the class prior, never as negative examples. Other labels,
    null ids and labels without a document are ignored; conflicting labels resolve to 1. Null and
    empty texts are examples with no features, and texts are never truncated. Rows are deduplicated
    by id. All discriminative features are fitted, with no top-k cutoff. If there are none, or there
    are no positives, the model predicts the class prior for every text.
    """
    doc_id = F.col(id_column).alias("doc_id")
    texts = docs.select(doc_id, F.col(text).alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    labels_by_doc = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id)
    sample = _sample_training_texts(
        texts, labels_by_doc.agg(F.max(label).cast("int").alias("label")), options
    )
    n_positive, n_unlabelled, n_rated, n_clean = sample.agg(
        *(F.count_if(_has_role(role)) for role in (POSITIVE, UNLABELLED, RATED)),
        F.count_if(_has_role(RATED) & (F.col("label") == 0)),
    ).first()
    estimated_prior = (
        (n_rated - n_clean + 0.5) / (n_rated + 1) if n_clean else DEFAULT_PRIOR
    )
    prior = options.class_prior or estimated_prior
    vocabulary = pd.Index([], np.int64)
    n_entries = 0
    if n_positive:
        vocabulary, n_entries = _select_discriminative_features(
            sample, n_positive, n_unlabelled, prior, options
        )
    if vocabulary.empty:
        return ToxicityModel(
            vocabulary, np.zeros(0), math.log(prior / (1 - prior)), prior
        )
    sizes = {POSITIVE: n_positive, UNLABELLED: n_unlabelled}
    weights, bias = _fit(
        sample, sizes, vocabulary, prior, n_entries <= options.collected_entries
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text, without a shuffle.

    A null or empty text gets the model's lowest score. Rows are scored independently, so identical
    texts get the same score, duplicate rows are preserved and empty input gives empty output. Other
    columns are preserved; an existing `output` column is replaced.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn(output, make_batch_udf(spark, score_batch, "double")(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_column = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, text, score_column)
        .where(F.col(score_column) < threshold)
        .drop(score_column)
    )
