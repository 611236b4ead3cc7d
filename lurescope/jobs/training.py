"""Jobs that train, save and evaluate the classifiers.

The output directory contains `tree_models` (bundles) with their `rounds` and `loss_curves`,
`text_models`, the vocabularies and `gain_importance`. The full suite also writes `test_features`,
`summary` and `reports`.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.html import HTML_FEATURES
from lurescope.functions.urls import URL_FEATURES
from lurescope.jobs.evaluation import write_reports
from lurescope.jobs.labels import quarantine_labels
from lurescope.jobs.reporting import JobResult, report_job
from lurescope.models import logistic, scoring
from lurescope.models.boosted_trees import (
    BoostingOptions,
    BoostingResult,
    fit_boosted_trees,
    build_loss_curve,
)
from lurescope.models.bundles import (
    TreeModel,
    load_models,
    are_models_equivalent,
    to_bundles,
)
from lurescope.models.forest import Forest
from lurescope.models.inputs import (
    ModelInputs,
    fit_mixed_inputs,
    get_numeric_feature_names,
    make_unscaled_inputs,
)
from lurescope.models.linear_shapley import LinearExplainer, mean_weights
from lurescope.models.preparation import Preparation
from lurescope.models.sparse import to_lists
from lurescope.models.tfidf import Vocabulary, fit_vocabulary, load_vocabulary
from lurescope.models.training_set import TrainingSet
from lurescope.operators import terms, thresholds
from lurescope.operators.labels import with_label_status
from lurescope.operators.splits import SEED, SPLITS
from lurescope.session import MAX_PARALLEL_JOBS, run_in_parallel
from lurescope.sources import csv_tables, outputs
from lurescope.sources.scratch import checkpoint, stage_to_parquet
from lurescope.sources.tables import spread

log = logging.getLogger(__name__)

NUMERIC_MODELS = ("url_only", "html_only", "all_numeric")
MIXED_MODEL = "text_numeric"
MAX_TEXT_MODELS = 100

_HELD_OUT_COLUMNS = ("id", "split", "label")


@dataclass(frozen=True)
class TrainingOptions:
    """Training hyperparameters.

    Vocabulary size is capped by `max_terms` for the mixed tree model and by `text_max_terms` for
    the text models.
    """

    max_terms: int = terms.VOCABULARY_SIZE
    text_max_terms: int = terms.LARGE_VOCABULARY_SIZE
    c_grid: Sequence[float] = logistic.C_GRID
    seed: int = SEED
    boosting: BoostingOptions = BoostingOptions()


class TrainedTrees(NamedTuple):
    """Tree models with their thresholds, boosting results and held-out scores."""

    models: list[TreeModel]
    fits: list[BoostingResult]
    scores: DataFrame


def mixed_inputs(
    data: TrainingSet, out_dir: str, max_terms: int = terms.VOCABULARY_SIZE
) -> ModelInputs:
    """Fit TF-IDF weights and numeric feature scaling on the training split only."""
    vocabulary = fit_vocabulary(
        data.part("train"), f"{out_dir}/mixed_vocabulary", max_terms
    )
    return fit_mixed_inputs(
        data.part("train"), get_numeric_feature_names(data.rows), vocabulary
    )


def fit_text_vocabulary(
    data: TrainingSet, out_dir: str, max_terms: int = terms.LARGE_VOCABULARY_SIZE
) -> Vocabulary:
    """Fit the text models' large vocabulary on the training split only, and save it."""
    return fit_vocabulary(
        data.part("train"),
        f"{out_dir}/text_vocabulary",
        max_terms,
        terms.LARGE_VOCABULARY_MIN_PAGES,
    )


def _select_model_features(name: str, available_features: Sequence[str]) -> list[str]:
    """Return the subset of a numeric model's features that is available."""
    model_features = {
        "url_only": URL_FEATURES,
        "html_only": HTML_FEATURES,
        "all_numeric": available_features,
    }[name]
    return [feature for feature in model_features if feature in available_features]


def _build_model_inputs(
    name: str, data: TrainingSet, out_dir: str, options: TrainingOptions
) -> ModelInputs:
    if name == MIXED_MODEL:
        return mixed_inputs(data, out_dir, options.max_terms)
    return make_unscaled_inputs(
        _select_model_features(name, get_numeric_feature_names(data.rows))
    )


def _select_thresholds(
    scores: DataFrame, names: Sequence[str]
) -> dict[str, list[float]]:
    """Return each model's best-F1 `threshold` and `recall_threshold`, in the order of `names`."""
    val_scores = scores.where(F.col("split") == "val").withColumnRenamed(
        "label", "y_true"
    )
    model_thresholds = (
        outputs.create_df_from_columns(
            scores.sparkSession, {"model": names, "place": range(len(names))}
        )
        .join(thresholds.compute_model_thresholds(val_scores), "model", "left")
        .orderBy("place")
        .limit(len(names))
        .select(F.col("f1_threshold").alias("threshold"), "recall_threshold")
    )
    return model_thresholds.fillna(thresholds.DEFAULT_THRESHOLD).toArrow().to_pydict()


def _fit_tree_model(
    data: TrainingSet,
    name: str,
    inputs: ModelInputs,
    out_dir: str,
    options: TrainingOptions,
    num_parallel_fits: int,
    initial_forest: Forest | None = None,
) -> tuple[TreeModel, BoostingResult]:
    boosting_options = replace(options.boosting, seed=options.seed)
    checkpoint_dir = f"{out_dir}/rounds/{_slugify(name)}"
    result = fit_boosted_trees(
        data,
        inputs,
        boosting_options,
        checkpoint_dir,
        initial_forest,
        num_parallel_fits,
    )
    log.info("%s: kept %d of %d trees", name, result.kept, len(result.losses))
    return TreeModel(name, thresholds.DEFAULT_THRESHOLD, inputs, result.forest), result


def _slugify(name: str) -> str:
    return re.sub(r"\W", lambda match: f"-{ord(match[0]):x}-", name, flags=re.ASCII)


def _save_tree_models(
    data: TrainingSet,
    fitted: Sequence[tuple[TreeModel, BoostingResult]],
    preparation: Preparation,
    out_dir: str,
    seed: int,
) -> TrainedTrees:
    """Tune each model's thresholds on the validation split, then write bundles and loss curves."""
    models, results = zip(*fitted)
    scored = scoring.score(data.part("val", "test"), models, _HELD_OUT_COLUMNS)
    scores = checkpoint(scored.drop("margin", "predicted"))
    model_thresholds = _select_thresholds(scores, [model.name for model in models])
    models = [
        model._replace(threshold=threshold)
        for model, threshold in zip(models, model_thresholds["threshold"])
    ]
    bundles = to_bundles(
        data.rows.sparkSession,
        models,
        recall_threshold=model_thresholds["recall_threshold"],
        seed=[seed] * len(models),
        **preparation.to_columns(["svd_0" in model.inputs.names for model in models]),
    )
    outputs.replace(bundles, f"{out_dir}/tree_models")
    curves = (
        build_loss_curve(data, result).select(F.lit(model.name).alias("model"), "*")
        for model, result in fitted
    )
    outputs.replace(reduce(DataFrame.union, curves), f"{out_dir}/loss_curves")
    return TrainedTrees(models, list(results), scores)


def train_tree_models(
    data: TrainingSet,
    names: Sequence[str],
    out_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> TrainedTrees:
    """Fit the named boosted-tree models in parallel and save them with their thresholds.

    All models share the same options. A rerun on the same pages resumes from the checkpoints in
    `rounds`, so no work is repeated after an interruption or when adding more trees.
    """

    def fit(name: str) -> tuple[TreeModel, BoostingResult]:
        inputs = _build_model_inputs(name, data, out_dir, options)
        return _fit_tree_model(data, name, inputs, out_dir, options, len(names))

    fitted = run_in_parallel(data.rows.sparkSession, fit, names)
    return _save_tree_models(
        data, fitted, Preparation.of_features(data.rows), out_dir, options.seed
    )


def continue_tree_models(
    df: DataFrame,
    page_labels: DataFrame,
    bundles: DataFrame,
    out_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> JobResult:
    """Continue training saved models on newly labelled pages or features, and save the new bundles.

    Each model retains its inputs and existing trees; new trees are kept only if they reduce the
    validation loss. The result has `score_before` and `score` per model and held-out page. Use the
    original training seed, or earlier training pages may leak into the held-out splits.
    """
    preparation = Preparation.of_models(bundles)
    features = preparation.features(spread(df)).drop("label")
    data = TrainingSet.build(features, page_labels, options.seed)
    models, rejected = load_models(bundles, data.rows)
    if not models:
        raise ValueError(f"none of the models can be applied to this table: {rejected}")

    def fit(model: TreeModel) -> tuple[TreeModel, BoostingResult]:
        num_parallel_fits = min(len(models), MAX_PARALLEL_JOBS)
        return _fit_tree_model(
            data,
            model.name,
            model.inputs,
            out_dir,
            options,
            num_parallel_fits,
            model.forest,
        )

    fitted = run_in_parallel(df.sparkSession, fit, models)
    trained = _save_tree_models(data, fitted, preparation, out_dir, options.seed)
    baseline_scores = scoring.score(data.part("val", "test"), models)
    scores = trained.scores.join(
        baseline_scores.select("model", "id", F.col("score").alias("score_before")),
        ["model", "id"],
    ).select("model", *_HELD_OUT_COLUMNS, "score_before", "score")
    return report_job(
        "continued training",
        outputs.replace(scores, f"{out_dir}/held_out_scores"),
        models=len(models),
        rejected=len(rejected),
        trees_added=sum(result.kept for result in trained.fits),
    )


def classify_unlabelled(
    features: DataFrame, page_labels: DataFrame, out_dir: str, name: str = "url_only"
) -> DataFrame:
    """Train, save and reload a tree model, then write its `predictions` for unlabelled pages.

    A page counts as unlabelled if its label is missing, invalid or conflicting.
    """
    features = stage_to_parquet(features)
    trained = train_tree_models(
        TrainingSet.build(features, page_labels), [name], out_dir
    )
    reloaded, rejected = load_models(
        outputs.read(features.sparkSession, f"{out_dir}/tree_models"), features
    )
    if rejected or not are_models_equivalent(trained.models[0], reloaded[0]):
        raise RuntimeError(
            f"the model stored in {out_dir} is not the one that was trained"
        )
    unlabelled = with_label_status(features, page_labels).where(F.isnull("label"))
    scored = scoring.score(unlabelled, reloaded, ["id", "label_status"])
    threshold = F.lit(reloaded[0].threshold).alias("threshold")
    predictions = scored.select("id", "label_status", "score", threshold, "predicted")
    return outputs.replace(predictions, f"{out_dir}/predictions")


def write_gain_importance(trained: TrainedTrees, out_dir: str) -> DataFrame:
    """Write each numeric model's feature importances, ranked by total split gain."""
    rows = []
    for model, result in zip(trained.models, trained.fits):
        if model.name in NUMERIC_MODELS:
            importances = zip(
                model.inputs.names, result.splits.tolist(), result.gains.tolist()
            )
            ranked = sorted(importances, key=lambda entry: (-entry[2], entry[0]))
            rows += [(model.name, *entry, rank) for rank, entry in enumerate(ranked, 1)]
    schema = "model string, feature string, splits bigint, gain double, gain_rank int"
    importance_df = trained.scores.sparkSession.createDataFrame(
        rows, schema
    ).repartition("model")
    return outputs.replace(
        importance_df.sortWithinPartitions("model", "gain_rank"),
        f"{out_dir}/gain_importance",
        ["model"],
    )


def train_text_models(
    data: TrainingSet, out_dir: str, options: TrainingOptions = TrainingOptions()
) -> DataFrame:
    """Fit and save one logistic regression per value of C, and score the held-out pages.

    Each model is saved with the training split's mean TF-IDF weights as its SHAP baseline.
    """
    if not 0 < len(options.c_grid) <= MAX_TEXT_MODELS or min(options.c_grid) <= 0:
        raise ValueError(f"the C grid must hold 1 to {MAX_TEXT_MODELS} positive values")
    vocabulary = fit_text_vocabulary(data, out_dir, options.text_max_terms)
    models = logistic.fit_text_models(data, vocabulary, options.c_grid)
    log.info("fitted %d text models on %d terms", len(models), vocabulary.size)
    scores = checkpoint(
        logistic.score_texts(
            data.part("val", "test"), vocabulary, models, _HELD_OUT_COLUMNS
        )
    )
    names, c_values, intercepts, coefficients, _ = zip(*models)
    means = mean_weights(data.part("train"), vocabulary)
    model_columns = {
        "model": names,
        "c": c_values,
        "intercept": intercepts,
        "coefficients": to_lists(np.array(coefficients)),
        "mean_weights": to_lists(np.tile(means, (len(names), 1))),
        **_select_thresholds(scores, names),
        **Preparation.of_features(data.rows.select("text")).to_columns(
            [False] * len(names)
        ),
    }
    outputs.replace(
        outputs.create_df_from_columns(data.rows.sparkSession, model_columns),
        f"{out_dir}/text_models",
    )
    return scores


def load_text_models(
    spark: SparkSession, out_dir: str
) -> tuple[Vocabulary, list[logistic.TextModel]]:
    """Load the vocabulary and models saved by `train_text_models`, for use with `score_texts`."""
    models_df = outputs.read(spark, f"{out_dir}/text_models").drop("mean_weights")
    rows = models_df.orderBy("c").take(MAX_TEXT_MODELS)
    models = [
        logistic.TextModel(
            row.model, row.c, row.intercept, np.array(row.coefficients), row.threshold
        )
        for row in rows
    ]
    return load_vocabulary(outputs.read(spark, f"{out_dir}/text_vocabulary")), models


def load_text_explainer(
    spark: SparkSession, out_dir: str, c: float = 1.0
) -> LinearExplainer:
    """Load an explainer for the text model with the given C, using its training baseline."""
    vocabulary, models = load_text_models(spark, out_dir)
    models_by_c = {model.c: model for model in models}
    if c not in models_by_c:
        raise ValueError(
            f"{out_dir} has text models for C in {list(models_by_c)}, but none for {c}"
        )
    model_df = outputs.read(spark, f"{out_dir}/text_models").where(F.col("c") == c)
    return LinearExplainer(
        vocabulary, models_by_c[c], np.array(model_df.select("mean_weights").first()[0])
    )


def train_suite(
    features: DataFrame,
    page_labels: DataFrame | None,
    out_dir: str,
    options: TrainingOptions = TrainingOptions(),
    text_column: str = "text",
) -> JobResult:
    """Train, save and evaluate all models on the same split, returning one metrics row per model.

    `features` has one row per `id`. The label table takes precedence over a `label` column. Every
    numeric column is a feature. A model is skipped if all its features, or its text, are missing.
    """
    spark = features.sparkSession
    if page_labels is None:
        if "label" not in features.columns:
            raise ValueError(
                "give a label table, or a feature table with a label column"
            )
        page_labels = features.select("id", F.col("label").try_cast("int"))
    quarantine_counts = quarantine_labels(
        features, page_labels, f"{out_dir}/rejected_labels"
    ).counts
    if text_column != "text":
        features = features.drop("text").withColumnRenamed(text_column, "text")
    data = TrainingSet.build(features.drop("label", "html"), page_labels, options.seed)
    has_text = "text" in features.columns
    if not has_text:
        log.warning(
            "there is no column %r, so the text models are skipped", text_column
        )
    available_features = get_numeric_feature_names(data.rows)
    tree_names = [
        name
        for name in NUMERIC_MODELS
        if _select_model_features(name, available_features)
    ]
    for name in sorted(set(NUMERIC_MODELS) - set(tree_names)):
        log.warning(
            "the table has none of the features of %s, so that model is skipped", name
        )
    if has_text:
        tree_names.append(MIXED_MODEL)
    elif not tree_names:
        raise ValueError("the table has neither numeric features nor text")
    text_names = (
        [logistic.format_model_name(c) for c in options.c_grid] if has_text else []
    )

    def train_and_score_trees() -> DataFrame:
        trained = train_tree_models(data, tree_names, out_dir, options)
        write_gain_importance(trained, out_dir)
        return trained.scores

    def train_and_score_text() -> DataFrame:
        return train_text_models(data, out_dir, options).drop("c")

    trainers = (
        [train_and_score_trees, train_and_score_text]
        if text_names
        else [train_and_score_trees]
    )
    scores = reduce(
        DataFrame.unionByName, run_in_parallel(spark, lambda train: train(), trainers)
    )
    scores = scores.withColumnRenamed("label", "y_true")
    outputs.replace(data.part("test").drop("split"), f"{out_dir}/test_features")
    write_reports(scores, f"{out_dir}/reports")
    split_sizes = {
        f"{split}_rows": F.lit(data.size(split)).cast("bigint") for split in SPLITS
    }
    summary = outputs.create_df_from_columns(
        spark, {"model": tree_names + text_names}
    ).withColumns(split_sizes)
    summary = summary.join(
        thresholds.compute_model_metrics(scores).drop("test_rows"), "model", "left"
    )
    return report_job(
        "model suite",
        outputs.replace(summary, f"{out_dir}/summary"),
        **quarantine_counts,
    )


def train_from_csv(
    spark: SparkSession,
    feature_csv: str,
    label_csv: str | None,
    out_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> JobResult:
    """Run `train_suite` on CSV files, reading only those files and any exported sidecar files."""
    page_labels = csv_tables.read_label_csv(spark, label_csv) if label_csv else None
    features = csv_tables.read_feature_csv(spark, feature_csv)
    return train_suite(features, page_labels, out_dir, options)
