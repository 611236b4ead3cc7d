"""Queries that train models on the labelled pages, split by domain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.html import HTML_FEATURES
from lurescope.functions.urls import URL_FEATURES
from lurescope.jobs import scoring, training
from lurescope.jobs.features import (
    FeatureOptions,
    build_feature_table,
    wide_features,
    write_feature_csv,
)
from lurescope.jobs.labels import build_label_table
from lurescope.models import inputs
from lurescope.models.boosted_trees import (
    BoostingOptions,
    fit_boosted_trees,
    build_loss_curve,
)
from lurescope.models.bundles import build_inputs_table
from lurescope.models.training_set import TrainingSet
from lurescope.operators.features import (
    TextSource,
    extract_scalar_features,
    with_corpus_text,
)
from lurescope.plans.features import page_scalar_features
from lurescope.plans.text import labelled_texts
from lurescope.sources import csv_tables, outputs
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table


def _build_scalar_training_set(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> TrainingSet:
    features = page_scalar_features(spark, data_dir).select("id", "domain", *names)
    return TrainingSet.build(features, read_table(spark, data_dir, "page_labels"))


def build_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> TrainingSet:
    """Build a training set with all features of the labelled pages.

    The text dimensionality reduction is fitted on the whole corpus.
    """
    features = wide_features(
        read_table(spark, data_dir, "collected_pages"), out_dir
    ).table
    return TrainingSet.build(features, read_table(spark, data_dir, "page_labels"))


def _train_and_score_holdout(data: TrainingSet, model: str, out_dir: str) -> DataFrame:
    return training.train_tree_models(data, [model], out_dir).scores.drop("model")


def train_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled pages' design matrix of term weights and scaled scalar features.

    The weights and scaling are fitted on the train split.
    """
    out_dir = resolve_output_folder(spark, "design")
    features = extract_scalar_features(
        with_corpus_text(read_table(spark, data_dir, "collected_pages")), keep=["text"]
    )
    data = TrainingSet.build(features, read_table(spark, data_dir, "page_labels"))
    fitted_inputs = training.mixed_inputs(data, out_dir)
    outputs.replace(build_inputs_table(spark, fitted_inputs), f"{out_dir}/inputs")
    matrix = inputs.build_design_matrix(
        data.rows, fitted_inputs, ["id", "split", "label"]
    )
    return matrix.where(F.lit(data.size("train") > 0))


def train_url_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the URL features and score the held-out pages."""
    data = _build_scalar_training_set(spark, data_dir, URL_FEATURES)
    return _train_and_score_holdout(
        data, "url_only", resolve_output_folder(spark, "models")
    )


def train_html_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the HTML features and score the held-out pages."""
    data = _build_scalar_training_set(spark, data_dir, HTML_FEATURES)
    return _train_and_score_holdout(
        data, "html_only", resolve_output_folder(spark, "models")
    )


def train_numeric_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on scalar and reduced text features, and score the held-out pages."""
    out_dir = resolve_output_folder(spark, "models")
    return _train_and_score_holdout(
        build_training_set(spark, data_dir, out_dir), "all_numeric", out_dir
    )


def train_text_numeric_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on term weights and numeric features, and score the held-out pages."""
    out_dir = resolve_output_folder(spark, "models")
    return _train_and_score_holdout(
        build_training_set(spark, data_dir, out_dir), training.MIXED_MODEL, out_dir
    )


def train_text_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text-only logistic regression per value of C and score the held-out pages."""
    return training.train_text_models(
        labelled_texts(spark, data_dir), resolve_output_folder(spark, "models")
    )


def _train_suite(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    features = wide_features(
        read_table(spark, data_dir, "collected_pages"), out_dir
    ).table
    return training.train_suite(
        features, read_table(spark, data_dir, "page_labels"), out_dir
    ).table


def train_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate all eleven models on the same split."""
    return _train_suite(spark, data_dir, resolve_output_folder(spark, "models"))


def score_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all models, then classify the sample folders using only the saved models.

    Without labelled pages the models are untrained and the result is empty.
    """
    models_dir = resolve_output_folder(spark, "models")
    out_dir = resolve_output_folder(spark, "scores")
    sizes = _train_suite(spark, data_dir, models_dir).first()
    scored = scoring.score_samples(
        read_table(spark, data_dir, "sample_files"), models_dir, out_dir
    )
    return scored.table.where(
        F.lit(sizes.train_rows + sizes.val_rows + sizes.test_rows > 0)
    )


def csv_train_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all models from CSV exports of main-text features, then rescore the raw samples.

    Each test sample has a `training_score` from its CSV record and a `raw_score` from only its
    folder and the saved model. The scores match, which shows that the export is lossless.
    """
    files = read_table(spark, data_dir, "sample_files")
    out_dir = resolve_output_folder(spark, "from-csv")
    options = FeatureOptions(text=TextSource(main_only=True))
    models_dir = f"{out_dir}/models"
    features = build_feature_table(files, f"{out_dir}/wide", options).table
    page_labels = build_label_table(files, f"{out_dir}/labels").table
    training.train_from_csv(
        spark,
        write_feature_csv(features, f"{out_dir}/feature-csv"),
        csv_tables.replace_csv(page_labels, f"{out_dir}/label-csv"),
        models_dir,
    )
    test_scores = outputs.read(spark, f"{models_dir}/reports/test_predictions")
    rescored = scoring.score_samples(files, models_dir, f"{out_dir}/scores").table
    return test_scores.selectExpr(
        "model", "id", "y_true AS label", "score AS training_score"
    ).join(rescored.selectExpr("model", "id", "score AS raw_score"), ["model", "id"])


def continue_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue boosting every stored model on the labelled corpus.

    Return the held-out scores from before and after the added trees.
    """
    table_names = ("collected_pages", "page_labels", "model_bundles")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return training.continue_tree_models(
        *tables, resolve_output_folder(spark, "models")
    ).table


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL model's train and validation loss per tree, and its early stopping point."""
    data = _build_scalar_training_set(spark, data_dir, URL_FEATURES)
    return build_loss_curve(
        data,
        fit_boosted_trees(
            data, inputs.make_unscaled_inputs(URL_FEATURES), BoostingOptions()
        ),
    )


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the three numeric tree models by total split gain."""
    out_dir = resolve_output_folder(spark, "models")
    data = build_training_set(spark, data_dir, out_dir)
    return training.write_gain_importance(
        training.train_tree_models(data, training.NUMERIC_MODELS, out_dir), out_dir
    )


def score_unlabelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the URL model, then use the saved model to classify pages without a valid label."""
    features = page_scalar_features(spark, data_dir).select(
        "id", "domain", *URL_FEATURES
    )
    page_labels = read_table(spark, data_dir, "page_labels")
    return training.classify_unlabelled(
        features, page_labels, resolve_output_folder(spark, "models")
    )
