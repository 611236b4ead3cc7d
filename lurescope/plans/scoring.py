"""Queries that apply the stored models."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.jobs import scoring
from lurescope.models.bundles import load_models
from lurescope.models.scoring import extract_input_values
from lurescope.operators.features import extract_model_features
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table, spread


def bundle_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's non-zero inputs per page, using its own scaling and vocabulary."""
    features = extract_model_features(
        spread(read_table(spark, data_dir, "collected_pages"))
    )
    models, _ = load_models(read_table(spark, data_dir, "model_bundles"), features)
    return extract_input_values(features, models)


def score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored model's margin, score and class for every page."""
    pages = read_table(spark, data_dir, "collected_pages")
    bundles = read_table(spark, data_dir, "model_bundles")
    return scoring.score_pages(
        pages, bundles, resolve_output_folder(spark, "predictions")
    ).table


def score_feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the risk of every feed URL before it is crawled, using the URL-only models."""
    feed_lines = read_table(spark, data_dir, "feed_lines")
    bundles = read_table(spark, data_dir, "model_bundles")
    return scoring.score_feed_urls(feed_lines, bundles)
