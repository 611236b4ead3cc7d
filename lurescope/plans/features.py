"""Queries that extract page text and scalar features and build feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.main_text import classify_blocks, main_text
from lurescope.jobs.features import (
    FeatureOptions,
    build_feature_table,
    export_feature_table,
    refresh_scalar_features,
)
from lurescope.operators import features, sketches
from lurescope.operators.labels import get_valid_labels
from lurescope.operators.splits import split_pages
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table, spread


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "collected_pages"))


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's browser-visible text and its length."""
    parsed = features.with_visible_text(_read_pages(spark, data_dir))
    return parsed.select(
        "id",
        F.col("visible_text").alias("text"),
        F.length("visible_text").alias("text_len"),
    )


def main_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text without menus and footers, one block per line."""
    texts = _read_pages(spark, data_dir).select("id", main_text("html").alias("text"))
    return texts.withColumn("text_len", F.length("text"))


def layout_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page in `layout_pages`, with its share of the visible text.

    A share near 0 or 1 on a long page suggests that boilerplate removal fails on that layout.
    """
    pages = spread(read_table(spark, data_dir, "layout_pages"), "page_id")
    texts = features.with_visible_text(pages).select(
        "page_id",
        main_text("html").alias("text"),
        F.length("visible_text").alias("visible_len"),
    )
    return texts.withColumn("main_share", F.try_divide(F.length("text"), "visible_len"))


def layout_text_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every text block in `layout_pages` as main text or boilerplate, with the reason."""
    pages = spread(read_table(spark, data_dir, "layout_pages"), "page_id")
    return pages.select("page_id", F.inline(classify_blocks("html")))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page's input text for the text models."""
    return features.with_corpus_text(
        read_table(spark, data_dir, "collected_pages")
    ).select("id", "text", "truncated")


def html_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine structural HTML features of every page."""
    return features.with_html_features(
        _read_pages(spark, data_dir).select("id", "html")
    ).drop("html")


def page_scalar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 25 scalar features of every page: metadata, URL and HTML."""
    return features.extract_scalar_features(_read_pages(spark, data_dir))


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and scale of each scalar feature on the train split."""
    pages = read_table(spark, data_dir, "collected_pages")
    page_labels = read_table(spark, data_dir, "page_labels")
    train = split_pages(pages, page_labels).where(F.col("split") == "train")
    values = features.unpivot_features(
        page_scalar_features(spark, data_dir).join(train.select("id"), "id")
    )
    return features.compute_scaler_stats(values)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quantiles of each scalar feature per class."""
    page_labels = get_valid_labels(read_table(spark, data_dir, "page_labels"))
    return sketches.estimate_feature_quantiles(
        page_scalar_features(spark, data_dir).join(page_labels, "id")
    )


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature table from the raw sample folders."""
    return build_feature_table(
        read_table(spark, data_dir, "sample_files"),
        resolve_output_folder(spark, "features"),
    ).table


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature table as CSV in id order, and return the records read back."""
    table = feature_table_build(spark, data_dir)
    return export_feature_table(
        table, resolve_output_folder(spark, "feature-csv")
    ).table


def build_main_text_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature table from untruncated main text, without menus and footers."""
    options = FeatureOptions(text=features.TextSource(main_only=True, max_length=0))
    files = read_table(spark, data_dir, "sample_files")
    return build_feature_table(
        files, resolve_output_folder(spark, "features"), options
    ).table


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's scalar features, then update them incrementally for the new samples."""
    pages = read_table(spark, data_dir, "collected_pages")
    files = read_table(spark, data_dir, "sample_files")
    return refresh_scalar_features(
        pages, files, resolve_output_folder(spark, "scalar-features")
    ).table
