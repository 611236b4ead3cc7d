"""Extract per-page features and text. Each page is processed independently, without a shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions import html, urls
from lurescope.functions.main_text import main_text
from lurescope.functions.strings import is_blank, coalesce_or_empty
from lurescope.sources.tables import spread

SCALAR_FEATURES = ("meta_is_https", "status", *urls.URL_FEATURES, *html.HTML_FEATURES)

# Used when the whole corpus has no text, so that the vocabulary is not empty.
PLACEHOLDER_TEXT = "dummy"


class TextSource(NamedTuple):
    """Text extraction settings. A model must use the same settings for training and inference.

    By default only tags are stripped; `main_only` also removes boilerplate. Saved models expect the
    first 100,000 characters. A `max_length` of 0 disables truncation.
    """

    main_only: bool = False
    max_length: int = 100_000


def with_url_features(df: DataFrame, url_column: str = "url") -> DataFrame:
    """Add the 14 URL features of a non-null URL column."""
    parts = urls.url_parts(F.col(url_column))
    return df.withColumns(parts).select(*df.columns, *urls.url_features(url_column))


def with_visible_text(pages: DataFrame) -> DataFrame:
    """Add each page's `outline` and its `visible_text`."""
    return pages.withColumn("outline", html.build_outline("html")).withColumn(
        "visible_text", html.visible_text("outline")
    )


def with_html_features(pages: DataFrame) -> DataFrame:
    """Add the nine HTML features. Null HTML is treated as empty."""
    parsed = with_visible_text(pages).withColumn("markers", F.lower("outline"))
    return parsed.select(
        *pages.columns, *html.html_features("html", "visible_text", "markers")
    )


def with_model_text(pages: DataFrame, source: TextSource = TextSource()) -> DataFrame:
    """Add the model input `text` (empty if blank) and a `truncated` flag."""
    full_text = F.col("whole_text")
    text = F.col("text")
    pages = pages.withColumn(
        "whole_text", main_text("html") if source.main_only else html.strip_tags("html")
    )
    pages = pages.withColumn(
        "text",
        full_text.substr(1, source.max_length) if source.max_length else full_text,
    )
    return pages.withColumns(
        {
            "text": F.when(is_blank(text), "").otherwise(text),
            "truncated": F.octet_length(text) < F.octet_length(full_text),
        }
    ).drop("whole_text")


def with_corpus_text(pages: DataFrame, source: TextSource = TextSource()) -> DataFrame:
    """Apply `with_model_text`, falling back to `PLACEHOLDER_TEXT` if no page has any text.

    The check short-circuits at the first page with text.
    """
    has_no_text = with_model_text(pages, source).where(F.col("text") != "").isEmpty()
    pages = with_model_text(spread(pages), source)
    return pages.withColumn("text", F.lit(PLACEHOLDER_TEXT)) if has_no_text else pages


def extract_scalar_features(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return `id`, the final `url`, the stored `domain`, `keep` columns and `SCALAR_FEATURES`."""
    selected = pages.select(
        "id",
        urls.resolve_final_url().alias("url"),
        coalesce_or_empty("domain").alias("domain"),
        *keep,
        F.zeroifnull(F.col("is_https").cast("int")).alias("meta_is_https"),
        "status",
        "html",
    )
    return with_html_features(with_url_features(selected)).drop("html")


def extract_model_features(
    pages: DataFrame, keep: Sequence[str] = (), source: TextSource = TextSource()
) -> DataFrame:
    """Extract all inputs a saved model may need: each page's scalar features and text."""
    return extract_scalar_features(with_model_text(pages, source), keep=[*keep, "text"])


def unpivot_features(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the scalar features into `feature` and `value` columns, replacing nulls with 0."""
    values = F.array(*(F.zeroifnull(name).cast("double") for name in SCALAR_FEATURES))
    pairs = F.arrays_zip(
        F.lit(list(SCALAR_FEATURES)).alias("feature"), values.alias("value")
    )
    return features.select(*keys, F.inline(pairs))


def compute_scaler_stats(feature_values: DataFrame) -> DataFrame:
    """Compute each feature's mean and population stddev. Constant features get a scale of 1."""
    has_variance = F.min("value") < F.max("value")
    stddev = F.when(has_variance, F.stddev_pop("value"))
    return feature_values.groupBy("feature").agg(
        F.count("*").alias("train_rows"),
        F.avg("value").alias("mean"),
        stddev.otherwise(0.0).alias("std"),
        stddev.otherwise(1.0).alias("scale"),
    )
