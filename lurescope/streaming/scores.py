"""Streaming model inference on pages and monitoring of labelled scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.models import scoring
from lurescope.models.bundles import load_models
from lurescope.models.preparation import Preparation
from lurescope.operators import thresholds
from lurescope.operators.ranking_metrics import KEYS
from lurescope.streaming.sinks import LiveTable, append_rows, upsert_changes


def alert_on_pages(
    pages_df: DataFrame,
    bundles_df: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Append an alert for every page that a stored model flags. The query is stateless."""
    features_df = Preparation.of_models(bundles_df).features(
        pages_df, keep=["fetched_at"]
    )
    models, _ = load_models(bundles_df, features_df)
    scored_df = scoring.score(features_df, models, ["id", "url", "fetched_at"])
    return append_rows(
        scored_df.where(F.col("predicted") == 1).drop("margin", "predicted"),
        out_dir,
        interval,
    )


def track_threshold_counts(
    scores_df: DataFrame, out_dir: str, interval: str | None = None
) -> LiveTable:
    """Track confusion matrix counts and F1 at every candidate threshold.

    The state and the stored table hold a histogram of 20 rows per model and split. Counts are
    derived from it at read time.
    """
    histogram = upsert_changes(
        thresholds.build_threshold_histogram(scores_df),
        [*KEYS, "reached"],
        out_dir,
        interval,
    )
    return LiveTable(
        histogram.query, lambda: thresholds.compute_threshold_counts(histogram.read())
    )
