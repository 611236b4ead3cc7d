"""Exact ROC and precision-recall metrics from a table of `model`, `split`, `y_true` and `score`.

Rows are first aggregated by score, which removes skew from tied scores. Cumulative counts are then
computed over range partitions, so no single task has to process all of a model's scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.operators.ordering import (
    with_running_totals,
    partition_by_range,
    with_lag_and_lead,
)

KEYS = ("model", "split")
TARGET_RECALL = 0.95


def is_valid_score_row() -> Column:
    """Return whether `y_true` is 0 or 1 and `score` is neither null nor NaN."""
    return (
        F.coalesce(F.col("y_true").isin(0, 1), F.lit(False))
        & F.isnotnull("score")
        & ~F.isnan("score")
    )


def class_counts(positive_alias: str, negative_alias: str) -> list[Column]:
    """Return aggregate expressions that count positive and negative rows, with these aliases."""
    y_true = F.col("y_true")
    return [
        F.count_if(y_true == 1).alias(positive_alias),
        F.count_if(y_true == 0).alias(negative_alias),
    ]


def _score_descending() -> list[Column]:
    return [-F.col("score")]


def _aggregate_by_score(scores: DataFrame) -> DataFrame:
    score_counts = (
        scores.where(is_valid_score_row())
        .groupBy(*KEYS, "score")
        .agg(*class_counts("new_tp", "new_fp"))
    )
    return partition_by_range(score_counts, KEYS, _score_descending())


def _sweep_thresholds(score_counts: DataFrame, **extra_amounts: Column) -> DataFrame:
    """Add cumulative true and false positive counts (`tp`, `fp`) by descending score threshold."""
    return with_running_totals(
        score_counts,
        KEYS,
        _score_descending(),
        tp=F.col("new_tp"),
        fp=F.col("new_fp"),
        **extra_amounts
    )


def _precision() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def _recall() -> Column:
    return F.try_divide("tp", "tp_total")


def curve_areas() -> list[Column]:
    """Return aggregates for class sizes, ROC-AUC and average precision over a threshold sweep.

    Each row of the sweep holds cumulative counts (`tp`, `fp`) and the increments at that threshold
    (`new_tp`, `new_fp`). A metric is null if a class it requires is missing.
    """
    positives = F.sum("new_tp")
    negatives = F.sum("new_fp")
    mann_whitney_u = F.sum(F.col("new_fp") * (F.col("tp") - F.col("new_tp") / 2))
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(mann_whitney_u, positives.cast("double") * negatives).alias("auc"),
        F.try_divide(F.sum(F.col("new_tp") * _precision()), positives).alias("ap"),
    ]


def summarize_ranking(
    scores: DataFrame, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Compute `curve_areas` and min/max thresholds meeting `target_recall` per model and split."""
    qualifying_score = F.when(_recall() >= target_recall, F.col("score"))
    threshold_bounds = (
        F.max(qualifying_score).alias("highest_on_target"),
        F.min(qualifying_score).alias("lowest_on_target"),
    )
    return (
        _sweep_thresholds(_aggregate_by_score(scores))
        .groupBy(*KEYS)
        .agg(*curve_areas(), *threshold_bounds)
    )


def _build_curve_points(
    sweep: DataFrame, point: dict[str, Column], endpoint: dict[str, Column]
) -> DataFrame:
    """Emit one `point` per row, plus one `endpoint` per model from its highest-scoring row."""
    point_row, endpoint_row = (
        F.struct(*(value.alias(name) for name, value in fields.items()))
        for fields in (point, point | endpoint)
    )
    points = F.when(F.col("place") == 1, F.array(endpoint_row, point_row)).otherwise(
        F.array(point_row)
    )
    return sweep.select("model", F.inline(points))


def roc_curve(scores: DataFrame) -> DataFrame:
    """Return each model's test split ROC curve from (0, 0), dropping evenly spaced inner points."""
    step = F.struct("new_tp", "new_fp")
    score_counts = _aggregate_by_score(scores.where(F.col("split") == "test"))
    score_counts = with_lag_and_lead(score_counts, KEYS, _score_descending(), step)
    is_corner = F.isnull("previous") | ~step.eqNullSafe(F.col("next"))
    zero = F.lit(0).cast("bigint")

    def build_point(
        point_no: Column, threshold: Column, tp: Column, fp: Column
    ) -> dict[str, Column]:
        rates = {
            "tpr": F.try_divide(tp, "tp_total"),
            "fpr": F.try_divide(fp, "fp_total"),
        }
        return {
            "point_no": point_no,
            "threshold": threshold,
            "tp": tp,
            "fp": fp,
            **rates,
        }

    return _build_curve_points(
        _sweep_thresholds(score_counts, place=is_corner.cast("int")).where(is_corner),
        build_point(F.col("place"), F.col("score"), F.col("tp"), F.col("fp")),
        build_point(zero, F.lit(None).cast("double"), zero, zero),
    )


def pr_curve(scores: DataFrame) -> DataFrame:
    """Return each model's precision-recall curve on the test split.

    Points are numbered by ascending threshold and end at precision 1, recall 0.
    """
    sweep = _sweep_thresholds(
        _aggregate_by_score(scores.where(F.col("split") == "test")), place=F.lit(1)
    )
    num_thresholds = F.col("place_total")
    return _build_curve_points(
        sweep,
        {
            "point_no": num_thresholds - F.col("place"),
            "threshold": F.col("score"),
            "precision": _precision(),
            "recall": _recall(),
        },
        {
            "point_no": num_thresholds,
            "threshold": F.lit(None).cast("double"),
            "precision": F.lit(1.0),
            "recall": F.lit(0.0),
        },
    )
