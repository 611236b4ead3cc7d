"""Decision thresholds tuned on validation scores, and the resulting test metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.operators.domains import group_key
from lurescope.operators.joins import broadcast_if_small
from lurescope.operators.ranking_metrics import (
    KEYS,
    class_counts,
    is_valid_score_row,
    summarize_ranking,
)
from lurescope.sources.scratch import checkpoint

# The candidate thresholds are 1/20, 2/20, ..., 19/20.
GRID = 20
DEFAULT_THRESHOLD = 0.5
AUC_TIE_DECIMALS = 9


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def _f1(tp: Column, errors: Column) -> Column:
    return _safe_divide(tp * 2, tp * 2 + errors)


def _filter_valid_scores(scores: DataFrame, split: str) -> DataFrame:
    return scores.where(is_valid_score_row() & (F.col("split") == split))


def build_threshold_histogram(scores: DataFrame) -> DataFrame:
    """Count valid rows per model, split and number of candidate thresholds their score meets."""
    score = F.col("score")
    nearest_step = F.rint(F.greatest(F.lit(0.0), F.least(score, F.lit(1.0))) * GRID)
    bucket = (nearest_step - (score < nearest_step / GRID).cast("int")).cast("int")
    valid_scores = scores.where(is_valid_score_row())
    return valid_scores.groupBy(*KEYS, bucket.alias("reached")).agg(
        *class_counts("positives", "negatives")
    )


def compute_threshold_counts(histogram: DataFrame) -> DataFrame:
    """Compute confusion counts and F1 per candidate threshold from `build_threshold_histogram`."""
    is_flagged = F.col("reached") >= F.col("step")
    cells = {
        "tp": (is_flagged, "positives"),
        "fp": (is_flagged, "negatives"),
        "fn": (~is_flagged, "positives"),
        "tn": (~is_flagged, "negatives"),
    }
    return (
        histogram.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(GRID - 1))))
        .groupBy(*KEYS, "step", (F.col("step") / GRID).alias("threshold"))
        .agg(
            *(
                F.sum(condition.cast("int") * F.col(count_col)).alias(name)
                for name, (condition, count_col) in cells.items()
            )
        )
        .withColumn("f1", _f1(F.col("tp"), F.col("fp") + F.col("fn")))
    )


def find_best_f1_thresholds(scores: DataFrame) -> DataFrame:
    """Return the threshold that maximises each model's validation F1, taking the lowest on ties."""
    counts = compute_threshold_counts(
        build_threshold_histogram(scores.where(F.col("split") == "val"))
    )
    candidate = F.struct("threshold", "f1", "tp", "fp", "fn")
    best = F.max_by(candidate, F.struct("f1", -F.col("step")))
    return counts.groupBy("model").agg(best.alias("best")).select("model", "best.*")


def predictions(scores: DataFrame) -> DataFrame:
    """Classify the valid test rows at their model's best validation threshold."""
    thresholds = broadcast_if_small(
        find_best_f1_thresholds(scores).select("model", "threshold")
    )
    test_scores = (
        _filter_valid_scores(scores, "test")
        .join(thresholds, "model", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
    )
    y_pred = (F.col("score") >= F.col("threshold")).cast("int")
    return test_scores.select(
        "model", "id", "y_true", "score", "threshold", y_pred.alias("y_pred")
    )


def _confusion_counts(predictions_df: DataFrame, *keys: str) -> DataFrame:
    is_phish = F.col("y_true") == 1
    is_flagged = F.col("y_pred") == 1
    return predictions_df.groupBy(*keys).agg(
        F.count_if(is_phish & is_flagged).alias("tp"),
        F.count_if(~is_phish & is_flagged).alias("fp"),
        F.count_if(is_phish & ~is_flagged).alias("fn"),
        F.count_if(~is_phish & ~is_flagged).alias("tn"),
    )


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return four rows per model, with the count for each pair of true and predicted class."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (y_true, y_pred, cases)"
    )
    return _confusion_counts(predictions_df, "model").selectExpr("model", stack_expr)


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class.

    The report also includes each model's accuracy and its macro and weighted averages.
    """
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    benign_support = tn + fp
    phish_support = tp + fn
    total = tp + fp + fn + tn
    benign = (
        _safe_divide(tn, tn + fn),
        _safe_divide(tn, benign_support),
        _f1(tn, fp + fn),
    )
    phish = (
        _safe_divide(tp, tp + fp),
        _safe_divide(tp, phish_support),
        _f1(tp, fp + fn),
    )
    null_metric = F.lit(None).cast("double")
    entries = {
        "0": (*benign, benign_support),
        "1": (*phish, phish_support),
        "accuracy": (null_metric, null_metric, (tp + tn) / total, total),
        "macro avg": (*((b + p) / 2 for b, p in zip(benign, phish)), total),
        "weighted avg": (
            *(
                (b * benign_support + p * phish_support) / total
                for b, p in zip(benign, phish)
            ),
            total,
        ),
    }
    cells = [
        cell for entry, metrics in entries.items() for cell in (F.lit(entry), *metrics)
    ]
    report = F.stack(F.lit(len(entries)), *cells).alias(
        "entry", "precision", "recall", "f1", "support"
    )
    return _confusion_counts(predictions_df, "model").select("model", report)


def _select_recall_thresholds(summary: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Select each model's `max` and `first` validation thresholds from `summarize_ranking`."""

    def get_val_threshold(name: str) -> Column:
        return F.coalesce(_value_for_split("val", name), F.lit(DEFAULT_THRESHOLD))

    threshold_aggs = (
        get_val_threshold("highest_on_target").alias("max"),
        get_val_threshold("lowest_on_target").alias("first"),
    )
    return summary.groupBy("model").agg(*threshold_aggs, *extra_aggs)


def _value_for_split(split: str, name: str) -> Column:
    return F.max(F.when(F.col("split") == split, F.col(name)))


def _metrics_at_threshold(threshold_col: str) -> dict[str, Column]:
    """Build metric aggregates that treat scores at or above `threshold_col` as positive."""
    is_phish = F.col("y_true") == 1
    is_flagged = F.col("score") >= F.col(threshold_col)
    tp = F.count_if(is_phish & is_flagged)
    flagged_count = F.count_if(is_flagged)
    return {
        "flagged": flagged_count,
        "precision": _safe_divide(tp, flagged_count),
        "recall": _safe_divide(tp, F.count_if(is_phish)),
        "f1": _f1(tp, F.count_if(is_phish != is_flagged)),
        "accuracy": F.avg((is_phish == is_flagged).cast("int")),
    }


def evaluate_recall_targets(scores: DataFrame) -> DataFrame:
    """Compute test precision and recall at thresholds that meet the validation recall target.

    Mode `max` takes the highest such threshold. Mode `first` takes the lowest, which flags every
    validation row and so shows the base rate.
    """
    recall_thresholds = _select_recall_thresholds(summarize_ranking(scores))
    thresholds = broadcast_if_small(
        recall_thresholds.unpivot("model", ["max", "first"], "mode", "threshold")
    )
    metrics = _metrics_at_threshold("threshold")
    test_scores = (
        _filter_valid_scores(scores, "test")
        .join(thresholds, "model")
        .select(*thresholds.columns, "y_true", "score")
    )
    with_untested_models = test_scores.unionByName(thresholds, allowMissingColumns=True)
    return with_untested_models.groupBy(*thresholds.columns).agg(
        *(metrics[name].alias(name) for name in ("flagged", "precision", "recall"))
    )


def compute_model_thresholds(scores: DataFrame) -> DataFrame:
    """Compute both validation thresholds and the test `auc` and `ap` per model with valid rows."""
    test_metrics = (
        _value_for_split("test", name).alias(name) for name in ("auc", "ap")
    )
    best_f1 = find_best_f1_thresholds(scores).select(
        "model", F.col("threshold").alias("f1_threshold")
    )
    return (
        _select_recall_thresholds(summarize_ranking(scores), *test_metrics)
        .join(best_f1, "model", "left")
        .fillna({"f1_threshold": DEFAULT_THRESHOLD})
        .select(
            "model", "auc", "ap", "f1_threshold", F.col("max").alias("recall_threshold")
        )
    )


def compute_model_metrics(scores: DataFrame) -> DataFrame:
    """Compute summary metrics for every model that has valid test rows."""
    thresholds = broadcast_if_small(compute_model_thresholds(scores))
    at_best_f1 = _metrics_at_threshold("f1_threshold")
    at_target = _metrics_at_threshold("recall_threshold")
    return (
        _filter_valid_scores(scores, "test")
        .join(thresholds, "model")
        .groupBy("model")
        .agg(
            F.count("*").alias("test_rows"),
            *(F.any_value(name).alias(name) for name in ("auc", "ap", "f1_threshold")),
            at_best_f1["accuracy"].alias("accuracy"),
            at_best_f1["f1"].alias("f1"),
            F.any_value("recall_threshold").alias("recall_threshold"),
            at_target["precision"].alias("precision_at_target"),
            at_target["recall"].alias("recall_at_target"),
        )
    )


def rank_by_auc(metrics: DataFrame) -> DataFrame:
    """Rank `compute_model_metrics` rows by ROC-AUC. The global window holds one row per model."""
    auc_window = Window.orderBy(
        F.round("auc", AUC_TIE_DECIMALS).desc_nulls_last(), "model"
    )
    return metrics.withColumn("auc_rank", F.row_number().over(auc_window))


def errors_by_domain(predictions_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each model's misclassifications by domain, with each domain's share of the total."""
    per_page = _confusion_counts(predictions_df, "model", "id").join(
        pages.select("id", "domain"), "id", "left"
    )
    errors = F.col("false_positives") + F.col("false_negatives")
    per_domain = checkpoint(
        per_page.groupBy("model", group_key().alias("group_key"))
        .agg(
            F.sum(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("cases"),
            F.sum("fp").alias("false_positives"),
            F.sum("fn").alias("false_negatives"),
        )
        .where(errors > 0)
    )
    totals = broadcast_if_small(
        per_domain.groupBy("model").agg(F.sum(errors).alias("all_errors"))
    )
    return (
        per_domain.join(totals, "model")
        .withColumn("error_share", errors / F.col("all_errors"))
        .drop("all_errors")
    )
