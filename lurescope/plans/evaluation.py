"""Queries that evaluate models from their held-out scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.jobs.evaluation import compare_models, write_predictions
from lurescope.operators import ranking_metrics, sketches, thresholds
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and split."""
    summary = ranking_metrics.summarize_ranking(_read_scores(spark, data_dir))
    return summary.select("model", "split", "positives", "negatives", "auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, uninterpolated average precision per model and split."""
    scored_rows = (F.col("positives") + F.col("negatives")).alias("scored_rows")
    summary = ranking_metrics.summarize_ranking(_read_scores(spark, data_dir))
    return summary.select("model", "split", scored_rows, "positives", "ap")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision per model and split without sorting the scores."""
    return sketches.estimate_ranking_metrics(_read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's ROC curve on the test split."""
    return ranking_metrics.roc_curve(_read_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's precision-recall curve on the test split."""
    return ranking_metrics.pr_curve(_read_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1 on the validation split."""
    return thresholds.find_best_f1_thresholds(_read_scores(spark, data_dir))


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test precision and recall at the thresholds that reach 95% validation recall."""
    return thresholds.evaluate_recall_targets(_read_scores(spark, data_dir))


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test rows classified at each model's validation threshold."""
    return write_predictions(
        _read_scores(spark, data_dir), resolve_output_folder(spark, "predictions")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test rows by true and predicted class."""
    return thresholds.confusion_matrix(
        thresholds.predictions(_read_scores(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, with accuracy and averages."""
    return thresholds.classification_report(
        thresholds.predictions(_read_scores(spark, data_dir))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a comparison of all models' metrics, ranked by ROC-AUC."""
    return compare_models(
        _read_scores(spark, data_dir), resolve_output_folder(spark, "metrics")
    )


def errors_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test misclassifications by domain."""
    predictions_df = thresholds.predictions(_read_scores(spark, data_dir))
    return thresholds.errors_by_domain(
        predictions_df, read_table(spark, data_dir, "collected_pages")
    )
