"""Queries on labels and the train/validation/test split of the labelled pages."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.urls import resolve_final_url
from lurescope.jobs.labels import (
    audit_join,
    backfill_labels,
    build_label_table,
    quarantine_labels,
)
from lurescope.operators import labels, splits
from lurescope.operators.domains import SuffixRules
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table


def _read_pages_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "collected_pages"),
        read_table(spark, data_dir, "page_labels"),
    )


def label_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labels found in the sample folders' metadata."""
    return build_label_table(
        read_table(spark, data_dir, "sample_files"),
        resolve_output_folder(spark, "labels"),
    ).table


def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sample labels from the URL lists and return the outcome per sample."""
    files = read_table(spark, data_dir, "sample_files")
    url_lists = read_table(spark, data_dir, "url_lists")
    return backfill_labels(
        files, url_lists, resolve_output_folder(spark, "backfill")
    ).table


def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pages with the raw label file."""
    return labels.label_join(*_read_pages_and_labels(spark, data_dir))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's valid label or the reason it has none; quarantine rejected label rows."""
    pages, page_labels = _read_pages_and_labels(spark, data_dir)
    quarantine_labels(
        pages, page_labels, resolve_output_folder(spark, "rejected-labels")
    )
    return labels.with_label_status(pages.select("id"), page_labels)


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid, conflicting and orphaned label rows for correction."""
    return quarantine_labels(
        *_read_pages_and_labels(spark, data_dir),
        resolve_output_folder(spark, "rejected-labels")
    ).table


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row audit of the join between pages and labels."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    return audit_join(*_read_pages_and_labels(spark, data_dir), rules).table


def domain_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled pages 70/15/15, grouped by domain."""
    return splits.split_pages(*_read_pages_and_labels(spark, data_dir))


def landing_domain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled pages by landing domain to prevent data leakage through redirects."""
    pages, page_labels = _read_pages_and_labels(spark, data_dir)
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    return splits.split_pages(
        rules.with_domain(pages, resolve_final_url()), page_labels
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, dominant domains and leakage through redirects, per split."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    pages = read_table(spark, data_dir, "collected_pages")
    return splits.audit_splits(pages, domain_group_split(spark, data_dir), rules)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that correct class imbalance in the train split."""
    return splits.compute_class_weights(domain_group_split(spark, data_dir))
