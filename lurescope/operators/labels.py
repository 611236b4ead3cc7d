"""Parse labels from metadata, backfill and validate them, and join them to pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.metadata import label_value, parse_metadata, string_value
from lurescope.functions.urls import resolve_final_url
from lurescope.operators.crawl import list_entries
from lurescope.operators.domains import SuffixRules
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.schemas import METADATA_FILE

CLASSES = (0, 1)


def select_metadata_files(sample_files: DataFrame) -> DataFrame:
    """Return the metadata file of every folder that has one."""
    return sample_files.where(F.col("file_name") == METADATA_FILE)


def parse_metadata_labels(sample_files: DataFrame) -> DataFrame:
    """Parse each metadata file's label; null if the file is unreadable or has no integer label."""
    label = F.col("label")
    parsed = select_metadata_files(sample_files).select(
        "id", parse_metadata(F.col("content")).label.alias("label")
    )
    return parsed.withColumn("label", label_value(label))


def backfill(sample_files: DataFrame, url_lists: DataFrame) -> DataFrame:
    """Backfill missing labels from the URL lists and report the outcome for each metadata file.

    Phishing takes precedence over benign. `new_content` is the file content with the label added
    and everything else unchanged.
    """
    entries = list_entries(url_lists).where(
        F.col("label").isin(*CLASSES) & ~F.col("url").startswith("#")
    )
    url_labels = entries.groupBy("url").agg(F.max("label").alias("listed_as"))
    metadata = F.col("metadata")
    content = F.col("content")
    has_label = F.array_contains(F.json_object_keys(content), "label")
    skip_reason = F.when(metadata.isNull(), "unreadable").when(has_label, "has_label")
    files = select_metadata_files(sample_files).withColumn(
        "metadata", parse_metadata(content)
    )
    files = files.withColumn("settled", skip_reason)
    # To avoid skew, skipped files and files without a URL get a unique join key. It never matches
    # because no entry starts with "#". Their content is set to null so that it is not shuffled.
    lookup_url = F.when(F.isnull("settled"), string_value(metadata.url))
    files = files.select(
        "id",
        "settled",
        F.when(lookup_url.isNotNull(), content).alias("content"),
        F.coalesce(lookup_url, F.concat(F.lit("#"), "id")).alias("url"),
    )
    new_label = F.col("listed_as")
    outcome = F.when(new_label.isNotNull(), "updated").otherwise(
        F.coalesce("settled", F.lit("unknown"))
    )
    closing_brace_pattern = r"\s*+\}\s*+\z"
    new_content = F.concat(
        F.regexp_replace(content, closing_brace_pattern, ""),
        F.lit(', "label": '),
        new_label,
        F.regexp_extract(content, closing_brace_pattern, 0),
    )
    return files.join(broadcast_if_small(url_labels), "url", "left").select(
        "id",
        outcome.alias("outcome"),
        new_label.alias("new_label"),
        new_content.alias("new_content"),
    )


def count_labels_per_id(page_labels: DataFrame) -> DataFrame:
    """Count label rows per id so that duplicate ids do not fan out in a join."""
    label = F.col("label")
    return page_labels.groupBy("id").agg(
        F.count("*").alias("label_rows"),
        F.count_if(label == 0).alias("benign_rows"),
        F.count_if(label == 1).alias("phish_rows"),
    )


def _consensus_label() -> Column:
    has_benign = F.col("benign_rows") > 0
    has_phish = F.col("phish_rows") > 0
    return F.when(has_benign != has_phish, has_phish.cast("int"))


def _is_conflict() -> Column:
    return F.least("benign_rows", "phish_rows") > 0


def get_valid_labels(page_labels: DataFrame) -> DataFrame:
    """Return `id` and `label` for each id whose valid label rows agree."""
    return (
        count_labels_per_id(page_labels)
        .select("id", _consensus_label().alias("label"))
        .dropna(subset="label")
    )


def with_label_status(pages: DataFrame, page_labels: DataFrame) -> DataFrame:
    """Add each page's consensus `label` and a `label_status` that explains any null label."""
    label = _consensus_label()
    status = (
        F.when(F.isnull("label_rows"), "missing")
        .when(label.isNotNull(), "ok")
        .when(_is_conflict(), "conflict")
    )
    return pages.join(count_labels_per_id(page_labels), "id", "left").select(
        *pages.columns,
        label.alias("label"),
        status.otherwise("invalid").alias("label_status"),
        F.zeroifnull("label_rows").alias("label_rows"),
    )


def get_rejected_labels(pages: DataFrame, page_labels: DataFrame) -> DataFrame:
    """Return distinct label rows excluded from training, with a `reason` and a `copies` count."""
    conflicting_ids = (
        count_labels_per_id(page_labels)
        .where(_is_conflict())
        .select("id", F.lit(True).alias("contested"))
    )
    reason = (
        F.when(F.isnull("has_page"), "no_page")
        .when(F.isnull("label") | ~F.col("label").isin(*CLASSES), "invalid")
        .when(F.col("contested"), "conflict")
    )
    return (
        page_labels.groupBy("id", "label")
        .agg(F.count("*").alias("copies"))
        .join(pages.select("id", F.lit(True).alias("has_page")), "id", "left")
        .join(conflicting_ids, "id", "left")
        .select("id", "label", reason.alias("reason"), "copies")
        .dropna(subset="reason")
    )


def label_join(pages: DataFrame, page_labels: DataFrame) -> DataFrame:
    """Join pages to their non-null labels, keeping duplicates, conflicts and invalid values.

    Every matching label row produces an output row, so a hot id cannot be pre-aggregated. Both
    sides are plain scans, which lets adaptive query execution split that id over several tasks.
    """
    return pages.select("id", "url", "domain").join(
        page_labels.where(F.isnotnull("label")), "id"
    )


def audit_label_join(
    pages: DataFrame, page_labels: DataFrame, rules: SuffixRules
) -> DataFrame:
    """Summarise the page-label join in one row: sizes, unmatched rows, class balance, domains."""
    url = resolve_final_url() if "final_url" in pages.columns else F.col("url")
    page_domains = rules.with_domain(pages.select("id", url.alias("url"))).select(
        "id", "domain"
    )
    has_page = F.isnotnull("domain")
    has_label = F.isnotnull("label_rows")

    def sum_if(value: Column, condition: Column = has_page) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    label_rows = F.col("label_rows")
    benign_rows = F.col("benign_rows")
    phish_rows = F.col("phish_rows")
    return page_domains.join(count_labels_per_id(page_labels), "id", "full").agg(
        F.count_if(has_page).alias("page_rows"),
        sum_if(label_rows, has_label).alias("label_rows"),
        sum_if(label_rows).alias("joined_rows"),
        sum_if(benign_rows).alias("benign_rows"),
        sum_if(phish_rows).alias("phish_rows"),
        sum_if(label_rows - benign_rows - phish_rows).alias("other_rows"),
        F.count_if(~has_label).alias("pages_without_label"),
        sum_if(label_rows, ~has_page).alias("labels_without_page"),
        F.count_distinct(F.when(has_label, F.col("domain"))).alias("domain_groups"),
    )
