"""Queries on threat feeds, popularity rankings and the URL lists built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.jobs import lists
from lurescope.operators import feeds
from lurescope.operators.domains import SuffixRules
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table


def feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every http(s) URL from the text and CSV feeds, with its position."""
    return feeds.feed_urls(read_table(spark, data_dir, "feed_lines"))


def feed_filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rejection rules that each distinct feed URL matches."""
    return feeds.with_filter_flags(feed_urls(spark, data_dir).select("url").distinct())


def feed_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid feed URLs and number them in order of first appearance."""
    return feeds.first_seen(feed_urls(spark, data_dir).where(feeds.is_kept()))


def feed_one_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid feed URL for each registrable domain."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    return feeds.one_per_domain(
        feed_urls(spark, data_dir).where(feeds.is_kept()), rules
    )


def feed_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's filter rejections and the new URLs and domains it contributes."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    return feeds.filter_funnel(read_table(spark, data_dir, "feed_lines"), rules)


def ranked_domains_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of all popularity rankings, regardless of header format."""
    return feeds.ranked_domains(read_table(spark, data_dir, "ranking_lines"))


def list_domain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that would appear in both the phishing and the benign list."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    feed_lines = read_table(spark, data_dir, "feed_lines")
    return feeds.domain_conflicts(
        feed_lines, read_table(spark, data_dir, "ranking_lines"), rules
    )


def build_phish_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the phishing list: up to 2,000 shuffled feed URLs, one per domain."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    feed_lines = read_table(spark, data_dir, "feed_lines")
    result = lists.build_phish_list(
        feed_lines, rules, resolve_output_folder(spark, "phish-list")
    )
    return result.table.withColumn("position", F.col("position").cast("int"))


def build_benign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the benign list: the home pages of up to 2,000 shuffled popular domains."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    ranking_lines = read_table(spark, data_dir, "ranking_lines")
    result = lists.build_benign_list(
        ranking_lines, rules, resolve_output_folder(spark, "benign-list")
    )
    return result.table.withColumn("position", F.col("position").cast("int"))


def csv_feed_to_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each CSV feed as a list of distinct, normalised URLs."""
    feed_lines = read_table(spark, data_dir, "feed_lines")
    return lists.convert_csv_feeds(
        feed_lines, resolve_output_folder(spark, "csv-lists")
    ).table
