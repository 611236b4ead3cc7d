"""Queries that stream all available rows of a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.operators.domains import SuffixRules
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table, spread, stream_table
from lurescope.streaming.crawl_log import track_fetch_health, track_url_state
from lurescope.streaming.feeds import track_feed_domains
from lurescope.streaming.samples import ingest_samples
from lurescope.streaming.scores import alert_on_pages, track_threshold_counts


def stream_feed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the first valid URL and the occurrence count of every domain."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    feed_lines = stream_table(spark, data_dir, "feed_lines")
    return track_feed_domains(
        feed_lines, rules, resolve_output_folder(spark, "feed-domains")
    ).when_done()


def stream_sample_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sample once, when both of its files have arrived."""
    files = stream_table(spark, data_dir, "sample_files")
    samples = ingest_samples(files, resolve_output_folder(spark, "samples")).when_done()
    pages = samples.where(F.col("outcome") == "loaded").drop("raw_meta", "outcome")
    return pages.withColumn("html", F.length("html")).withColumnRenamed(
        "html", "html_len"
    )


def stream_page_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per stored model and flagged page."""
    backlog = read_table(spark, data_dir, "collected_pages")
    pages = spread(stream_table(spark, data_dir, "collected_pages"), sized_like=backlog)
    bundles = read_table(spark, data_dir, "model_bundles")
    return alert_on_pages(
        pages, bundles, resolve_output_folder(spark, "alerts")
    ).when_done()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and failed fetches per hour and label."""
    return track_fetch_health(
        stream_table(spark, data_dir, "fetch_log"),
        resolve_output_folder(spark, "health"),
    ).when_done()


def stream_url_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest crawl result for every URL."""
    return track_url_state(
        stream_table(spark, data_dir, "fetch_log"),
        resolve_output_folder(spark, "url-state"),
    ).when_done()


def stream_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track confusion counts and F1 per model and split at all 19 candidate thresholds."""
    scores = stream_table(spark, data_dir, "model_scores")
    return track_threshold_counts(
        scores, resolve_output_folder(spark, "threshold-counts")
    ).when_done()
