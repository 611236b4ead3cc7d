"""Queries on the crawl queue, render attempts and fetch log."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.jobs.crawl import collect_crawl, compact_fetch_log
from lurescope.jobs.lists import write_resume_lists
from lurescope.operators import crawl, fetch_log, sketches
from lurescope.operators.domains import SuffixRules
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table, spread


def crawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawler's work queue: every list entry with its index, label and sample id."""
    return crawl.crawl_queue(read_table(spark, data_dir, "url_lists"))


def crawl_resume_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listed URLs that still have no stored page."""
    url_lists = read_table(spark, data_dir, "url_lists")
    log = read_table(spark, data_dir, "fetch_log")
    return write_resume_lists(
        url_lists, log, resolve_output_folder(spark, "resume-lists")
    ).table


def precheck_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide from the HEAD and GET responses whether each probed URL should be rendered."""
    return crawl.with_verdict(read_table(spark, data_dir, "url_probes")).select(
        "probe_id", "verdict", "passed"
    )


def final_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final render attempt of each fetch, allowing one retry."""
    return crawl.final_attempts(read_table(spark, data_dir, "render_attempts"))


def collector_text_len(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quick estimate of every rendered page's text length."""
    return crawl.rendered_text_lengths(
        spread(read_table(spark, data_dir, "render_attempts"), "probe_id")
    )


def crawl_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a crawl's pages, log and run summaries, and return one log row per completed probe."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    probes = read_table(spark, data_dir, "url_probes")
    attempts = read_table(spark, data_dir, "render_attempts")
    log = collect_crawl(
        probes, attempts, rules, resolve_output_folder(spark, "crawl")
    ).table
    return log.select(
        "probe_id",
        "url",
        "label",
        "sample_id",
        "domain",
        "is_https",
        "status",
        "text_len",
        "fetched_at",
        "list_index",
        "error",
        "attempts",
        "precheck",
    )


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored, failed and pending URLs of each crawl run."""
    rules = SuffixRules(read_table(spark, data_dir, "suffix_rules"))
    probes = read_table(spark, data_dir, "url_probes")
    attempts = read_table(spark, data_dir, "render_attempts")
    return crawl.run_summary(probes, crawl.settled_fetches(probes, attempts, rules))


def fetch_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fetch log into daily partitions, dropping malformed and duplicate rows."""
    return compact_fetch_log(
        read_table(spark, data_dir, "fetch_log"),
        resolve_output_folder(spark, "clean-log"),
    ).table


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches per run, label and outcome type."""
    return fetch_log.count_outcomes(read_table(spark, data_dir, "fetch_log"))


def domain_crawl_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each crawled domain's fetches, labels and share of the stored pages."""
    return fetch_log.profile_domains(read_table(spark, data_dir, "fetch_log"))


def log_corpus_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that are in the fetch log or in the corpus, but not in both."""
    pages = read_table(spark, data_dir, "collected_pages")
    return fetch_log.reconcile(read_table(spark, data_dir, "fetch_log"), pages)


def approx_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of crawled domains and URLs, per label and overall."""
    return sketches.estimate_crawl_coverage(read_table(spark, data_dir, "fetch_log"))
