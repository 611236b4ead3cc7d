"""Queries that load sample folders into the corpus."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.jobs import corpus
from lurescope.sources.scratch import resolve_output_folder
from lurescope.sources.tables import read_table


def sample_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete, readable sample folders as a typed page table."""
    files = read_table(spark, data_dir, "sample_files")
    return corpus.load_samples(files, resolve_output_folder(spark, "samples")).table


def sample_folder_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sample folders that cannot be loaded, with the rejection reason."""
    files = read_table(spark, data_dir, "sample_files")
    return corpus.quarantine_samples(
        files, resolve_output_folder(spark, "quarantine")
    ).table


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new samples into the corpus and return the outcome for each id."""
    pages = read_table(spark, data_dir, "collected_pages")
    files = read_table(spark, data_dir, "sample_files")
    return corpus.upsert_corpus(
        pages, files, resolve_output_folder(spark, "corpus")
    ).table
