"""Term counts and vocabularies of a `text` column."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.text import count_terms, tokens
from lurescope.operators.ordering import top
from lurescope.tasks import prepare_tasks, slice_by_bytes

VOCABULARY_SIZE = 5_000
LARGE_VOCABULARY_SIZE = 80_000
LARGE_VOCABULARY_MIN_PAGES = 2

# Vocabularies are held in memory and sent to every executor.
MAX_VOCABULARY_SIZE = 2_000_000


def term_counts(texts: DataFrame) -> DataFrame:
    """Compute term frequencies per page without a shuffle."""

    @F.arrow_udf("array<struct<term:string,tf:bigint>>")
    def count_terms_udf(pages: pa.Array) -> pa.Array:
        counts = count_terms(pages)
        entries = pa.StructArray.from_arrays(
            [counts.terms.take(counts.term), counts.count], ["term", "tf"]
        )
        return pa.ListArray.from_arrays(
            counts.page.searchsorted(np.arange(len(pages) + 1)), entries
        )

    prepare_tasks(texts.sparkSession)
    ngram_size = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return texts.select("id", F.inline(count_terms_udf(tokens("text")))).select(
        "id", "term", ngram_size.alias("words"), "tf"
    )


def _aggregate_term_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in (chunk for batch in batches for chunk in slice_by_bytes(batch[0])):
        counts = count_terms(pages)
        totals = np.bincount(counts.term, counts.count).astype(np.int64), np.bincount(
            counts.term
        )
        yield pa.record_batch(
            [counts.terms, *totals], ["term", "corpus_count", "doc_count"]
        )


def vocabulary(
    texts: DataFrame, max_terms: int = VOCABULARY_SIZE, min_pages: int = 1
) -> DataFrame:
    """Return the most frequent terms found in at least `min_pages` pages, with their smoothed IDF.

    Counts are pre-aggregated per batch and then per task before the shuffle by term, so common
    words cause no skew and page ids are never shuffled. Ties are broken by term, ascending.
    """
    if not 0 < max_terms <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"vocabulary size must be from 1 to {MAX_VOCABULARY_SIZE}, got {max_terms}"
        )
    prepare_tasks(texts.sparkSession)
    counts = (
        texts.select(tokens("text").alias("words"))
        .mapInArrow(
            _aggregate_term_batches,
            "term string, corpus_count bigint, doc_count bigint",
        )
        .groupBy("term")
        .agg(
            F.sum("corpus_count").alias("corpus_count"),
            F.sum("doc_count").alias("doc_count"),
        )
        .where(F.col("doc_count") >= min_pages)
    )
    return top(counts, [-F.col("corpus_count"), "term"], max_terms, "term_rank").select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "corpus_count",
        "doc_count",
        (F.ln((texts.count() + 1) / (F.col("doc_count") + 1)) + 1).alias("idf"),
    )
