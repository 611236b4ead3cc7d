"""Turn raw documents into training batches: filter by quality and toxicity, deduplicate, then pack.

Each stage is materialised as Parquet in the shared folder and read back by the next, so losing an
executor only retries a task and never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from lurescope.llm.jaccard.join import drop_near_duplicates
from lurescope.llm.jaccard.segments import Similarity
from lurescope.llm.packing import pack_batches
from lurescope.llm.quality.classifier import drop_low_quality
from lurescope.llm.tables import read_table
from lurescope.llm.tokens.counting import count_tokens
from lurescope.llm.toxicity.classifier import drop_toxic, train_toxicity
from lurescope.sources.scratch import stage_to_parquet
from lurescope.sources.tables import spread

NEAR_DUPLICATE_SIMILARITY = Similarity(width=5, percent=80)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or a low-quality probability above 0.5.

    `source` is used as the host and `lang` as the path; nulls fall back to the corpus-wide prior.
    The full text is scored, and a probability of exactly 0.5 is kept. Filtering is by id, so rows
    with the same id are kept or dropped together, and rows with a null id are always kept. Extra
    columns are preserved, and empty input gives empty output.
    """
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(spread(docs, "doc_id"), labels, host="source", path="lang")


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the input documents and drop those that score 0.5 or more.

    The full text is scored, and null or empty texts get the lowest score. The score depends only on
    the text, so identical texts are kept or dropped together, even if the id is null. Extra columns
    are preserved, and empty input gives empty output.
    """
    docs = spread(docs, "doc_id")
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the smallest id per group of exact or near duplicates.

    Documents with no words or a null id are always kept. Rows with the same id count as one
    document and are kept or dropped together. Extra columns are preserved, and empty input gives
    empty output.
    """
    return drop_near_duplicates(spread(docs, "doc_id"), NEAR_DUPLICATE_SIMILARITY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches and return one row per sequence.

    Token counts match the output of `encode_texts`, so `pack_token_ids` fills the same batches.

    Very long texts are split into several sequences, and a null or empty text gives a row with no
    batch. Ties in length are broken by a seeded hash of the id. Rows with null or duplicate ids are
    packed normally, extra columns are ignored, and empty input gives empty output.
    """
    return pack_batches(count_tokens(spread(docs, "doc_id"), special_tokens=False))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_harmless),
    ("ngram_jaccard_join", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed batches."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
