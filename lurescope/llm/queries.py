"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.strings import coalesce_or_empty
from lurescope.llm import licenses
from lurescope.llm.jaccard.join import cluster_similar_documents
from lurescope.llm.jaccard.segments import Similarity
from lurescope.llm.neighbours.index import nearest_neighbours
from lurescope.llm.packing import pack_batches, pack_token_ids
from lurescope.llm.phrases.mining import mine_collocations
from lurescope.llm.quality.classifier import classify_quality
from lurescope.llm.quality.host_rules import apply_host_rules
from lurescope.llm.search.index import build_index
from lurescope.llm.tables import is_held_out, read_table
from lurescope.llm.templates.deduction import extract_main_text
from lurescope.llm.tokens.coding import encode_and_decode, encode_texts
from lurescope.llm.tokens.counting import count_tokens
from lurescope.llm.toxicity.classifier import score_toxicity, train_toxicity
from lurescope.llm.warc.pages import archive_pages, list_archived_pages
from lurescope.sources.scratch import create_scratch_folder
from lurescope.sources.tables import spread

CONTEXT_TOKENS = 512
# The first token id beyond the default vocabulary.
PAD_ID = 50_256
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
QUERY_STRIDE = 100
NEAR_DUPLICATE_SIMILARITY = Similarity(width=4, percent=85)
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to padded batches within optimal length buckets, by BPE token count."""
    return pack_batches(count_tokens(_read_documents(spark, data_dir)))


def filled_token_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training batches of token ids, padded to one length per batch."""
    return pack_token_ids(encode_texts(_read_documents(spark, data_dir)), PAD_ID)


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it and its source pass the quality rules."""
    results = apply_host_rules(_read_documents(spark, data_dir))
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_cols += ["base_failed", "kept"]
    return results.withColumn("failed_rules", F.array_join("failed_rules", ",")).select(
        *first_cols, *(name for name in results.columns if name not in first_cols)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without held-out texts or labels."""
    model = train_toxicity(
        _read_documents(spark, data_dir).where(~is_held_out()),
        read_table(spark, data_dir, "labels").where(~is_held_out()),
    )
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files, read them back, and list each page's stored payload."""
    folder = create_scratch_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return list_archived_pages(spark, folder).drop("file", "offset")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and BPE tokens, and flag those over the 512-token context."""
    return count_tokens(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(coalesce_or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality, without held-out labels.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    results = classify_quality(
        _read_documents(spark, data_dir), labels, host="source", path="lang"
    )
    return results.withColumn("held_out", is_held_out())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions, and locate exact matches of three base phrases.

    `notices` lists every match with its span in the original text and its edit distance.
    """
    notices = F.col("license_scan.notices")
    base_matches = F.filter(
        notices, lambda x: (x.edits == 0) & x.phrase.isin(*BASE_PHRASES)
    )
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "license_scan.n_words",
        F.array_size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        licenses.format_labels(base_matches).alias("base_labels"),
        licenses.format_labels(notices).alias("labels"),
        licenses.match_confidence(notices).alias("score"),
        F.array_size(notices).cast("bigint").alias("n_notices"),
        notices.alias("notices"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    return encode_and_decode(
        _read_documents(spark, data_dir), MULTILINGUAL_RANKS
    ).select(
        "doc_id",
        (F.octet_length("coded.packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.packed_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    return cluster_similar_documents(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY, count_links=False
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return build_index(_read_documents(spark, data_dir)).search(
        read_table(spark, data_dir, "benchmark")
    )


def template_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text from the slots of its host's template."""
    texts = extract_main_text(spread(read_table(spark, data_dir, "pages"), "page_id"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 strongest frequent collocations of two to four words for each language."""
    return mine_collocations(_read_documents(spark, data_dir))
