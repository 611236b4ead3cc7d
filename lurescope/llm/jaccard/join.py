"""Cluster a corpus into connected components of similar documents, with no false negatives.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with enough unique segments to rule out a match; the rest are candidates.
3. Index the candidates. Each probes the cheapest posting lists guaranteed to cover its matches.
4. Verify candidate pairs in bounded-size tiles and compute connected components over the matches.

The corpus is scanned three times. Only the texts of candidate sets are materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.jaccard.components import connected_components
from lurescope.llm.jaccard.index import (
    allocate_probes,
    count_pruned_bands,
    find_shared_postings,
)
from lurescope.llm.jaccard.segments import SUMMARY_TYPE, Similarity
from lurescope.llm.jaccard.tiles import Tiling
from lurescope.llm.joins import join_group_facts, exclude_ids
from lurescope.llm.tasks import make_batch_udf
from lurescope.operators.joins import broadcast_if_small
from lurescope.operators.ordering import first_per_key
from lurescope.sources.scratch import checkpoint, stage_to_parquet

BLOCK_BYTES = 2 * 1024 * 1024
ROW_KEY = ["doc_id", "text_hash"]


def _build_candidate_sets(
    texts: DataFrame,
    summaries: DataFrame,
    distinct_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return one text per distinct set that may have a match; `set_id` is its smallest doc_id."""
    duplicates = broadcast_if_small(
        summaries.select(ROW_KEY).join(distinct_sets, ROW_KEY, "left_anti")
    )
    distinct_texts = texts.join(duplicates, ROW_KEY, "left_anti").withColumnRenamed(
        "doc_id", "set_id"
    )
    pruned = count_pruned_bands(distinct_texts, similarity)
    unpruned_sets = distinct_sets.join(
        pruned,
        [
            distinct_sets.doc_id == pruned.set_id,
            distinct_sets.n_bands == pruned.cleared,
        ],
        "left_anti",
    )
    candidates = broadcast_if_small(unpruned_sets.select(*ROW_KEY, "copies", "spare"))
    return stage_to_parquet(
        texts.join(candidates, ROW_KEY)
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("set_id"), "copies", "spare", "text")
        .withColumn("n_bytes", F.octet_length("text"))
    )


def cluster_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` with its `n_shingles`, `component_id` and `n_links`.

    `component_id` is the smallest id reachable through similar pairs, and `n_links` counts the
    other documents directly similar to this one. The similarity threshold is inclusive.
    `block_bytes` limits the text on each side of a verification tile, to within one long document,
    and does not affect the result. If `count_links` is false, `n_links` is omitted, which avoids
    an all-pairs comparison within large near-duplicate clusters.

    Texts are compared in full. Null texts and texts without words have no shingles and no links.
    Ids must be integers. Rows with the same id are treated as one document, with the text chosen by
    hash if they differ. Rows with a null id are dropped. Empty input returns no rows, and all other
    columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).alias("text"),
    ).where(F.col("doc_id").isNotNull())
    summary = make_batch_udf(docs.sparkSession, similarity.summaries, SUMMARY_TYPE)(
        "text"
    )
    summaries = stage_to_parquet(
        texts.withColumn("summary", summary).select(*ROW_KEY, "summary.*")
    )
    stat_columns = ["n_shingles", "n_bands", "spare"]
    unique_docs = checkpoint(
        first_per_key(
            summaries, ["doc_id"], ["text_hash"], ["fingerprint", *stat_columns]
        )
    )
    non_empty_docs = unique_docs.where(F.col("n_shingles") > 0)
    distinct_sets = checkpoint(
        first_per_key(
            non_empty_docs, ["fingerprint"], ROW_KEY, stat_columns, copies=F.count("*")
        )
    )

    candidates = _build_candidate_sets(texts, summaries, distinct_sets, similarity)
    shared_postings = find_shared_postings(candidates, similarity)
    probes = allocate_probes(shared_postings, candidates)
    links = checkpoint(
        Tiling(candidates, similarity, block_bytes).links(
            shared_postings, probes, count_links
        )
    )

    link_counts = links.groupBy(F.col("set_id").alias("doc_id")).agg(
        F.sum("n_links").alias("others")
    )
    components = connected_components(links, "set_id", "root").withColumnRenamed(
        "node", "doc_id"
    )
    set_clusters = checkpoint(
        distinct_sets.join(link_counts, "doc_id", "left")
        .join(components, "doc_id", "left")
        .select(
            "fingerprint",
            "copies",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    empty_docs = unique_docs.where(F.col("n_shingles") == 0)
    result = (
        join_group_facts(non_empty_docs, set_clusters, "fingerprint", "copies")
        .select("doc_id", "n_shingles", "component_id", "n_links")
        .union(empty_docs.select("doc_id", "n_shingles", "doc_id", F.lit(0)))
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the rows with the smallest id in each `cluster_similar_documents` component.

    All columns are preserved. Rows with a null id or no words never match and are always kept.
    """
    clusters = cluster_similar_documents(
        docs, similarity, id_column, text_column, count_links=False
    )
    duplicates = clusters.where(F.col("doc_id") != F.col("component_id"))
    return exclude_ids(
        docs, duplicates.select(F.col("doc_id").alias(id_column)), id_column
    )
