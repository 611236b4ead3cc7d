"""Build, store and search an inverted index that is stratified by document length.

Documents with the same length normaliser `m` form a stratum, within which a term's postings are
grouped by `tf`. Scoring therefore needs no per-document length, and only one division per stratum
and `tf`. Large strata are hash-partitioned into segments of bounded size, so common lengths and
common terms produce neither oversized rows nor skewed groups.

A large index is partitioned into waves: random sets of segments that are searched in sequence, each
many times larger than all earlier ones combined. A task emits only the documents that outrank a
query's `k`-th best hit from earlier waves, so the number of shuffled hits grows logarithmically
with corpus size rather than with the number of tasks.
"""

import math
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurescope.llm.ragged import Ragged
from lurescope.llm.search.scoring import BM25Scoring
from lurescope.llm.search.shard import ID_LIST, NO_THRESHOLD, Shard
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from lurescope.operators.joins import broadcast_if_small
from lurescope.session import get_shuffle_partitions
from lurescope.sources import outputs
from lurescope.sources.scratch import checkpoint, create_scratch_folder
from lurescope.sources.tables import empty_table
from lurescope.tasks import prepare_tasks

# Bytes of source text that a task indexes at a time (a segment) and ranks at a time (a shard).
SEGMENT_BYTES = 4 * 1024 * 1024
SMALLEST_SEGMENT_BYTES = 128 * 1024
SHARD_BYTES = 32 * 1024 * 1024
# Growth factor of the cumulative shard count per wave; also the minimum size of the first wave.
WAVE_GROWTH = 16
# Bytes of query terms broadcast at a time. Each block rescans the index.
QUERY_BLOCK_BYTES = 16 * 1024 * 1024

POSTINGS_SCHEMA = (
    "m bigint, piece bigint, term string, tf int, n_docs int, "
    "docs array<int>, doc_ids array<bigint>"
)
HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_TERM_OVERHEAD_BYTES = 64


def _lengths(texts: pa.Array) -> pa.Array:
    return pa.array(Words.of(texts, PUNCTUATION_SPLIT_TABLE).starts.lengths)


def _terms(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    return pa.ListArray.from_arrays(
        words.starts.offsets.astype(np.int32), words.strings()
    )


def _build_postings(segment: pa.Table) -> pa.Table:
    """Build a segment's `POSTINGS_SCHEMA` rows. `docs` indexes the empty-term row's `doc_ids`."""
    words = Words.of(segment["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
    terms = words.strings().dictionary_encode()
    term_doc_keys = (
        terms.indices.to_numpy().astype(np.int64) * len(segment) + words.starts.rows
    )
    term_doc_keys, tf = np.unique(term_doc_keys, return_counts=True)
    term, doc = np.divmod(term_doc_keys, len(segment))
    run_keys = (term + 1) * (tf.max() + 1) - tf
    order = np.argsort(run_keys, kind="stable")
    starts = np.flatnonzero(np.diff(run_keys[order], prepend=-1))
    docs = Ragged(
        doc[order].astype(np.int32), np.concatenate([[0], starts, [len(order)]])
    )
    doc_ids = pa.array([segment["doc_id"].to_numpy()])
    return pa.table(
        {
            **{name: pa.repeat(segment[name][0], len(docs)) for name in ("m", "piece")},
            "term": pa.concat_arrays(
                [pa.array([""]), terms.dictionary.take(term[order[starts]])]
            ),
            "tf": np.append(0, tf[order[starts]]).astype(np.int32),
            "n_docs": docs.lengths.astype(np.int32),
            "docs": docs.to_lists(),
            "doc_ids": pa.concat_arrays([doc_ids, pa.nulls(len(starts), doc_ids.type)]),
        }
    )


def plan_waves(n_bytes: int) -> list[int]:
    """Return the number of shards in each wave for an index over `n_bytes` of text."""
    ends = [max(1, math.ceil(n_bytes / SHARD_BYTES))]
    while ends[0] >= WAVE_GROWTH**2:
        ends.insert(0, ends[0] // WAVE_GROWTH)
    return np.diff(ends, prepend=0).tolist()


def _assign_wave(waves: list[int]) -> Column:
    """Assign each segment to a wave by hash, in proportion to the wave sizes."""
    bucket = F.pmod(F.xxhash64(F.lit("wave"), "m", "piece"), sum(waves))
    return sum(
        ((bucket >= end).cast("int") for end in accumulate(waves[:-1])), F.lit(0)
    )


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


class _Queries(NamedTuple):
    """A block of queries with their term ids, weights and (score, doc id) thresholds (`bars`)."""

    item_ids: pa.Array
    terms: Ragged
    weights: Ragged
    bars: np.ndarray

    def raised_to(self, hits: pa.Table) -> "_Queries":
        """Return a copy that uses the given hits, at most one per query, as thresholds."""
        thresholds = self.bars.copy()
        query_idx = pc.index_in(hits["item_id"], self.item_ids).to_numpy()
        thresholds[query_idx] = np.column_stack(
            [hits[name].to_numpy() for name in ("score", "doc_id")]
        )
        return self._replace(bars=thresholds)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index of `POSTINGS_SCHEMA` rows plus `wave`. `waves` counts shards per wave."""

    postings: DataFrame
    n_docs: int
    waves: list[int]
    scoring: BM25Scoring

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "item_id",
        text: str = "text",
    ) -> DataFrame:
        """Return each query's exact top `k` as `item_id`, 1-based `rank`, `doc_id` and `score`.

        Only positive scores are returned, with ties broken by the smaller id. Queries are not
        truncated, and one that is null or has no indexed term returns no hits. Ids are integers.
        Rows with the same id, including null, are merged into one query with all their terms.
        Empty input returns no rows, and all other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        terms = F.explode(make_batch_udf(spark, _terms, "array<string>")(text))
        query_terms = queries.select(F.col(id_column).cast("bigint"), terms).toDF(
            "item_id", "term"
        )
        query_terms = checkpoint(
            query_terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
        )
        n_bytes = (
            query_terms.agg(
                F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        n_blocks = math.ceil(n_bytes / QUERY_BLOCK_BYTES)
        block_id = F.pmod(F.xxhash64("item_id"), n_blocks)
        hits = (
            self._hits(query_terms.where(block_id == i), k) for i in range(n_blocks)
        )
        return _ranked(
            reduce(DataFrame.union, hits, empty_table(spark, HITS_SCHEMA)), k
        )

    def _weighted(self, block: DataFrame) -> pa.Table:
        """Compute each term's total `weight` per query in a block, keeping positive weights."""
        doc_freqs = (
            self.postings.join(F.broadcast(block.select("term")), "term", "left_semi")
            .groupBy("term")
            .agg(F.sum("n_docs").alias("df"))
        )
        weight = F.col("repeats") * self.scoring.weight(F.col("df"), self.n_docs)
        weighted = block.join(doc_freqs, "term").select(
            "item_id", "term", weight.alias("weight")
        )
        return weighted.where(F.col("weight") > 0).toArrow().sort_by("item_id")

    def _hits(self, block: DataFrame, k: int) -> DataFrame:
        """Return `HITS_SCHEMA` candidates that include the top `k` of every query in a block."""
        spark = block.sparkSession
        weighted = self._weighted(block)
        if not len(weighted):
            return empty_table(spark, HITS_SCHEMA)
        items, terms = (
            weighted[name].combine_chunks().dictionary_encode("encode")
            for name in ("item_id", "term")
        )
        offsets = np.flatnonzero(
            np.diff(items.indices.to_numpy(), prepend=-1, append=-1)
        )
        term_ids = Ragged(terms.indices.to_numpy(), offsets)
        weights = term_ids.with_values(weighted["weight"].to_numpy())
        queries = _Queries(
            items.dictionary,
            term_ids,
            weights,
            np.tile(NO_THRESHOLD, (len(term_ids), 1)),
        )
        vocab = pa.concat_arrays([pa.array([""]), terms.dictionary.cast(pa.string())])
        term_lookup = pa.table(
            {"term": vocab, "term_no": np.arange(len(vocab)) + ID_LIST}
        )
        postings = self.postings.join(
            F.broadcast(spark.createDataFrame(term_lookup)), "term"
        )

        hits = self._wave_hits(postings, 0, queries, k)
        for wave in range(1, len(self.waves)):
            top_k = checkpoint(_ranked(hits, k))
            queries = queries.raised_to(top_k.where(F.col("rank") == k).toArrow())
            hits = top_k.drop("rank").union(self._wave_hits(postings, wave, queries, k))
        return hits

    def _wave_hits(
        self, postings: DataFrame, wave: int, queries: _Queries, k: int
    ) -> DataFrame:
        """Return the top `k` hits that outrank the threshold, per query and shard of a wave."""
        sc = postings.sparkSession.sparkContext
        scoring = self.scoring
        broadcast_queries = sc.broadcast(queries)

        def rank_shard(rows: pa.Table) -> pa.Table:
            (item_ids, *query_fields), shard = broadcast_queries.value, Shard(
                rows, scoring
            )
            doc_ids, scores, _ = zip(
                *(
                    shard.best(*query, k, threshold)
                    for *query, threshold in zip(*query_fields)
                )
            )
            query_idx = np.arange(len(item_ids)).repeat(list(map(len, scores)))
            columns = (
                item_ids.take(query_idx),
                np.concatenate(doc_ids),
                np.concatenate(scores),
            )
            return pa.table(columns, ["item_id", "doc_id", "score"])

        n_shards = max(self.waves[wave], sc.defaultParallelism)
        return (
            postings.where(F.col("wave") == wave)
            .drop("term", "n_docs", "wave")
            .withColumn("shard", F.pmod(F.xxhash64("m", "piece"), n_shards).cast("int"))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(rank_shard, HITS_SCHEMA)
        )


def build_index(
    docs: DataFrame,
    path: str | None = None,
    scoring: BM25Scoring = BM25Scoring(),
    id_column: str = "doc_id",
    text: str = "text",
) -> LexicalIndex:
    """Index the full text of every document, writing to `path` or the shared scratch folder.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Rows
    with a null id, a null text or no terms are excluded from the index and its statistics. Ids are
    integers. Rows are not deduplicated, so each duplicate is counted and returned separately.
    Empty input produces an index that matches nothing, and all other columns are ignored.
    """
    spark = docs.sparkSession
    length = make_batch_udf(spark, _lengths, "bigint")("text")
    texts = (
        docs.select(F.col(id_column).cast("bigint"), text)
        .toDF("doc_id", "text")
        .where(F.col("doc_id").isNotNull())
        .withColumn("n", length)
        .where(F.col("n") > 0)
    )
    length_stats = checkpoint(
        texts.groupBy("n").agg(
            F.count("*").alias("docs"), F.sum(F.octet_length("text")).alias("bytes")
        )
    )
    totals = length_stats.selectExpr("sum(docs)", "sum(n * docs)", "sum(bytes)").first()
    n_docs, n_terms, n_bytes = (total or 0 for total in totals)
    m = scoring.normaliser("n", n_docs, n_terms).alias("m")

    segment_bytes = min(
        SEGMENT_BYTES,
        max(n_bytes // get_shuffle_partitions(spark), SMALLEST_SEGMENT_BYTES),
    )
    strata = length_stats.groupBy(m).agg(
        F.ceil(F.sum("bytes") / segment_bytes).alias("pieces")
    )
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    waves = plan_waves(n_bytes)
    postings = (
        texts.select("doc_id", "text", m)
        .join(broadcast_if_small(strata.where(F.col("pieces") > 1)), "m", "left")
        .select("doc_id", "text", "m", piece.alias("piece"))
        .groupBy("m", "piece")
        .applyInArrow(_build_postings, POSTINGS_SCHEMA)
        .withColumn("wave", _assign_wave(waves))
    )
    metadata = {"n_docs": n_docs, "waves": waves, "scoring": asdict(scoring)}
    path = path or create_scratch_folder(spark, "index")
    outputs.replace(
        postings.withMetadata("term", metadata),
        path,
        ["wave"] if len(waves) > 1 else [],
    )
    return load_index(spark, path)


def load_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the latest index at `path`, reading its statistics from the `term` column metadata."""
    prepare_tasks(spark)
    postings = outputs.read(spark, path)
    metadata = postings.schema["term"].metadata
    return LexicalIndex(
        postings,
        metadata["n_docs"],
        metadata["waves"],
        BM25Scoring(**metadata["scoring"]),
    )
