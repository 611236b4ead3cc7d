"""Test the stratified index against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurescope.llm.search import index
from lurescope.llm.search.scoring import BM25Scoring
from lurescope.llm.search.shard import ID_LIST, Shard
from lurescope.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import table


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, queries, k=10, b=75, k1=8):
    term_counts = [
        (i, Counter(tokenize(text)))
        for i, text in docs
        if i is not None and tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms
            if term in counts
        )

    hits = Counter()
    for query_id in {query_id for query_id, _ in queries}:
        terms = [
            term
            for other_id, text in queries
            if other_id == query_id
            for term in tokenize(text)
        ]
        ranked = sorted((-score(terms, counts), i) for i, counts in term_counts)[:k]
        hits.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked, 1)
            if neg_score
        )
    return hits


def search(search_index, queries, k=10):
    queries_df = with_conflicting_columns(
        table(search_index.postings.sparkSession, SCHEMAS["benchmark"], queries)
    )
    return Counter(map(tuple, search_index.search(queries_df, k).collect()))


def test_ranking_is_exact_with_split_strata_and_query_blocks(
    spark, monkeypatch, out_dir
):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(300)]
    texts[::3] = [prose(rng, 40)] * 100
    queries = list(
        enumerate([*texts[:8], *(prose(rng, rng.randint(1, 9)) for _ in range(20))])
    )
    monkeypatch.setattr(index, "SEGMENT_BYTES", 3000)
    monkeypatch.setattr(index, "QUERY_BLOCK_BYTES", 20_000)
    index.build_index(documents(spark, texts), out_dir, BM25Scoring(40, 12))
    loaded_index = index.load_index(spark, out_dir)
    assert loaded_index.postings.agg(F.max("n_docs")).first()[0] < 30
    assert search(loaded_index, queries, 7) == brute_force_bm25(
        list(enumerate(texts)), queries, 7, 40, 12
    )


def test_prunes_strata_below_kth_score(spark):
    texts = [f"needle {'hay ' * length}" for length in range(0, 400, 4)]
    postings = index.build_index(documents(spark, texts)).postings.where(
        "term != 'hay'"
    )
    term_no = F.when(F.col("term") == "", ID_LIST).otherwise(0)
    shard = Shard(postings.withColumn("term_no", term_no).toArrow(), BM25Scoring())
    hits = shard.best(np.array([0]), np.array([1]), 3)
    assert hits.doc_ids.tolist() == [0, 1, 2] and (hits.visited, len(shard.ids)) == (
        3,
        100,
    )
    for doc_id, expected_ids in ((1, [0]), (2, [0, 1])):
        thresholded_hits = shard.best(
            np.array([0]), np.array([1]), 3, (hits.scores[1], doc_id)
        )
        assert (
            thresholded_hits.doc_ids.tolist() == expected_ids
            and thresholded_hits.visited == 2
        )


def test_search_waves_rank_exactly_and_shuffle_few_hits(spark, monkeypatch):
    """A third of the documents are duplicates, so their score ties are broken only by ID."""
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(300)]
    texts[::3] = [prose(rng, 40)] * 100
    queries = [*enumerate(texts[:9]), (None, texts[10]), (20, "rarity")]
    texts[7] += " rarity"
    monkeypatch.setattr(index, "SEGMENT_BYTES", 1000)
    monkeypatch.setattr(index, "SHARD_BYTES", len("".join(texts).encode()) // 27)
    monkeypatch.setattr(index, "WAVE_GROWTH", 3)
    search_index = index.build_index(documents(spark, texts))
    rank_hits = index._ranked
    shuffled_hits = []
    monkeypatch.setattr(
        index,
        "_ranked",
        lambda hits, k: shuffled_hits.append(hits) or rank_hits(hits, k),
    )
    assert search(search_index, queries, 4) == brute_force_bm25(
        list(enumerate(texts)), queries, 4
    )
    assert len(search_index.waves) == len(shuffled_hits) == 3
    assert shuffled_hits[-1].count() < len(queries) * 4 * search_index.waves[-1] / 3


def test_large_index_needs_few_waves():
    assert index.plan_waves(0) == [1] and index.plan_waves(2**30) == [32]
    waves = index.plan_waves(100 * 2**40)
    assert len(waves) == 5 and sum(waves) * index.SHARD_BYTES == 100 * 2**40


def test_search_handles_edge_cases(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (-(2**63), "ONE two_ÉÀ"),
    ]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice one"),
        (3, "the one"),
        (20, "unheard"),
    ]
    ids, texts = zip(*docs)
    search_index = index.build_index(
        with_conflicting_columns(documents(spark, texts, ids=ids))
    )
    assert search(search_index, queries) == brute_force_bm25(docs, queries)
    assert not search(search_index, []) and not search(search_index, [(1, "unheard")])


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_index_without_terms_returns_no_hits(spark, texts):
    assert not search(index.build_index(documents(spark, texts)), [(1, "anything")])
