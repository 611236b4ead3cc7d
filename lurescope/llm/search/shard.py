"""Top-k retrieval within a shard, scanning segments by descending score upper bound."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lurescope.llm.ragged import Ragged, concat_ranges
from lurescope.llm.search.scoring import BM25Scoring

# Sentinel `term_no` for the row that lists a segment's document ids.
ID_LIST = -1
# A (score, doc id) threshold that every document with a positive score outranks.
NO_THRESHOLD = (0, 0)


class Hits(NamedTuple):
    """The top documents in rank order, and the number of segments `visited` to find them."""

    doc_ids: np.ndarray
    scores: np.ndarray
    visited: int


class Shard:
    """A set of complete segments, with postings for only the query terms, keyed by `term_no`.

    A *run* is the documents of a segment with the same `tf` for a term. They share one impact.
    """

    def __init__(self, rows: pa.Table, scoring: BM25Scoring):
        m, piece, term, tf = (
            rows[name].to_numpy().astype(np.int64)
            for name in ("m", "piece", "term_no", "tf")
        )
        strata, stratum = np.unique(m, return_inverse=True)
        segment = np.unique(stratum * (piece.max() + 1) + piece, return_inverse=True)[1]
        id_rows, runs = np.split(
            np.lexsort((-tf, segment, term)), [np.sum(term == ID_LIST)]
        )
        self.ids = Ragged.of_lists(rows["doc_ids"].take(id_rows).combine_chunks())
        self.term = term[runs]
        self.segment = segment[runs]
        docs = Ragged.of_lists(rows["docs"].take(runs).combine_chunks())
        segment_offsets = self.ids.offsets[self.segment].repeat(docs.lengths)
        self.docs = docs.with_values(segment_offsets + docs.values)

        stride = tf.max() + 1
        pair_keys, pair_idx = np.unique(
            stratum[runs] * stride + tf[runs], return_inverse=True
        )
        self.impact = scoring.impacts(pair_keys % stride, strata[pair_keys // stride])[
            pair_idx
        ]
        is_max_impact = (
            np.diff(self.term * len(self.ids) + self.segment, prepend=-1) != 0
        )
        self.peak = np.where(is_max_impact, self.impact, 0)

    def best(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        threshold: Sequence[int] = NO_THRESHOLD,
    ) -> Hits:
        """Return one query's top `k` hits with positive scores, breaking ties by the smaller id.

        A segment's score upper bound is the weighted sum of each term's maximum impact. Segments
        are scanned by descending bound, in batches that double in size, until the remaining bounds
        fall below the current `k`-th score. Only documents that outrank `threshold`, a
        (score, doc id) pair from outside this shard, are returned.
        """
        starts = np.searchsorted(self.term, terms)
        counts = np.searchsorted(self.term, terms, "right") - starts
        runs = concat_ranges(starts, counts)
        weights = weights.repeat(counts)
        segments = self.segment[runs]
        bounds = np.zeros(len(self.ids), np.int64)
        np.add.at(bounds, segments, weights * self.peak[runs])
        order = np.argsort(-bounds, kind="stable")
        segment_ranks = np.argsort(order)[segments]
        bounds = bounds[order]

        ids = scores = np.zeros(0, np.int64)
        min_score, visited = max(threshold[0], 1), 0
        while visited < (
            batch_end := min(2 * visited + 1, np.sum(bounds >= min_score))
        ):
            batch_idx = np.flatnonzero(
                (visited <= segment_ranks) & (segment_ranks < batch_end)
            )
            postings = self.docs.take(runs[batch_idx])
            totals = np.zeros_like(self.ids.values)
            partial_scores = weights[batch_idx] * self.impact[runs[batch_idx]]
            np.add.at(totals, postings.values, partial_scores.repeat(postings.lengths))
            candidates = np.flatnonzero(totals >= min_score)
            ids = np.append(ids, self.ids.values[candidates])
            scores = np.append(scores, totals[candidates])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            visited = batch_end
            if len(scores) == k:
                min_score = scores[-1]
        passes_threshold = (scores > threshold[0]) | (ids < threshold[1])
        return Hits(ids[passes_threshold], scores[passes_threshold], int(visited))
