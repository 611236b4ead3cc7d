"""Apply BPE merges in rank order using a bucket queue indexed by a hierarchical bitmap.

The bytes of all pre-tokens in a batch form one linked list, with sentinels between pre-tokens. Each
adjacent pair that forms a token is queued, by its left position, in the bucket for that token's
rank. Find-first-set selects the lowest non-empty bucket, whose pairs all merge at once. A merge
updates only its two neighbours, so the cost per byte is independent of pre-token length.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from lurescope.llm.ragged import Ragged

WORD_BITS = 64
NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """A bucket queue of positions keyed by rank, indexed by a hierarchy of 64-bit bitmaps.

    Bits in the first level mark non-empty buckets, and bits in each higher level mark non-zero
    words in the level below. The top level is a single word; 262,144 ranks need three levels.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * -(-n_ranks // WORD_BITS)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * -(-len(self.levels[-1]) // WORD_BITS))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping `NO_RANK` entries."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        boundaries = ((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(ranks)]):
            if start < end and (rank := int(ranks[start])) != NO_RANK:
                self.buckets.setdefault(rank, []).append(positions[start:end])
                for words in self.levels:
                    rank, bit = divmod(rank, WORD_BITS)
                    words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self.levels):
            rank = rank * WORD_BITS + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self.levels:
            index, bit = divmod(index, WORD_BITS)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


@dataclass(frozen=True)
class PairRanks:
    """Lookup table from a token pair to the rank of its merged token. Token ids equal ranks."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    n_ranks: int

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        """Build a vocabulary's sorted pair table, terminated by a sentinel that never matches."""
        entries = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array([*entries, (np.iinfo(np.int64).max, NO_RANK)]).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(
            byte_ids, pairs.copy(), merged.astype(np.int32), max(ranks.values()) + 1
        )

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the rank of each pair, or `NO_RANK` if it cannot be merged."""
        pair_keys = left << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], NO_RANK)


class _LinkedParts:
    """A doubly linked list of BPE symbols. `pair_rank[i]` ranks the pair starting at `i`."""

    def __init__(self, pieces: Ragged, table: PairRanks):
        self.table, self.stop = table, table.n_ranks
        self.ids = np.insert(table.byte_ids[pieces.values], pieces.offsets, self.stop)
        positions = np.arange(len(self.ids), dtype=np.int32)
        self.following = positions + 1
        self.preceding = positions - 1
        byte_pair_ranks = table.rank(table.byte_ids[:, None], table.byte_ids)
        ranks = byte_pair_ranks[pieces.values, np.roll(pieces.values, -1)]
        self.pair_rank = np.insert(ranks, pieces.offsets, NO_RANK)
        self.pair_rank[:-1][self.ids[1:] == self.stop] = NO_RANK
        self.queue = RankQueue(table.n_ranks)
        self.queue.push(self.pair_rank, positions)

    def merge_lowest(self) -> None:
        """Merge the pairs in the lowest-ranked bucket from left to right.

        Deletion is lazy: an entry whose pair has changed since it was queued is skipped as stale.
        """
        rank, candidates = self.queue.pop()
        candidates = np.sort(candidates[self.pair_rank[candidates] == rank])
        if not len(candidates):
            return
        starts = self._without_overlaps(candidates)
        removed, prev_pos = self.following[starts], self.preceding[starts]
        next_pos, left_ids = self.following[removed], self.ids[prev_pos]
        adjacent = (next_pos[:-1] == starts[1:]).nonzero()[0]
        prev_pos[adjacent + 1], left_ids[adjacent + 1] = starts[adjacent], rank
        left_ranks, right_ranks = self.table.rank(left_ids, rank), self.table.rank(
            rank, self.ids[next_pos]
        )

        # In some vocabularies a merge can create a lower-ranked pair, so requeue the later merges.
        inversions = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
        if len(inversions):
            starts, removed, prev_pos, next_pos, left_ranks, right_ranks = (
                values[: inversions[0] + 1]
                for values in (
                    starts,
                    removed,
                    prev_pos,
                    next_pos,
                    left_ranks,
                    right_ranks,
                )
            )
            deferred = candidates[candidates > starts[-1]]
            self.queue.push(self.pair_rank[deferred], deferred)

        self.ids[starts], self.ids[removed] = rank, self.stop
        self.following[starts], self.preceding[next_pos] = next_pos, starts
        self.pair_rank[removed], self.pair_rank[starts] = NO_RANK, right_ranks
        self.pair_rank[prev_pos] = left_ranks
        self.queue.push(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([prev_pos, starts]),
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, as in "aaaa", keeping every other one from the left."""
        overlaps = self.following[starts[:-1]] == starts[1:]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return starts[(indices - run_start) % 2 == 0]


def merge_bytes(pieces: Ragged, table: PairRanks) -> Ragged:
    """Return each pre-token's token ids, merging the lowest-ranked pair first, leftmost on ties."""
    symbols = _LinkedParts(pieces, table)
    while symbols.queue:
        symbols.merge_lowest()
    ids = symbols.ids[:-1].astype(np.int32)
    return Ragged(ids, pieces.offsets + np.arange(len(pieces) + 1)).where(
        ids != symbols.stop
    )
