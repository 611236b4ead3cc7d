"""Compute exact counts of all frequent phrases from the dictionary of a prefix-free parse.

Most phrases occur once, and shuffling them all as text would move many times the corpus size. So
phrases are first counted by hash, at five bytes each: unigrams and bigrams, then longer n-grams
whose bigrams are all frequent. Hash collisions can only inflate counts, so no frequent phrase is
missed. The frequent hashes populate a Bloom filter, and phrases that pass it are recounted as text.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.phrases.parsing import Chunks
from lurescope.llm.ragged import Ragged
from lurescope.session import get_shuffle_partitions
from lurescope.sources.scratch import checkpoint

# Approximate number of dictionary words whose hashes are aggregated in one bucket.
WORDS_PER_BUCKET = 2_000_000
# Cap the broadcast Bloom filter at 32 MB. A more saturated filter sends more false positives to the
# exact count, which costs time but never changes the result.
MAX_SIEVE_CELLS = 4_000_001

_KEYS_PER_CELL = 4
_BIT_SHIFTS = (14, 20, 26)

# Maps chunks to the (length, start positions) pairs of the phrases to count.
Selector = Callable[[Chunks], Iterable[tuple[int, np.ndarray]]]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return (
        keys[order[group_starts]],
        Ragged(values[order], np.append(group_starts, len(keys))).sums(),
    )


@dataclass(frozen=True)
class _HashCounter:
    """Count phrases by *key*: a hash reduced to one of `n_buckets` buckets plus a 32-bit code."""

    n_buckets: int
    min_count: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        high = (hashes >> np.uint64(33)).view(np.int64)
        low = hashes.view(np.int64) & 0xFFFFFFFF
        return high * self.n_buckets >> 31 << 32 | low

    def frequent_keys(self, dictionary: DataFrame, selector: Selector) -> DataFrame:
        """Return each `key` whose selected phrases occur at least `min_count` times in total."""
        count_dtype = np.min_scalar_type(self.min_count)

        def pack_partial_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunks in Chunks.in_groups(batches):
                weighted_hashes = [
                    (chunks.hashes(pos, n), chunks.weight[pos])
                    for n, pos in selector(chunks)
                ]
                hashes, weights = map(np.concatenate, zip(*weighted_hashes))
                keys, counts = _sum_by_key(self.keys(hashes), weights)
                offsets = np.flatnonzero(np.diff(keys >> 32, prepend=-1, append=-2))
                columns = (
                    Ragged(values.view(np.uint8), offsets * values.itemsize).to_binary()
                    for values in (
                        keys.astype(np.uint32),
                        np.minimum(counts, self.min_count).astype(count_dtype),
                    )
                )
                buckets = keys[offsets[:-1]] >> 32
                yield pa.record_batch(
                    [buckets, *columns], ["bucket", "codes", "counts"]
                )

        def find_frequent_in_bucket(bucket: pa.Table) -> pa.Table:
            codes, counts = (
                np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
                for name, dtype in (("codes", np.uint32), ("counts", count_dtype))
            )
            codes, totals = _sum_by_key(codes.astype(np.int64), counts)
            frequent_codes = codes[totals >= self.min_count]
            return pa.table({"key": bucket["bucket"][0].as_py() << 32 | frequent_codes})

        partial_counts = dictionary.mapInArrow(
            pack_partial_counts, "bucket bigint, codes binary, counts binary"
        )
        return checkpoint(
            partial_counts.groupBy("bucket").applyInArrow(
                find_frequent_in_bucket, "key bigint"
            )
        )

    def sieve(self, keys: DataFrame) -> Broadcast:
        """Build and broadcast a Bloom filter where each key sets three bits of one 64-bit cell."""
        n_cells = min(keys.count() // _KEYS_PER_CELL | 1, MAX_SIEVE_CELLS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        cell_masks = (
            keys.groupBy(F.col("key") % n_cells)
            .agg(F.expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return keys.sparkSession.sparkContext.broadcast(cells)

    def passing(
        self, bloom_filter: Broadcast, chunks: Chunks, positions: np.ndarray, n: int
    ) -> np.ndarray:
        """Return the start positions whose `n`-word phrase passes the Bloom filter."""
        positions = positions[chunks.room[positions] >= n]
        keys = self.keys(chunks.hashes(positions, n))
        cells = bloom_filter.value[keys % len(bloom_filter.value)]
        matches = 1
        for shift in _BIT_SHIFTS:
            matches &= cells >> (keys >> shift & 63)
        return positions[matches == 1]


def count_frequent_phrases(
    dictionary: DataFrame, n_owned: int, min_count: int, max_words: int
) -> DataFrame:
    """Return `lang`, `phrase` and count `f` for words and phrases seen at least `min_count` times.

    `n_owned` is the sum of `owned` over the materialized `dictionary`, which is read three times.
    """
    n_buckets = math.ceil(n_owned / WORDS_PER_BUCKET)
    counter = _HashCounter(
        max(n_buckets, get_shuffle_partitions(dictionary.sparkSession)), min_count
    )

    def select_short_ngrams(chunks: Chunks) -> Iterator[tuple[int, np.ndarray]]:
        for length in (1, 2):
            yield length, np.flatnonzero((chunks.weight > 0) & (chunks.room >= length))

    def select_long_candidates(chunks: Chunks) -> Iterator[tuple[int, np.ndarray]]:
        is_frequent = np.zeros(len(chunks.room), bool)
        is_frequent[
            counter.passing(short_ngram_filter, chunks, np.arange(len(chunks.room)), 2)
        ] = True
        positions = np.flatnonzero(is_frequent & (chunks.weight > 0))
        for length in range(3, max_words + 1):
            positions = positions[is_frequent[positions + length - 2]]
            yield length, positions

    def count_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in Chunks.in_groups(batches):
            positions = np.flatnonzero(chunks.weight)
            for length in range(1, max_words + 1):
                positions = counter.passing(
                    bloom_filters[length > 2], chunks, positions, length
                )
                yield from chunks.counts(positions, length).to_batches()

    short_ngram_filter = counter.sieve(
        counter.frequent_keys(dictionary, select_short_ngrams)
    )
    bloom_filters = [short_ngram_filter]
    if max_words > 2:
        bloom_filters.append(
            counter.sieve(counter.frequent_keys(dictionary, select_long_candidates))
        )
    return (
        dictionary.mapInArrow(count_candidates, "lang string, phrase string, f bigint")
        .groupBy("lang", "phrase")
        .agg(F.sum("f").alias("f"))
        .where(F.col("f") >= min_count)
    )
