"""Partition shingle sets into segments so that similar sets must match in at least one segment.

Sets are grouped into bands by size. Within a band, shingles are assigned to segments by hash. If
two sets differ in at most d shingles, and the segments are given allowances of 0, 1 or 2 that sum
to d + 1, then some segment differs in fewer shingles than its allowance: it matches exactly or
after one deletion. This is the partition filter of Deng, Li, Wen and Feng (VLDB 2015).

Each pair is matched in the band of its larger set. A set is therefore segmented for its primary
band and, if it is large enough to have a match in the next band, for that band as well.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from lurescope.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from lurescope.llm.words import WHITESPACE_SPLIT_TABLE, Words, splitmix64, hash_shingles

MAX_SET_SIZE = 2**31
PROBE_ONLY = -1

SUMMARY_TYPE = (
    "struct<n_shingles:bigint,fingerprint:binary,n_bands:bigint,spare:bigint>"
)
SEGMENTATIONS_TYPE = "array<struct<band:bigint,needed:bigint,keys:array<bigint>>>"
POSTINGS_TYPE = "array<struct<key:bigint,segment:int>>"


def _list_of_structs(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


@dataclass(frozen=True)
class _Segmentations:
    """One segmentation per set and band: `bands` has a row per set, `keys` a row per segmentation.

    A segment's key is the sum of its `shingles` plus a hash of its band and position, so deleting
    a shingle only requires subtracting it from the key.
    """

    bands: Ragged
    keys: Ragged
    shingles: Ragged

    def segment_numbers(self) -> np.ndarray:
        """Return each segment's position, or `PROBE_ONLY` outside its set's primary band."""
        is_primary = (
            concat_ranges(np.zeros(len(self.bands), int), self.bands.lengths) == 0
        )
        positions = concat_ranges(np.zeros(len(self.keys), int), self.keys.lengths)
        return np.where(is_primary[self.keys.rows], positions, PROBE_ONLY).astype(
            np.int32
        )


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of `percent` over distinct shingles of `width` words.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than `width` words
    produces a single shingle containing all of them.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "need a width of at least 1 and a percentage from 1 to 100"
            )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for similar sets of the given sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can be similar to a set of `size` shingles."""
        return size * 100 // self.percent

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. A set's larger matches span at most two bands."""
        upper_bounds = [1]
        while (bound := upper_bounds[-1]) < MAX_SET_SIZE:
            upper_bounds.append(
                max(bound + 1, bound * 3 // 2, self.largest_partner(bound))
            )
        return np.array(upper_bounds)

    @cached_property
    def band_segments(self) -> np.ndarray:
        """The segment count per band, with a few extra so that expensive probes can be skipped."""
        min_segments = self.max_difference(self.band_tops, self.band_tops) + 1
        return min_segments + min_segments // 16 + 1

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the 64-bit hashes of each text's distinct shingles in ascending order."""
        return hash_shingles(
            Words.of(texts, WHITESPACE_SPLIT_TABLE).hashes(), self.width
        ).distinct()

    def _bands(self, sizes: np.ndarray) -> Ragged:
        primary_band = np.searchsorted(self.band_tops, sizes)
        counts = (sizes > 0) * (
            1 + (self.largest_partner(sizes) > self.band_tops[primary_band])
        )
        return Ragged(concat_ranges(primary_band, counts), lengths_to_offsets(counts))

    def _cut(self, sets: Ragged) -> _Segmentations:
        bands = self._bands(sets.lengths)
        hashes = sets.take(bands.rows)
        n_segments = self.band_segments[bands.values]
        offsets = lengths_to_offsets(n_segments)
        # Assign segments by the high bits of the hash, so sorted shingles need no reordering.
        high_bits = (hashes.values >> np.uint64(40)).view(np.int64)
        segment_ids = high_bits * np.repeat(n_segments, hashes.lengths) >> 24
        segment_ids += np.repeat(offsets[:-1], hashes.lengths)
        shingles = Ragged(
            hashes.values,
            lengths_to_offsets(np.bincount(segment_ids, minlength=offsets[-1])),
        )
        keys = shingles.sums(np.uint64) + splitmix64(
            concat_ranges(bands.values << 40, n_segments)
        )
        return _Segmentations(bands, Ragged(keys.view(np.int64), offsets), shingles)

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Return each text's set size, fingerprint, band count and number of skippable probe steps.

        Each segment in the primary band provides two allowance steps. A set must use enough of them
        to find every match of equal or smaller size.
        """
        sets = self.shingle_sets(texts)
        sizes = sets.lengths
        available_steps = 2 * self.band_segments[np.searchsorted(self.band_tops, sizes)]
        fields = {
            "n_shingles": sizes,
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(row) for row in sets], pa.binary()
            ),
            "n_bands": self._bands(sizes).lengths,
            "spare": available_steps - (self.max_difference(sizes, sizes) + 1),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def cuts(self, texts: pa.Array) -> pa.Array:
        """Return segment keys per text and band, with the unique segment count needed to prune."""
        sets = self.shingle_sets(texts)
        segmentations = self._cut(sets)
        band = segmentations.bands.values
        sizes = sets.lengths[segmentations.bands.rows]
        max_match_size = np.minimum(self.largest_partner(sizes), self.band_tops[band])
        min_unique = self.max_difference(sizes, max_match_size) + 1
        keys = segmentations.keys.to_lists()
        return _list_of_structs(
            segmentations.bands.offsets, band=band, needed=min_unique, keys=keys
        )

    def segment_postings(self, texts: pa.Array) -> pa.Array:
        """Return the key and number of every segment of each text."""
        segmentations = self._cut(self.shingle_sets(texts))
        offsets = segmentations.keys.offsets[segmentations.bands.offsets]
        return _list_of_structs(
            offsets,
            key=segmentations.keys.values,
            segment=segmentations.segment_numbers(),
        )

    def deletion_postings(self, texts: pa.Array) -> pa.Array:
        """Return a posting for every one-deletion neighbour of each text's segments."""
        segmentations = self._cut(self.shingle_sets(texts))
        sizes = segmentations.shingles.lengths
        return _list_of_structs(
            segmentations.shingles.offsets[
                segmentations.keys.offsets[segmentations.bands.offsets]
            ],
            key=np.repeat(segmentations.keys.values, sizes)
            - segmentations.shingles.values.view(np.int64),
            segment=np.repeat(segmentations.segment_numbers(), sizes),
        )
