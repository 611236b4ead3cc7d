"""Vectorized word tokenization and hashing for batches of texts."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from lurescope.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE_BYTE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps separators to spaces."""
    return bytes(
        SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


# The two tokenization modes. Non-ASCII characters are always treated as word characters.
WHITESPACE_SPLIT_TABLE = make_translation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of `text`; one `starts` row per text."""

    text: Ragged
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_table: bytes) -> Self:
        """Tokenize with `WHITESPACE_SPLIT_TABLE` or `PUNCTUATION_SPLIT_TABLE`, lowercasing A-Z."""
        text = Ragged.of_bytes(texts).translate(split_table)
        in_word = np.zeros(len(text.values) + 2, bool)
        np.not_equal(text.values, SPACE_BYTE, out=in_word[1:-1])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            text, Ragged(starts, np.searchsorted(starts, text.offsets)), ends - starts
        )

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each text offset as a little-endian uint64."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return windows[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        starts, lengths = self.starts.values, self.lengths
        hashes = splitmix64(self.bytes_at(starts, lengths)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_chunks = self.bytes_at(
            starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_word_idx] += Ragged(
            splitmix64(tail_chunks ^ splitmix64(offsets)), lengths_to_offsets(counts)
        ).sums(np.uint64)
        return self.starts.with_values(splitmix64(hashes))

    def strings(self) -> pa.Array:
        """Return the words of all texts as a flat string array."""
        word_bytes = self.text.values[self.text.values != SPACE_BYTE]
        return (
            Ragged(word_bytes, lengths_to_offsets(self.lengths))
            .to_binary()
            .view(pa.string())
        )

    def numbers(self) -> Ragged:
        """Dictionary-encode the words as zero-based IDs that are local to this batch."""
        return self.starts.with_values(
            self.strings().dictionary_encode().indices.to_numpy()
        )


def build_window_columns(
    words: Ragged, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each row's sliding windows as one array per window position, plus the row offsets.

    A row shorter than `width` yields one zero-padded window; an empty row yields none.
    """
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    padded_starts = lengths_to_offsets(np.maximum(words.lengths, width))
    padded = np.zeros(padded_starts[-1], words.values.dtype)
    padded[concat_ranges(padded_starts[:-1], words.lengths)] = words.values
    window_starts = concat_ranges(padded_starts[:-1], counts)
    return [
        padded[shift:][window_starts] for shift in range(width)
    ], lengths_to_offsets(counts)


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Combine word hashes into a 64-bit hash for each shingle of `width` words."""
    (combined, *remaining_columns), offsets = build_window_columns(word_hashes, width)
    for column in remaining_columns:
        combined *= _GOLDEN_GAMMA
        combined += column
    return Ragged(splitmix64(combined), offsets)
