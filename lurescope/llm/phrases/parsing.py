"""Word-level prefix-free parsing of texts (Boucher et al., 2019).

A window of words whose hash is a multiple of a modulus is a *trigger*. A chunk runs from one
trigger to the end of the next, so adjacent chunks overlap by one window, and a repeated passage
is split the same way wherever it occurs. The distinct chunks and their frequencies form the
*dictionary*. A chunk *owns* the words before its closing trigger. Every phrase that is at most
one word longer than the window starts at an owned word of exactly one chunk and is contained in it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.words import Words, make_translation_table, splitmix64

# Segment delimiters: phrases never span these characters.
PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
GROUP_BYTES = 4 * 1024 * 1024

_WORD_SPLIT_TABLE = make_translation_table(b" \t" + PIECE_DELIMITERS)
_IS_PIECE_DELIMITER = bytes(byte in PIECE_DELIMITERS for byte in range(256))
_CHUNKS_TYPE = "array<struct<chunk:string,owned:int>>"


def _extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    return splitmix64(hashes * np.uint64(3) + next_hashes)


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser. About one in `modulus` windows of `window` words is a trigger."""

    window: int
    modulus: int

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Split each text into lowercase, single-spaced chunks with their owned word counts."""
        words = Words.of(texts, _WORD_SPLIT_TABLE)
        n_words = len(words.lengths)
        segment_ends = np.flatnonzero(
            Ragged.of_bytes(texts).translate(_IS_PIECE_DELIMITER).values
        )
        is_boundary = np.zeros(n_words + 1, bool)
        is_boundary[words.starts.offsets] = is_boundary[
            np.searchsorted(words.starts.values, segment_ends)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        n_remaining = boundaries[1:].repeat(np.diff(boundaries)) - np.arange(n_words)

        window_hashes = word_hashes = words.hashes().values
        for offset in range(1, self.window):
            window_hashes = _extend_hashes(window_hashes, np.roll(word_hashes, -offset))
        is_trigger = (window_hashes % np.uint64(self.modulus) == 0) & (
            n_remaining >= self.window
        )
        chunk_starts = np.flatnonzero(is_boundary[:-1] | is_trigger)
        n_owned = np.diff(chunk_starts, append=n_words)
        lengths = np.where(
            n_owned < n_remaining[chunk_starts], n_owned + self.window, n_owned
        )
        chunk_words = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32),
            words.strings().take(concat_ranges(chunk_starts, lengths)),
        )
        fields = pc.binary_join(chunk_words, " "), pa.array(n_owned, pa.int32())
        return pa.ListArray.from_arrays(
            np.searchsorted(chunk_starts, words.starts.offsets).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["chunk", "owned"]),
        )

    def dictionary(self, texts: DataFrame) -> DataFrame:
        """Count distinct chunks of `text` by `lang`; return `lang`, `chunk`, `owned`, `frequency`."""
        chunks = make_batch_udf(texts.sparkSession, self.chunks, _CHUNKS_TYPE)("text")
        return (
            texts.select("lang", F.inline(chunks))
            .groupBy("lang", "chunk", "owned")
            .agg(F.count("*").alias("frequency"))
        )


class Chunks:
    """Dictionary rows flattened into per-word arrays, indexed by word *position*.

    At each position, `weight` is the chunk's frequency if the word is owned and 0 otherwise, `room`
    is the number of words from there to the end of the chunk, and `lang` is an index into `langs`.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.words = Words.of(rows["chunk"], _WORD_SPLIT_TABLE)
        chunk_ids = self.words.starts.rows
        offsets = self.words.starts.offsets
        positions = np.arange(len(chunk_ids))
        langs = rows["lang"].dictionary_encode()
        is_owned = positions < (offsets[:-1] + rows["owned"].to_numpy())[chunk_ids]
        self.weight = rows["frequency"].to_numpy()[chunk_ids] * is_owned
        self.room = offsets[1:][chunk_ids] - positions
        self.lang = langs.indices.to_numpy()[chunk_ids]
        self.langs = langs.dictionary

    @classmethod
    def in_groups(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Chunks"]:
        """Coalesce batches to about `GROUP_BYTES`, since larger groups pre-aggregate more counts."""
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(buffered.nbytes for buffered in buffer) >= GROUP_BYTES:
                yield cls(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield cls(pa.concat_batches(buffer))

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        seeds = np.array(
            list(map(xxhash.xxh3_64_intdigest, self.langs.to_pylist())), np.uint64
        )
        return self.words.hashes().values ^ seeds[self.lang]

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the language and the `length`-word phrase at each position."""
        hashes = self._word_hashes[positions]
        for offset in range(1, length):
            hashes = _extend_hashes(hashes, self._word_hashes[positions + offset])
        return hashes

    @cached_property
    def _strings(self) -> pa.Array:
        return self.words.strings()

    def counts(self, positions: np.ndarray, length: int) -> pa.Table:
        """Return `lang`, `phrase` and total weight `f` of `length`-word phrases at `positions`."""
        phrase_words = (
            self._strings.take(positions + offset) for offset in range(length)
        )
        columns = (
            self.lang[positions],
            pc.binary_join_element_wise(*phrase_words, " "),
            self.weight[positions],
        )
        groups = pa.table(columns, ["lang", "phrase", "f"]).group_by(
            ["lang", "phrase"], False
        )
        sums = groups.aggregate([("f", "sum")])
        decoded_columns = self.langs.take(sums["lang"]), sums["phrase"], sums["f_sum"]
        return pa.table(decoded_columns, ["lang", "phrase", "f"])
