"""Compute exact token counts with vectorized BPE merges over ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges
the lowest-ranked pair of every sequence at once. A sequence with no mergeable pairs is removed
from the array, and its remaining symbols are its tokens.
"""

import json
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lurescope.llm.ragged import Ragged, lengths_to_offsets
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.tokens.pretokens import Pretokenizer
from lurescope.llm.tokens.vocabularies import read_vocabulary_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.uint32).max


def _byte_to_unicode_symbols() -> list[str]:
    """Map bytes to vocabulary symbols: visible characters as is, the rest from U+0100 upward."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(key) for key in model_options)
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(key)
            for token in config.get("added_tokens", [])
            for key in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normaliser are supported"
        )


@dataclass(frozen=True)
class MergeTable:
    """Merge rules of a byte-level BPE tokenizer. A pair's index in `pairs` is its rank."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added_tokens: tuple[str, ...]
    splitter: Pretokenizer

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a `tokenizer.json` file, raising `ValueError` if the tokenizer is unsupported."""
        config = json.loads(read_vocabulary_file(path))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
        )
        left, right, merged = merge_ids.reshape(-1, 3).T
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged] = ranks = np.arange(len(merges))
        if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        return cls(
            np.array(
                [vocab[symbol] for symbol in _byte_to_unicode_symbols()], np.int32
            ),
            pd.Index(left << 32 | right),
            merged.astype(np.int32),
            tuple(token["content"] for token in config.get("added_tokens", [])),
            Pretokenizer(),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Each occurrence of an added token counts as one."""
        segments = self._between_added_tokens(texts.fill_null(""))
        pretokens = self.splitter.split(segments.flatten())
        counts_by_pretoken = self.surviving_symbols(Ragged.of_bytes(pretokens.distinct))
        n_segments = segments.value_lengths().to_numpy()
        counts_by_segment = pretokens.texts.with_values(
            counts_by_pretoken[pretokens.texts.values]
        )
        return (
            counts_by_segment.joined(lengths_to_offsets(n_segments)).sums()
            + n_segments
            - 1
        )

    def _between_added_tokens(self, texts: pa.Array) -> pa.Array:
        if not self.added_tokens:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        escaped = (
            "".join(rf"\x{{{ord(c):x}}}" for c in token) for token in longest_first
        )
        return pc.split_pattern_regex(texts, "|".join(escaped))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up pair ranks. Unknown pairs get -1, which wraps around to `NO_MERGE`."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def surviving_symbols(self, pretokens: Ragged) -> np.ndarray:
        """Return the number of symbols left in each byte sequence after applying all merges.

        Each sequence is terminated by the sentinel -1, which never merges. `ranks[i]` is the rank
        of the pair that starts at `symbols[i]`.
        """
        counts = np.zeros(len(pretokens), np.int64)
        active = np.arange(len(pretokens))
        symbols = np.insert(self.byte_ids[pretokens.values], pretokens.offsets[1:], -1)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        lengths = pretokens.lengths + 1
        while len(active):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            finished = min_ranks == NO_MERGE
            counts[active[finished]] = lengths[finished] - 1

            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            positions = _without_overlaps(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[positions] = symbols[positions + 1] = self.merged_ids[
                ranks[positions]
            ]
            ranks[positions - 1] = self._ranks(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._ranks(symbols[positions], symbols[positions + 2])

            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[
                ~finished
            ]
            active = active[~finished]
        return counts


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in "aaaa", keeping every other one from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]


def count_tokens(
    df: DataFrame,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    text_col: str = "text",
    output_col: str = "n_tokens",
    special_tokens: bool = True,
) -> DataFrame:
    """Add a column with the token count of each text, matching the `tokenizers` library.

    `tokenizer_path` points to a byte-level BPE `tokenizer.json` file. No BOS or EOS token is added.
    If `special_tokens` is false, special token strings count as ordinary text, as in encoding.

    Null or empty texts have 0 tokens, and texts are never truncated. Rows are processed
    independently and without a shuffle, so duplicates are preserved and empty input gives empty
    output. An existing `output_col` is overwritten; other columns are unchanged.
    """
    spark = df.sparkSession
    merge_table = MergeTable.load(tokenizer_path)
    merge_table = (
        merge_table if special_tokens else replace(merge_table, added_tokens=())
    )
    broadcast_table = spark.sparkContext.broadcast(merge_table)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_table.value.count(texts))

    return df.withColumn(
        output_col, make_batch_udf(spark, count_batch, "bigint")(text_col)
    )
