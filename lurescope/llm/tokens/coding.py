"""Encode texts to byte-level BPE token ids and decode ids to bytes, without a shuffle."""

import base64
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lurescope.llm.ragged import Ragged, lengths_to_offsets
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.tokens.pretokens import Pretokenizer
from lurescope.llm.tokens.rank_queue import PairRanks, merge_bytes
from lurescope.llm.tokens.vocabularies import read_vocabulary_file

# Same vocabulary as token counting, so the encoded ids fit batches sized from token counts.
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The queue takes one step per rank regardless of bucket size, so larger slices amortize the cost.
SLICE_BYTES = 3 * 1024 * 1024


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has a base64 token and its rank on each line."""
    lines = (
        line.split() for line in read_vocabulary_file(path).splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array with a trailing null entry for unknown ids."""
    token_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(token_by_id.get, range(max(token_by_id) + 2)), pa.binary())


def _decode(id_lists: pa.Array, token_lookup: pa.Array) -> pa.Array:
    unknown_id = len(token_lookup) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_lookup.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    invalid = (
        Ragged(tokens.is_null().to_numpy(zero_copy_only=False), offsets).sums() > 0
    )
    decoded = Ragged.of_bytes(tokens).joined(offsets).to_binary()
    return decoded.take(pa.array(np.arange(len(id_lists)), mask=invalid))


@dataclass(frozen=True)
class Encoder:
    """Batch text encoder that runs BPE once per distinct pre-token in a batch."""

    tokens: pa.Array
    pair_ranks: PairRanks
    splitter: Pretokenizer

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str | None = None) -> Self:
        """Build an encoder from a vocabulary and its split pattern (GPT-2's by default)."""
        return cls(
            _build_token_lookup(ranks), PairRanks.of(ranks), Pretokenizer(pattern)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Pre-tokens already in the vocabulary skip merging."""
        pretokens = self.splitter.split(texts)
        vocab_ids = (
            pc.index_in(pretokens.distinct, self.tokens).fill_null(-1).to_numpy()
        )
        unmatched = Ragged.of_bytes(pc.if_else(vocab_ids < 0, pretokens.distinct, b""))
        merged = merge_bytes(unmatched, self.pair_ranks)
        ids = np.insert(
            merged.values,
            merged.offsets[:-1][vocab_ids >= 0],
            vocab_ids[vocab_ids >= 0],
        )
        id_lists = Ragged(
            ids, lengths_to_offsets(merged.lengths + (vocab_ids >= 0))
        ).to_lists()
        return Ragged.of_lists(id_lists.take(pretokens.texts.values)).joined(
            pretokens.texts.offsets
        )


def encode_texts(
    df: DataFrame,
    ranks_path: str = DEFAULT_RANKS,
    text_col: str = "text",
    output_col: str = "token_ids",
    pattern: str | None = None,
) -> DataFrame:
    """Add a column of token ids for each text, matching `tiktoken` without special tokens.

    `ranks_path` points to a `.tiktoken` file, and `pattern` overrides the default split pattern.
    Null or empty texts yield an empty array. Texts and pre-tokens are never truncated. Among pairs
    of equal rank, the leftmost merges first. Rows are encoded independently, so duplicates are
    preserved and empty input gives empty output. An existing `output_col` is overwritten; other
    columns are unchanged.
    """
    spark = df.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder.of(load_ranks(ranks_path), pattern))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts).to_lists()

    return df.withColumn(
        output_col,
        make_batch_udf(spark, encode_batch, "array<int>", SLICE_BYTES)(text_col),
    )


def decode_ids(
    df: DataFrame,
    ranks_path: str = DEFAULT_RANKS,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each array of token ids.

    The result is binary because a partial token sequence may end mid-character. It is empty for a
    null or empty array, and null if any id is null or out of vocabulary. Arrays are never
    truncated. Rows are decoded independently, so duplicates are preserved and empty input gives
    empty output. An existing `output_col` is overwritten; other columns are unchanged.
    """
    spark = df.sparkSession
    token_lookup = spark.sparkContext.broadcast(
        _build_token_lookup(load_ranks(ranks_path))
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, token_lookup.value)

    return df.withColumn(
        output_col, make_batch_udf(spark, decode_batch, "binary")(ids_col)
    )


def encode_and_decode(
    df: DataFrame,
    ranks_path: str = DEFAULT_RANKS,
    text_col: str = "text",
    output_col: str = "coded",
    pattern: str | None = None,
) -> DataFrame:
    """Add a struct column with each text's `packed_ids` and their `decoded` bytes, in one pass.

    Ids are packed as little-endian 32-bit integers, the training shard format, and the decoded
    bytes verify that the encoding is lossless. Edge cases are handled as in `encode_texts`.
    Chaining that with `decode_ids` is equivalent, but needs a second Python worker per task.
    """
    spark = df.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder.of(load_ranks(ranks_path), pattern))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.value.encode(texts)
        packed = Ragged(
            ids.values.astype("<u4").view(np.uint8), 4 * ids.offsets
        ).to_binary()
        decoded = _decode(ids.to_lists(), encoder.value.tokens)
        return pa.StructArray.from_arrays([packed, decoded], ["packed_ids", "decoded"])

    schema = "struct<packed_ids:binary,decoded:binary>"
    return df.withColumn(
        output_col, make_batch_udf(spark, round_trip, schema, SLICE_BYTES)(text_col)
    )
