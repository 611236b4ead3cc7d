r"""Split texts into pre-tokens, whose boundaries byte-level BPE merges never cross.

The default split pattern is the one from GPT-2:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a given byte depends only on a few surrounding characters, so all match
offsets in a batch are found with vectorized operations, without allocating a string per match.
"""

import sys
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers

from lurescope.llm.ragged import Ragged, lengths_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point, using the same Unicode version as the tokenizer libraries."""
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), np.arange(0xD800, 0xE000), True
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, char_class in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            all_chars
        )
        kinds[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = kind
    return kinds


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens: `texts` holds each text's ordered indices into `distinct`."""

    distinct: pa.Array
    texts: Ragged


@dataclass(frozen=True)
class Pretokenizer:
    """Splits texts with the vectorized default pattern, or a slower custom regex `pattern`."""

    pattern: str | None = None
    kinds: np.ndarray = field(default_factory=character_kinds, repr=False)

    def split(self, texts: pa.Array) -> Pretokens:
        """Split a batch of texts into pre-tokens. Null texts yield no pre-tokens."""
        if self.pattern is None:
            text_bytes = Ragged.of_bytes(texts)
            starts = self._starts(text_bytes)
            pretokens = Ragged(text_bytes.values, starts).to_binary()
            offsets = np.searchsorted(starts, text_bytes.offsets)
        else:
            finditer = regex.compile(self.pattern).finditer
            splits = [
                [match[0] for match in finditer(text or "")]
                for text in texts.to_pylist()
            ]
            pretokens = pa.array(splits, pa.list_(pa.binary())).flatten()
            offsets = lengths_to_offsets(
                np.array([len(matches) for matches in splits], np.int64)
            )
        encoded = pretokens.dictionary_encode()
        return Pretokens(
            encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)
        )

    def _kind_of_bytes(self, text_bytes: Ragged) -> np.ndarray:
        """Label each byte with the kind of the UTF-8 character it belongs to."""
        kinds = text_bytes.translate(self.kinds[:256].tobytes()).values.copy()
        non_ascii = np.flatnonzero(text_bytes.values >= 0x80)
        encoded = text_bytes.values[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = self.kinds[code_points][np.cumsum(encoded >= 0xC0) - 1]
        return kinds

    def _starts(self, text_bytes: Ragged) -> np.ndarray:
        """Return the start offset of each default pattern match, then the batch's end offset."""
        data = np.concatenate([text_bytes.values, np.zeros(3, np.uint8)])
        kinds = self._kind_of_bytes(text_bytes)
        text_starts = np.zeros(len(data), bool)
        text_starts[text_bytes.offsets] = True
        starts = text_starts.copy()
        starts[1 : len(kinds)] |= kinds[1:] != kinds[:-1]

        # The last whitespace character before a word is its own pre-token, unless it is an ASCII
        # space, which becomes the word's prefix.
        is_space = kinds == SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~text_starts[1 : len(kinds)]
        )
        starts[last_spaces + 1] = data[last_spaces] != ord(" ")
        for _ in range(2):
            last_spaces -= data[last_spaces] & 0xC0 == 0x80
        starts[last_spaces] = True

        apostrophes = np.flatnonzero(starts & (data == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == byte) & ~text_starts[matches + offset]
                ]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True
        return np.flatnonzero(starts)
