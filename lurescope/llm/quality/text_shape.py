"""Language-agnostic text shape features that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from lurescope.llm.ragged import Ragged
from lurescope.llm.words import WHITESPACE_SPLIT_TABLE, Words, hash_shingles

CHARACTER_GROUPS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "exclamations": "!?",
    "symbols": "#*$%&<>~^=+_\\{}",
    "bars": "|",
    "stops": ".,;:",
    "line_breaks": "\n",
}
TEXT_SHAPE_FEATURES = (
    *CHARACTER_GROUPS,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "word_length",
    "brevity",
)
SHORT_WORD_BYTES, PHRASE_WORDS = 3, 3
# Added to the word count when normalizing, so that one unusual word does not skew a short text.
SMOOTHING_WORDS = 3

_GROUP_OF_BYTE = bytes(
    next(
        (
            i
            for i, group in enumerate(CHARACTER_GROUPS.values(), 1)
            if chr(byte) in group
        ),
        0,
    )
    for byte in range(256)
)


def _character_counts(texts: pa.Array) -> np.ndarray:
    group_ids = Ragged.of_bytes(texts).translate(_GROUP_OF_BYTE)
    matched = group_ids.where(group_ids.values > 0)
    n_groups = len(CHARACTER_GROUPS)
    flat_indices = matched.rows * n_groups + matched.values - 1
    return np.bincount(flat_indices, minlength=len(texts) * n_groups).reshape(
        -1, n_groups
    )


def text_shape(texts: pa.Array) -> pa.Array:
    """Compute `TEXT_SHAPE_FEATURES` over each full text, or null if it has no words.

    Most features are log-scaled counts per word.
    """
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    hashes = words.hashes()
    n_words = hashes.lengths
    shingles = hash_shingles(hashes, PHRASE_WORDS)
    equals_previous = np.append(hashes.values == np.roll(hashes.values, 1), False)
    equals_previous[hashes.offsets] = False
    counts = np.column_stack(
        [
            _character_counts(texts),
            hashes.with_values(words.lengths <= SHORT_WORD_BYTES).sums(),
            hashes.with_values(equals_previous[:-1]).sums(),
            n_words - hashes.distinct().lengths,
            shingles.lengths - shingles.distinct().lengths,
            hashes.with_values(words.lengths).sums(),
            np.full(len(texts), SMOOTHING_WORDS),
        ]
    )
    features = np.log1p(counts / (n_words[:, None] + SMOOTHING_WORDS)).astype(
        np.float32
    )
    offsets = pa.array(np.arange(len(texts) + 1) * len(TEXT_SHAPE_FEATURES), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, features.ravel(), mask=pa.array(n_words == 0)
    )
