"""Hashed word and word-prefix features, weighted by their density in the full text."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lurescope.llm.ragged import Ragged
from lurescope.llm.toxicity.risk import Examples
from lurescope.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    splitmix64,
    hash_shingles,
)

# Prefix lengths in bytes. Prefixes let inflected forms of a word share features.
STEM_BYTES = (3, 4, 5, 6)
# Density is occurrences per 100 words, smoothed for short texts and capped.
SMOOTHING_WORDS, MAX_DENSITY = 50, 2.0
SHINGLE_WORDS = 5
ENTRIES_TYPE = "array<struct<feature:bigint,density:double>>"


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


def _iter_feature_hashes(words: Words) -> Iterator[Ragged]:
    yield words.hashes()
    leading_bytes = words.bytes_at(words.starts.values, words.lengths)
    for size in STEM_BYTES:
        stems = words.starts.with_values(leading_bytes).where(words.lengths >= size)
        yield stems.with_values(splitmix64(stems.values << np.uint64(64 - 8 * size)))


def _compute_densities(
    rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
) -> Examples:
    packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows, columns = np.divmod(packed_indices, 2**32)
    densities = np.minimum(
        100 * counts / (n_words[rows] + SMOOTHING_WORDS), MAX_DENSITY
    )
    return Examples(len(n_words), rows, columns, densities)


def vectorize_texts(texts: pa.Array, vocabulary: pd.Index) -> Examples:
    """Return a sparse matrix of feature densities, with columns indexed by `vocabulary`."""
    words, rows, columns = _tokenize(texts), [], []
    for features in _iter_feature_hashes(words):
        indices = features.with_values(
            vocabulary.get_indexer(features.values.view(np.int64))
        )
        in_vocabulary = indices.where(indices.values >= 0)
        rows.append(in_vocabulary.rows)
        columns.append(in_vocabulary.values)
    return _compute_densities(
        np.concatenate(rows), np.concatenate(columns), words.starts.lengths
    )


def to_entry_lists(examples: Examples) -> pa.Array:
    """Convert a sparse matrix to one `ENTRIES_TYPE` list per row."""
    entries = pa.StructArray.from_arrays(
        [examples.columns, examples.values], ["feature", "density"]
    )
    offsets = np.searchsorted(examples.rows, np.arange(examples.size + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)


def all_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct features and their densities."""
    words = _tokenize(texts)
    hash_groups = list(_iter_feature_hashes(words))
    columns, features = pd.factorize(
        np.concatenate([group.values for group in hash_groups]).view(np.int64)
    )
    examples = _compute_densities(
        np.concatenate([group.rows for group in hash_groups]),
        columns,
        words.starts.lengths,
    )
    return to_entry_lists(examples._replace(columns=features[examples.columns]))


def copy_group(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash, which near-duplicates usually share, or 0 if it has no words."""
    shingles = hash_shingles(_tokenize(texts).hashes(), SHINGLE_WORDS)
    return pa.array(
        [row.view(np.int64).min() if len(row) else 0 for row in shingles], pa.int64()
    )
