"""Text tokenisation and term counting (unigrams and bigrams)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.strings import coalesce_or_empty

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(
        F.lower(coalesce_or_empty(text)), F.lit(TOKEN_PATTERN), 0
    )


class TermCounts(NamedTuple):
    """A batch's distinct `terms` and sparse (page, term, count) entries, sorted by page."""

    terms: pa.StringArray
    page: np.ndarray
    term: np.ndarray
    count: np.ndarray


def count_terms(pages: pa.ListArray) -> TermCounts:
    """Count unigrams and space-joined bigrams per page in a batch of `tokens` arrays.

    Bigrams are counted as pairs of integer codes and decoded once per batch. This is several
    times cheaper than building, exploding and hashing a string for every occurrence.
    """
    unigrams = pages.flatten().cast(pa.string()).dictionary_encode()
    token_ids = unigrams.indices.to_numpy().astype(np.int64)
    vocab_size = len(unigrams.dictionary)
    page_ids = np.repeat(np.arange(len(pages)), pages.value_lengths().to_numpy())
    same_page = page_ids[:-1] == page_ids[1:]
    bigrams = pa.array(
        (token_ids[:-1] << 32 | token_ids[1:])[same_page]
    ).dictionary_encode()
    bigram_tokens = (
        unigrams.dictionary.take(ids)
        for ids in np.divmod(bigrams.dictionary.to_numpy(), 1 << 32)
    )
    terms = pa.concat_arrays(
        [unigrams.dictionary, pc.binary_join_element_wise(*bigram_tokens, " ")]
    )
    page_term_keys = [
        page_ids << 32 | token_ids,
        page_ids[1:][same_page] << 32 | bigrams.indices.to_numpy() + vocab_size,
    ]
    unique_keys, counts = np.unique(np.concatenate(page_term_keys), return_counts=True)
    return TermCounts(terms, unique_keys >> 32, unique_keys.astype(np.int32), counts)
