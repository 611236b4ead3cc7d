"""Vocabulary fitting and L2-normalised TF-IDF vectorisation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.text import count_terms, tokens
from lurescope.models.sparse import SparseRows, to_lists
from lurescope.operators import terms
from lurescope.sources import outputs
from lurescope.tasks import prepare_tasks, slice_by_bytes

MAX_VOCABULARY_BYTES = 256 * 1024 * 1024


class Vocabulary(NamedTuple):
    """Terms and their inverse document frequencies, in `term_index` order."""

    terms: pa.StringArray
    idf: np.ndarray

    @property
    def size(self) -> int:
        return len(self.idf)

    def weigh(self, token_lists: pa.ListArray) -> SparseRows:
        """Compute TF-IDF vectors for a batch. Out-of-vocabulary terms do not affect the norm."""
        return SparseRows.stacked(
            [self._weigh_slice(chunk) for chunk in slice_by_bytes(token_lists)]
        )

    def _weigh_slice(self, token_lists: pa.ListArray) -> SparseRows:
        term_counts = count_terms(token_lists)
        columns = (
            pc.index_in(term_counts.terms, self.terms)
            .fill_null(-1)
            .to_numpy()[term_counts.term]
        )
        in_vocabulary = np.flatnonzero(columns >= 0)
        in_vocabulary = in_vocabulary[
            np.argsort(term_counts.page[in_vocabulary] << 32 | columns[in_vocabulary])
        ]
        rows = term_counts.page[in_vocabulary]
        columns = columns[in_vocabulary]
        raw_weights = term_counts.count[in_vocabulary] * self.idf[columns]
        norms = np.sqrt(np.bincount(rows, raw_weights * raw_weights))[rows]
        weights = np.divide(
            raw_weights, norms, out=np.zeros_like(raw_weights), where=norms > 0
        )
        return SparseRows.from_entries(
            rows, columns, weights, (len(token_lists), self.size)
        )


EMPTY_VOCABULARY = Vocabulary(pa.array([], pa.string()), np.zeros(0))


def load_vocabulary(df: DataFrame) -> Vocabulary:
    """Load a saved vocabulary table, checking its size before collecting it to the driver."""
    num_terms, num_bytes = df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("term")))
    ).first()
    if num_terms > terms.MAX_VOCABULARY_SIZE or num_bytes > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{num_terms} terms in {num_bytes} bytes are too many to broadcast"
        )
    rows = df.select("term_index", "term", "idf").toArrow().sort_by("term_index")
    return Vocabulary(
        rows["term"].combine_chunks().cast(pa.string()), rows["idf"].to_numpy()
    )


def fit_vocabulary(
    texts_df: DataFrame,
    path: str,
    max_terms: int = terms.VOCABULARY_SIZE,
    min_doc_freq: int = 1,
) -> Vocabulary:
    """Fit a vocabulary on the `text` column, save it to `path` and return the saved copy."""
    return load_vocabulary(
        outputs.replace(terms.vocabulary(texts_df, max_terms, min_doc_freq), path)
    )


def term_weights(vocabulary: Vocabulary) -> Column:
    """Return an array of `term`, `term_index` and `weight` for each vocabulary term in `text`.

    Shipping the vocabulary with the UDF lets each page be vectorised independently. A join would
    shuffle every term of every page twice, once for the term counts and once for the norm.
    """

    @F.arrow_udf("array<struct<term:string,term_index:int,weight:double>>")
    def compute_weights(token_lists: pa.Array) -> pa.Array:
        vectors = vocabulary.weigh(token_lists)
        fields = [
            vocabulary.terms.take(vectors.columns),
            vectors.columns,
            vectors.values,
        ]
        return pa.ListArray.from_arrays(
            vectors.starts,
            pa.StructArray.from_arrays(fields, ["term", "term_index", "weight"]),
        )

    prepare_tasks(SparkSession.active())
    return compute_weights(tokens("text"))


def project_tfidf(vocabulary: Vocabulary, matrix: np.ndarray) -> Column:
    """Multiply the TF-IDF vector of the `text` column by a matrix with one row per term."""

    @F.arrow_udf("array<double>")
    def project(token_lists: pa.Array) -> pa.Array:
        return to_lists(vocabulary.weigh(token_lists).times(matrix))

    prepare_tasks(SparkSession.active())
    return project(tokens("text"))
