"""Truncated singular value decomposition of the uncentred TF-IDF matrix.

MLlib's `computeSVD` scans the data once per vector, which means many hundreds of passes for 200
components. Randomised block Krylov iteration (Musco and Musco, 2015) needs about five passes.
"""

from typing import NamedTuple

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.text import tokens
from lurescope.models import limits
from lurescope.models.blocks import Blocks
from lurescope.models.sparse import from_lists, to_lists
from lurescope.models.tfidf import (
    Vocabulary,
    fit_vocabulary,
    load_vocabulary,
    project_tfidf,
)
from lurescope.operators.terms import VOCABULARY_SIZE
from lurescope.sources import outputs

COMPONENTS = 200
SEED = 42

_OVERSAMPLING = 24
_MAX_PASSES = 60
_BLOCKS_BEFORE_RESTART = 6
_LEADING_COMPONENTS = 10
_LEADING_TOLERANCE = 0.01
_MEAN_TOLERANCE = 0.04
_NOISE_FLOOR = 1e-11


class TextReduction(NamedTuple):
    """A vocabulary and the projection matrix (one row per term) that reduces its TF-IDF vectors."""

    vocabulary: Vocabulary
    components: np.ndarray

    def column(self) -> Column:
        """Project the TF-IDF vector of the `text` column onto the SVD components."""
        return project_tfidf(self.vocabulary, self.components)


def _orthonormalize_against(
    vectors: np.ndarray, basis: np.ndarray, tolerance: float
) -> np.ndarray:
    """Orthonormalise `vectors` against `basis`, dropping singular values up to `tolerance`."""
    directions, singular_values, _ = np.linalg.svd(
        vectors - basis @ (basis.T @ vectors), full_matrices=False
    )
    directions = directions[:, singular_values > tolerance]
    return np.ascontiguousarray(directions - basis @ (basis.T @ directions))


class Decomposition(NamedTuple):
    """Right singular vectors (as columns) and squared singular values, both zero beyond the rank."""

    vectors: np.ndarray
    energies: np.ndarray


def _multiply_gram_matrix(
    blocks: Blocks, sc: SparkContext, vectors: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ vectors` in one pass over the rows of A."""
    broadcast_vectors = sc.broadcast(vectors)
    product = blocks.sum(
        lambda rows: rows.transposed().times(rows.times(broadcast_vectors.value))
    )
    broadcast_vectors.destroy()
    return product


def _rayleigh_ritz(
    basis: np.ndarray, gram_products: np.ndarray, count: int
) -> Decomposition:
    """Return the top `count` Ritz pairs, given `gram_products = A.T @ A @ basis`."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
    eigenvalues = eigenvalues[::-1][:count]
    vectors = basis @ eigenvectors[:, ::-1][:, :count].copy()
    rank_mask = eigenvalues > _NOISE_FLOOR * eigenvalues[0]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return Decomposition(
        np.where(rank_mask, vectors * signs, 0.0), np.where(rank_mask, eigenvalues, 0.0)
    )


def _has_converged(previous_energies: np.ndarray, energies: np.ndarray) -> bool:
    """Check whether the relative energy gains per component in the last pass are within tolerance.

    Total energy would converge too early when duplicate pages form a single dominant component.
    """
    relative_gains = 1 - previous_energies[energies > 0] / energies[energies > 0]
    leading_gains = relative_gains[:_LEADING_COMPONENTS]
    return (
        leading_gains.max() <= _LEADING_TOLERANCE
        and relative_gains.mean() <= _MEAN_TOLERANCE
    )


def decompose(
    blocks: Blocks, sc: SparkContext, width: int, count: int
) -> Decomposition:
    """Compute the top `count` components of a matrix of `SparseRows` blocks with `width` columns.

    When the basis reaches its size limit, it is restarted from the leading Ritz vectors, so the
    bound on driver memory is known before the first pass.
    """
    block_size = count + _OVERSAMPLING
    limits.check_matrix_size(
        "a block of directions", (width, block_size), limits.MAX_BROADCAST_BYTES
    )
    workspace_shape = (width, 2 * _BLOCKS_BEFORE_RESTART * block_size)
    limits.check_matrix_size(
        "the basis and its images", workspace_shape, limits.MAX_WORKING_BYTES
    )
    basis = gram_products = np.zeros((width, 0))
    initial_vectors = np.random.default_rng(SEED).standard_normal((width, block_size))
    directions = _orthonormalize_against(initial_vectors, basis, 0.0)
    previous_energies = np.zeros(count)
    for _ in range(_MAX_PASSES):
        block_product = _multiply_gram_matrix(blocks, sc, directions)
        basis = np.hstack([basis, directions])
        gram_products = np.hstack([gram_products, block_product])
        estimate = _rayleigh_ritz(basis, gram_products, count)
        if _has_converged(previous_energies, estimate.energies):
            return estimate
        directions = _orthonormalize_against(
            block_product, basis, _NOISE_FLOOR * estimate.energies[0]
        )
        if not directions.size:
            return estimate
        if basis.shape[1] + block_size > _BLOCKS_BEFORE_RESTART * block_size:
            top_eigenvectors = np.linalg.eigh(basis.T @ gram_products).eigenvectors[
                :, -block_size:
            ]
            basis = basis @ top_eigenvectors
            gram_products = gram_products @ top_eigenvectors
        previous_energies = estimate.energies
    raise limits.ConvergenceError(
        f"the text reduction has not settled after {_MAX_PASSES} passes"
    )


def fit_reduction(
    texts_df: DataFrame,
    path: str,
    max_terms: int = VOCABULARY_SIZE,
    components: int = COMPONENTS,
) -> TextReduction:
    """Fit an SVD reduction on the `text` column, save it under `path` and return the saved copy."""
    return fit_components(
        texts_df,
        fit_vocabulary(texts_df, f"{path}/vocabulary", max_terms),
        path,
        components,
    )


def fit_components(
    texts_df: DataFrame, vocabulary: Vocabulary, path: str, components: int
) -> TextReduction:
    """Fit the SVD and write `components` and `spectrum` alongside the vocabulary under `path`.

    The number of components is capped at the vocabulary size minus one. If there are none, the
    TF-IDF weights pass through unchanged.
    """
    spark = texts_df.sparkSession
    count = min(components, vocabulary.size - 1)
    if count > 0:
        tokens_df = texts_df.select(tokens("text").alias("words"))
        with Blocks(
            tokens_df, lambda batch: vocabulary.weigh(batch["words"])
        ) as blocks:
            vectors, energies = decompose(
                blocks, spark.sparkContext, vocabulary.size, count
            )
            total_energy = blocks.sum(lambda rows: np.square(rows.values).sum())
    else:
        limits.check_matrix_size(
            "the components", (vocabulary.size,) * 2, limits.MAX_BROADCAST_BYTES
        )
        vectors = np.eye(vocabulary.size)
        energies = np.zeros(0)
        total_energy = 1.0
    loadings = {
        "term_index": np.arange(vocabulary.size, dtype=np.int32),
        "loadings": to_lists(vectors),
    }
    spectrum = {
        "component": np.arange(len(energies), dtype=np.int32),
        "singular_value": np.sqrt(energies),
        "energy_share": np.cumsum(energies) / total_energy,
    }
    outputs.replace(
        outputs.create_df_from_columns(spark, loadings), f"{path}/components"
    )
    outputs.replace(outputs.create_df_from_columns(spark, spectrum), f"{path}/spectrum")
    return load_reduction(spark, path)


def load_reduction(spark: SparkSession, path: str) -> TextReduction:
    """Load a reduction saved by `fit_reduction`."""
    vocabulary = load_vocabulary(outputs.read(spark, f"{path}/vocabulary"))
    components_df = outputs.read(spark, f"{path}/components")
    num_values = components_df.agg(F.sum(F.array_size("loadings") + 1)).first()[0] or 0
    limits.check_matrix_size(
        "the components", (num_values,), limits.MAX_BROADCAST_BYTES
    )
    rows = components_df.toArrow().sort_by("term_index")
    if len(rows) != vocabulary.size:
        raise ValueError(
            f"the vocabulary and the components at {path} come from different fits"
        )
    loadings = rows["loadings"].combine_chunks()
    return TextReduction(
        vocabulary, from_lists(loadings, len(loadings[0]) if len(rows) else 0)
    )
