"""Exact nearest neighbour search between two blocks of vectors."""

from collections import Counter

import numpy as np
import pyarrow as pa

CELLS_PER_STEP = 2_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and Euclidean distances of each query's `k` nearest candidates.

    Ties are broken by lowest index. Candidates are shortlisted with a matrix product, using a
    tolerance for rounding error. Their distances are then recomputed from element-wise differences,
    so that duplicates tie exactly and a vector's distance to itself is 0.
    """
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    candidate_indices = _first_k_duplicate_indices(candidates, k)
    candidates = candidates[candidate_indices]
    squared_norms = np.einsum("ij,ij->i", candidates, candidates)
    relative_error = 4 * (candidates.shape[1] + 2) * np.finfo(np.float64).eps
    batch_size = max(1, CELLS_PER_STEP // max(len(candidates), 1))
    for start in range(0, len(queries) if k else 0, batch_size):
        batch = queries[start : start + batch_size]
        approx_scores = squared_norms - 2 * batch @ candidates.T
        tolerance = relative_error * (
            squared_norms.max() + np.einsum("ij,ij->i", batch, batch)
        )
        shortlist_masks = ~(
            approx_scores
            > (np.partition(approx_scores, k - 1, axis=1)[:, k - 1] + tolerance)[
                :, None
            ]
        )
        for query_idx, (query, mask) in enumerate(zip(batch, shortlist_masks), start):
            shortlist = np.flatnonzero(mask)
            exact_distances = np.sqrt(
                np.square(candidates[shortlist] - query).sum(axis=1)
            )
            top_k = np.argsort(exact_distances, kind="stable")[:k]
            indices[query_idx], distances[query_idx] = (
                candidate_indices[shortlist[top_k]],
                exact_distances[top_k],
            )
    return indices, distances


def _first_k_duplicate_indices(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's first `k` occurrences; later ones cannot make the top k."""
    counts, indices = Counter(), []
    for idx, vector in enumerate(map(np.ndarray.tobytes, vectors)):
        counts[vector] += 1
        if counts[vector] <= k:
            indices.append(idx)
    return np.array(indices, np.int64)
