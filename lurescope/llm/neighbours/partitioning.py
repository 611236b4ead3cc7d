"""Balanced partitioning of a sample's k-NN graph with a small edge cut.

Recursive bisection produces the initial partitions: each split sorts nodes by their projection on
the first principal component, smoothed over the graph to approximate a spectral cut. Balanced label
propagation then moves nodes to the partition with most of their neighbours, subject to capacity.
"""

import numpy as np

from lurescope.llm.ragged import lengths_to_offsets

DIRECTION_STEPS = 8
SMOOTHING_STEPS = 12
PROPAGATION_STEPS = 20
MAX_IMBALANCE = 0.1


def _order_for_bisection(
    vectors: np.ndarray, edges: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    centred = vectors - vectors.mean(axis=0)
    direction = rng.standard_normal(vectors.shape[1])
    for _ in range(DIRECTION_STEPS):
        direction = centred @ direction @ centred
        direction /= np.linalg.norm(direction) or 1
    projection, (source, target) = centred @ direction, edges
    weight = 1 + np.bincount(source, minlength=len(vectors))
    for _ in range(SMOOTHING_STEPS):
        projection = (
            projection + np.bincount(source, projection[target], len(vectors))
        ) / weight
    return np.argsort(projection, kind="stable")


def _bisect(
    vectors: np.ndarray, edges: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(len(vectors), np.int64)
    if n_partitions == 1:
        return labels
    n_left = n_partitions // 2
    is_left = np.zeros(len(vectors), bool)
    is_left[
        _order_for_bisection(vectors, edges, rng)[
            : len(vectors) * n_left // n_partitions
        ]
    ] = True
    for mask, label_offset, count in (
        (is_left, 0, n_left),
        (~is_left, n_left, n_partitions - n_left),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _bisect(vectors[mask], subgraph_edges, count, rng)
    return labels


def _propagate_labels(
    labels: np.ndarray, edges: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> None:
    """Update `labels` in place for a random half of the nodes, highest gain first, within capacity."""
    n_nodes, (source, target) = len(labels), edges
    pairs, votes = np.unique(source * n_partitions + labels[target], return_counts=True)
    packed_best = np.zeros(n_nodes, np.int64)
    np.maximum.at(
        packed_best, pairs // n_partitions, votes * n_partitions + pairs % n_partitions
    )
    best_votes, best_labels = np.divmod(packed_best, n_partitions)
    gain = best_votes - np.bincount(source, labels[source] == labels[target], n_nodes)

    candidates = np.flatnonzero((gain > 0) & (rng.random(n_nodes) < 0.5))
    candidates = candidates[np.lexsort((-gain[candidates], best_labels[candidates]))]
    group_offsets = lengths_to_offsets(
        np.bincount(best_labels[candidates], minlength=n_partitions)
    )
    free_capacity = int(
        np.ceil((1 + MAX_IMBALANCE) * n_nodes / n_partitions)
    ) - np.bincount(labels, minlength=n_partitions)
    accepted = candidates[
        np.arange(len(candidates)) - group_offsets[best_labels[candidates]]
        < free_capacity[best_labels[candidates]]
    ]
    labels[accepted] = best_labels[accepted]


def partition_graph(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each vector's partition label, with partitions at most `MAX_IMBALANCE` over mean size."""
    directed_edges = np.stack(
        [np.arange(len(vectors)).repeat(neighbours.shape[1]), neighbours.ravel()]
    )
    directed_edges = directed_edges[:, directed_edges[0] != directed_edges[1]]
    edges = np.concatenate([directed_edges, directed_edges[::-1]], axis=1)
    labels = _bisect(vectors, edges, n_partitions, rng)
    for _ in range(PROPAGATION_STEPS):
        _propagate_labels(labels, edges, n_partitions, rng)
    return labels
