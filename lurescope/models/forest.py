"""Flat-array representation and serialization of boosted tree ensembles."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1


class Forest(NamedTuple):
    """Parallel node arrays, ordered by tree. A leaf has feature `LEAF` and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    split_at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values, in log-odds. Values <= `split_at` go left."""
        rows = np.arange(len(matrix))
        total = np.zeros(len(matrix))
        for root in self.roots:
            node = np.full(len(matrix), root)
            while ((feature := self.feature[node]) != LEAF).any():
                node = np.where(
                    matrix[rows, feature] <= self.split_at[node],
                    self.left[node],
                    self.right[node],
                )
            total += self.value[node]
        return total

    def followed_by(self, other: "Forest") -> "Forest":
        """Concatenate two forests into one whose margin is the sum of their margins."""
        offset = len(self.feature)
        reindexed = other._replace(
            roots=other.roots + offset,
            left=other.left + offset,
            right=other.right + offset,
        )
        return Forest(*map(np.concatenate, zip(self, reindexed)))


def from_preorder(feature: np.ndarray, node_values: np.ndarray) -> Forest:
    """Build a forest from nodes listed in preorder (root, left subtree, right subtree).

    `node_values` holds the split threshold for internal nodes and the prediction for leaves.
    """
    is_leaf = feature == LEAF
    left = np.arange(len(feature)) + ~is_leaf
    right = np.arange(len(feature))
    roots, parent_stack = [], []
    for node in range(len(feature)):
        if not parent_stack and (node == 0 or is_leaf[node - 1]):
            roots.append(node)
        elif is_leaf[node - 1]:
            right[parent_stack.pop()] = node
        if not is_leaf[node]:
            parent_stack.append(node)
    split_at = np.where(is_leaf, np.nan, node_values)
    value = np.where(is_leaf, node_values, np.nan)
    return Forest(np.array(roots, int), feature, split_at, left, right, value)


def from_nodes(nodes: Sequence[dict], feature_names: Sequence[str]) -> Forest:
    """Deserialize a bundle's `nodes`, given in any order. Raise ValueError if they are invalid."""
    try:
        nodes = sorted(
            nodes, key=lambda node: (node["tree"], node["node"] != 0, node["node"])
        )
        node_index = {(node["tree"], node["node"]): i for i, node in enumerate(nodes)}
        feature_index = {name: i for i, name in enumerate(feature_names)} | {None: LEAF}
        roots = np.array(sorted({node_index[node["tree"], 0] for node in nodes}), int)
        feature = np.array([feature_index[node["feature"]] for node in nodes], int)
        left, right = (
            np.array(
                [
                    (
                        i
                        if feature[i] == LEAF
                        else node_index[node["tree"], node[child_field]]
                    )
                    for i, node in enumerate(nodes)
                ],
                int,
            )
            for child_field in ("left_node", "right_node")
        )
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"its trees name a node or feature that it does not have: {error}"
        ) from error
    split_at, value = (
        np.array([node[field] for node in nodes], float)
        for field in ("split_at", "leaf_value")
    )
    referenced_nodes = np.concatenate(
        [roots, left[feature != LEAF], right[feature != LEAF]]
    )
    if (
        len(np.unique(referenced_nodes)) < len(referenced_nodes)
        or np.isnan(np.where(feature == LEAF, value, split_at)).any()
    ):
        raise ValueError("its nodes do not form trees")
    return Forest(roots, feature, split_at, left, right, value)


def to_nodes(forest: Forest, feature_names: Sequence[str]) -> list[dict]:
    """Serialize a forest to a bundle's `nodes` list."""
    nodes = []
    for tree, (root, end) in enumerate(
        zip(forest.roots.tolist(), [*forest.roots[1:], len(forest.feature)])
    ):
        for i in range(root, end):
            if forest.feature[i] == LEAF:
                fields = {"leaf_value": forest.value[i]}
            else:
                fields = {
                    "feature": feature_names[forest.feature[i]],
                    "split_at": forest.split_at[i],
                    "left_node": forest.left[i] - root,
                    "right_node": forest.right[i] - root,
                }
            nodes.append({"tree": tree, "node": i - root, **fields})
    return nodes
