"""Verify candidate pairs in bounded-size tiles, without materializing the pairs as rows.

Each indexed set is assigned to one block, together with sets that share its segments. A probe set
is sent once to each block its posting lists reference, regardless of how many candidates the block
contains. A tile is a block plus a bounded subset of its probe sets. It verifies pairs on the actual
words rather than hashes, and outputs only a spanning forest and a link count per set.

Block assignment only affects performance: each pair is evaluated in exactly one tile.

Counting links in a large near-duplicate cluster requires comparing all pairs of its blocks. When
only components are needed, a first pass connects the cluster using a linear number of tiles, and
probes between sets already in the same component are then skipped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.jaccard.components import connected_components
from lurescope.llm.jaccard.index import posting_list_key
from lurescope.llm.jaccard.segments import Similarity
from lurescope.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from lurescope.llm.words import WHITESPACE_SPLIT_TABLE, Words, build_window_columns
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import checkpoint

SETS_PER_BLOCK = 1000
# Up to this many blocks, comparing all block pairs is cheaper than connecting them in a first pass.
CROWD_BLOCKS = 8
RARE_PAIRS = 64
DENSE_COLUMNS = 4096
LINKS_SCHEMA = "set_id bigint, root bigint, n_links bigint"


def _encode_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Dictionary-encode each text's distinct shingles as collision-free integer ids."""
    word_ids = Words.of(texts, WHITESPACE_SPLIT_TABLE).numbers()
    columns, offsets = build_window_columns(
        word_ids.with_values(word_ids.values + 1), width
    )
    rows = np.stack(columns, axis=1)
    shingles = pa.Array.from_buffers(
        pa.binary(width * rows.itemsize), len(rows), [None, pa.py_buffer(rows)]
    )
    return Ragged(shingles.dictionary_encode().indices.to_numpy(), offsets).distinct()


def compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the `left` and `right` sets.

    Rare elements are counted pair by pair, and frequent ones by multiplying indicator matrices.
    """
    vocab_size = max(left.values.max(initial=0), right.values.max(initial=0)) + 1
    left_freq, right_freq = (
        np.bincount(side.values, minlength=vocab_size) for side in (left, right)
    )
    is_frequent = left_freq * right_freq > RARE_PAIRS

    right_postings = right.rows[np.argsort(right.values)]
    rare = left.where(~is_frequent[left.values])
    n_matches = right_freq[rare.values]
    flat_indices = np.repeat(rare.rows, n_matches) * len(right)
    flat_indices += right_postings[
        concat_ranges(lengths_to_offsets(right_freq)[rare.values], n_matches)
    ]
    counts = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    column_index = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_frequent = is_frequent.sum()

    def build_indicator_matrix(side: Ragged, start: int) -> np.ndarray:
        matrix = np.zeros(
            (len(side), min(DENSE_COLUMNS, n_frequent - start)), np.float32
        )
        columns = column_index[side.values] - start
        in_chunk = (columns >= 0) & (columns < DENSE_COLUMNS)
        matrix[side.rows[in_chunk], columns[in_chunk]] = 1
        return matrix

    for start in range(0, n_frequent, DENSE_COLUMNS):
        counts += (
            build_indicator_matrix(left, start) @ build_indicator_matrix(right, start).T
        ).astype(np.int64)
    return counts


def _local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small in-memory graph with the smallest node in its component."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the smallest reachable set id and linked document count per matched set in a tile.

    A pair is counted only when its larger set is on the probe side, with ties broken by larger id.
    """
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = _encode_shingle_sets(tile["text"].combine_chunks(), similarity.width)
    probe_rows, indexed_rows = (
        np.flatnonzero(tile[flag]) for flag in ("visits", "lives")
    )
    overlap = compute_intersection_sizes(sets.take(probe_rows), sets.take(indexed_rows))
    probe_sizes = sets.lengths[probe_rows, None]
    indexed_sizes = sets.lengths[indexed_rows]
    is_ordered = (probe_sizes > indexed_sizes) | (probe_sizes == indexed_sizes) & (
        probe_rows[:, None] > indexed_rows
    )
    is_similar = 100 * overlap >= similarity.percent * (
        probe_sizes + indexed_sizes - overlap
    )
    rows, columns = np.nonzero(is_ordered & is_similar)
    left = probe_rows[rows]
    right = indexed_rows[columns]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = ids[_local_connected_components(len(ids), left, right)]
    has_links = n_links > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


def _find_probed_blocks(
    shared_postings: DataFrame, probes: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the blocks each set must probe, ignoring sets already in the same `component`.

    Posting lists are joined to components before blocks, so skipping one takes a single comparison.
    """
    probes = checkpoint(
        probes.join(assignments.select("set_id", "weight", "component"), "set_id")
    )
    postings = shared_postings.select(
        "set_id", posting_list_key(F.col("whole")).alias("list")
    )
    target_blocks = checkpoint(
        postings.join(checkpoint(probes.select("list").distinct()), "list", "left_semi")
        .join(assignments, "set_id")
        .select("list", F.struct("component").alias("target"), "block")
        .distinct()
    )
    needs_probe = F.coalesce(
        F.col("component") != F.col("target.component"), F.lit(True)
    )
    return (
        probes.join(target_blocks.drop("block").distinct(), "list")
        .where(needs_probe)
        .join(target_blocks, ["list", "target"])
        .select("set_id", "weight", "block")
        .distinct()
    )


@dataclass(frozen=True)
class Tiling:
    """Partitions staged `sets` into blocks of about `block_bytes` of text and verifies pairs."""

    sets: DataFrame
    similarity: Similarity
    block_bytes: int

    def links(
        self, shared_postings: DataFrame, probes: DataFrame, count_links: bool
    ) -> DataFrame:
        """Verify all tiles and return rows of `set_id`, a `root` reachable from it, and `n_links`.

        If `count_links` is false, the components are the same but `n_links` is not meaningful.
        """
        assignments = self._homes(self._families(shared_postings))
        initial_links = None
        large_families = assignments.where(F.col("parts") > CROWD_BLOCKS)
        if not count_links and not large_families.isEmpty():
            initial_links = checkpoint(self._connect(large_families, shared_postings))
            components = connected_components(initial_links, "set_id", "root").toDF(
                "set_id", "component"
            )
            with_components = assignments.drop("component").join(
                components, "set_id", "left"
            )
            family_key = F.xxhash64("family", F.isnull("component"))
            assignments = self._homes(with_components.withColumn("family", family_key))
        links = self._verify(
            _find_probed_blocks(shared_postings, probes, assignments), assignments
        )
        return links if initial_links is None else links.unionByName(initial_links)

    def _families(self, shared_postings: DataFrame) -> DataFrame:
        """Assign each set a blocking key, `family`: the most common `first_set` of its postings."""
        weight = F.greatest("n_bytes", F.lit(self.block_bytes // SETS_PER_BLOCK)).alias(
            "weight"
        )
        return (
            shared_postings.groupBy("set_id")
            .agg(F.mode("first_set", deterministic=True).alias("family"))
            .join(self.sets.select("set_id", weight), "set_id")
            .withColumn("component", F.lit(None).cast("bigint"))
        )

    def _parts(self, rows: DataFrame, group: str) -> DataFrame:
        """Compute how many buckets (`parts`) of about `block_bytes` each group needs."""
        return rows.groupBy(group).agg(
            F.ceil(F.sum("weight") / self.block_bytes).alias("parts")
        )

    @staticmethod
    def _dealt(rows: DataFrame, bucket_counts: DataFrame, group: str) -> DataFrame:
        """Assign each row a hash bucket (`part`). Only oversized groups need a lookup."""
        oversized = broadcast_if_small(bucket_counts.where(F.col("parts") > 1))
        bucket = F.pmod(F.xxhash64("set_id", group), F.coalesce("parts", F.lit(1)))
        return rows.join(oversized, group, "left").withColumn("part", bucket)

    def _homes(self, families: DataFrame) -> DataFrame:
        """Assign each set to a `block`, which is one hash bucket of its family."""
        families = checkpoint(
            families.select("set_id", "weight", "family", "component")
        )
        bucketed = self._dealt(families, self._parts(families, "family"), "family")
        return checkpoint(bucketed.withColumn("block", F.xxhash64("family", "part")))

    def _connect(
        self, large_families: DataFrame, shared_postings: DataFrame
    ) -> DataFrame:
        """Compare each set with its own block and its parent in a binary tree of family blocks.

        Sets in a root block also probe the root blocks of the other families that appear as
        `first_set` in their postings.
        """
        tree_probes = large_families.select(
            "set_id",
            "weight",
            "family",
            F.explode(F.array("part", F.shiftright("part", 1))),
        )
        root_postings = large_families.where(F.col("part") == 0).join(
            shared_postings, "set_id"
        )
        block_probes = (
            root_postings.select("set_id", "weight", "first_set", "part")
            .distinct()
            .union(tree_probes)
        )
        block_probes = block_probes.select(
            "set_id", "weight", F.xxhash64("first_set", "part").alias("block")
        )
        blocks = large_families.select("block").distinct()
        return self._verify(
            block_probes.distinct().join(blocks, "block"), large_families
        )

    def _verify(self, block_probes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Salt each block's probes by `lane`, replicate its sets per salt, and verify the tiles."""
        block_probes = checkpoint(block_probes)
        similarity = self.similarity
        salt_counts = checkpoint(self._parts(block_probes, "block"))
        probe_side = self._dealt(block_probes, salt_counts, "block").select(
            "set_id", "block", F.col("part").alias("lane"), F.lit(True).alias("visits")
        )
        indexed_side = assignments.select("set_id", "block").join(salt_counts, "block")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        tile_members = (
            probe_side.union(
                indexed_side.select("set_id", "block", all_salts, F.lit(False))
            )
            .groupBy("set_id", "block", "lane")
            .agg(
                F.bool_or("visits").alias("visits"),
                F.bool_or(~F.col("visits")).alias("lives"),
            )
        )

        def verify(tile: pa.Table) -> pa.Table:
            return verify_tile(tile, similarity)

        return (
            tile_members.join(self.sets.select("set_id", "copies", "text"), "set_id")
            .groupBy("block", "lane")
            .applyInArrow(verify, LINKS_SCHEMA)
        )
