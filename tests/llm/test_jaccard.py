"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lurescope.llm import queries
from lurescope.llm.jaccard import index, join, tiles
from lurescope.llm.jaccard.components import connected_components
from lurescope.llm.jaccard.segments import Similarity
from lurescope.llm.ragged import Ragged
from lurescope.operators.joins import BROADCAST_LIMIT_SETTING
from tests.brute_force import Tables, select_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, setting, table


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: dict, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    endpoints = [node for edge in edges for node in edge]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": component_id,
            "n_links": endpoints.count(i),
        }
        for i, component_id in brute_force_components(shingle_sets, edges).items()
    ]


def generate_borderline_texts(seed):
    """Generate near-duplicate groups of varying text length that straddle a similarity threshold.

    Also includes texts that share a common passage.
    """
    rng, texts = random.Random(seed), []
    passage = prose(rng, 60)
    for size in [*range(1, 40, 2), *range(40, 400, 12)]:
        words = prose(rng, size).split()
        texts += [
            apply_random_edits(rng, " ".join(words), rng.randint(0, 1 + size // 25))
            for _ in range(4)
        ]
        texts += [
            " ".join(words[: round(size * fraction)])
            for fraction in (1, 0.87, 0.85, 0.81, 0.79)
        ]
    texts += [f"{passage} {prose(rng, rng.randint(0, 25))}" for _ in range(80)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("similarity", "block_bytes", "broadcast_limit"),
    [
        (Similarity(4, 85), 50, 10**8),
        (Similarity(5, 80), 6000, 0),
        (Similarity(2, 50), 10**6, 10**8),
    ],
)
def test_similarity_join_matches_brute_force(
    spark, similarity, block_bytes, broadcast_limit
):
    """At the smallest block size nearly every set has its own block, so only the index finds pairs."""
    texts = generate_borderline_texts(similarity.width)
    with setting(spark, BROADCAST_LIMIT_SETTING, str(broadcast_limit)):
        actual_df = join.cluster_similar_documents(
            documents(spark, texts), similarity, block_bytes=block_bytes
        )
    assert_same_rows(
        collect_records(actual_df),
        brute_force_clusters(dict(enumerate(texts)), similarity),
    )


def test_clusters_large_groups_of_exact_and_near_duplicates(spark):
    rng = random.Random(1)
    base_text = prose(rng, 150)
    texts = [base_text] * 200 + [
        apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(300)
    ]
    actual_df = join.cluster_similar_documents(
        documents(spark, texts), block_bytes=100_000
    )
    assert_same_rows(
        collect_records(actual_df),
        brute_force_clusters(dict(enumerate(texts)), Similarity()),
    )


@pytest.fixture
def visits(monkeypatch):
    """Record the set ID of each set-to-block comparison, as one array per `Tiling._verify` call."""
    recorded_set_ids = []
    original_verify = tiles.Tiling._verify

    def record_and_verify(tiling, comparisons_df, assignments_df):
        recorded_set_ids.append(comparisons_df.toArrow()["set_id"].to_numpy())
        return original_verify(tiling, comparisons_df, assignments_df)

    monkeypatch.setattr(tiles.Tiling, "_verify", record_and_verify)
    return recorded_set_ids


def test_disabling_link_counts_skips_most_near_duplicate_comparisons(spark, visits):
    rng = random.Random(3)
    base_text = prose(rng, 150)
    texts = [
        apply_random_edits(rng, base_text, 1 if i % 40 else 7) + f" tail{i}"
        for i in range(400)
    ]
    actual_df = join.cluster_similar_documents(
        documents(spark, texts), count_links=False, block_bytes=10_000
    )
    expected = brute_force_clusters(dict(enumerate(texts)), Similarity())
    assert_same_rows(
        collect_records(actual_df),
        [select_columns(row, " ".join(actual_df.columns)) for row in expected],
    )
    assert len(visits) == 2 and sum(map(len, visits)) < 8 * len(texts)


def test_prunes_most_sets_that_only_share_a_passage(spark):
    rng = random.Random(2)
    passage = prose(rng, 55)
    texts = [f"{passage} {prose(rng, rng.randint(100, 400))}" for _ in range(500)]
    sets_df = documents(spark, texts).withColumnRenamed("doc_id", "set_id")
    pruned_band_counts = dict(index.count_pruned_bands(sets_df, Similarity()).collect())
    n_bands = Similarity().summaries(pa.array(texts)).field("n_bands").to_pylist()
    assert sum(pruned_band_counts[i] == count for i, count in enumerate(n_bands)) > 450


def test_probe_allocation_skips_most_expensive_steps(spark):
    entries = [
        (0, 10, True, 900, 0),
        (1, 11, True, 2, 3),
        (1, 12, False, 1, 1),
        (2, 13, True, 5, 70),
    ]
    shared_keys_df = table(
        spark,
        "set_id bigint, segment int, key bigint, whole boolean, n_whole bigint, n_deleted bigint",
        [(1, *entry) for entry in entries],
    )
    probes_df = index.allocate_probes(
        shared_keys_df, table(spark, "set_id bigint, spare bigint", [(1, 3)])
    )
    assert sorted(row.list for row in probes_df.collect()) == [~11, 11, 12, 13]


def test_intersection_sizes_with_rare_and_frequent_elements(monkeypatch):
    monkeypatch.setattr(tiles, "DENSE_COLUMNS", 7)
    rng = np.random.default_rng(1)
    sets = [set((rng.zipf(1.3, 60) % 500).tolist()) for _ in range(90)]
    left, right = (
        Ragged.of_lists(pa.array(map(sorted, side))) for side in (sets[:50], sets[40:])
    )
    expected = [[len(a & b) for b in sets[40:]] for a in sets[:50]]
    assert tiles.compute_intersection_sizes(left, right).tolist() == expected


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 301),
    ]
    duplicated_edges_df = table(spark, "a bigint, b bigint", edges * 2)
    actual = dict(connected_components(duplicated_edges_df, "a", "b").collect())
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_drop_near_duplicates_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        "ONE",
        "one",
        "one",
        "same",
        "id",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[*range(11), 3, None, 20, 20])
    )
    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [
        row.doc_id
        for row in deduplicated_df.select("doc_id").orderBy("doc_id").collect()
    ]
    assert ids == [None, 0, 1, 2, 3, 3, 4, 6, 7, 8, 20, 20]


def test_empty_input_returns_no_clusters(spark):
    assert join.cluster_similar_documents(documents(spark, [])).collect() == []


def test_jaccard_components_query_matches_brute_force(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in Tables(medium_dir).documents}
    actual = collect_records(queries.jaccard_components(spark, medium_dir))
    expected = brute_force_clusters(texts, Similarity(4, 85))
    assert_same_rows(
        actual,
        [select_columns(row, "doc_id n_shingles component_id") for row in expected],
    )


def test_query_comparisons_scale_linearly_with_cluster_size(
    spark, visits, monkeypatch, tmp_path
):
    """Check clusters spanning 10 and 40 blocks.

    Comparing all block pairs would take 10 and 40 comparisons per set, respectively.
    """
    small_cluster_text, large_cluster_text = (
        prose(random.Random(seed), 150) for seed in (1, 2)
    )
    rows = [
        (
            i,
            f"{small_cluster_text if i < 100 else large_cluster_text} tail{i}",
            None,
            None,
            None,
        )
        for i in range(500)
    ]
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 10)
    actual = queries.jaccard_components(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [0] * 100 + [100] * 400
    avg_comparisons_small, avg_comparisons_large = np.bincount(
        np.concatenate(visits) >= 100
    ) / [100, 400]
    assert avg_comparisons_large < 1.1 * avg_comparisons_small < 4
