"""Build a learned partition index, calibrate it against brute-force search, and query it.

Each query is routed through the tree to its most probable partitions, where the original vectors
are reranked by exact distance. Partition size is bounded, so query cost scales with the number of
probes rather than the size of the table.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.llm.joins import bounded_sample
from lurescope.llm.neighbours.distances import as_matrix, find_k_nearest
from lurescope.llm.neighbours.tiles import apply_to_block_pairs
from lurescope.llm.neighbours.tree import (
    MAX_SAMPLE_VALUES,
    IndexOptions,
    PartitionTree,
    build_partition_tree,
)
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import checkpoint, stage_to_parquet
from lurescope.sources.tables import empty_table

log = logging.getLogger(__name__)

# Number of brute-force queries used to calibrate the probe count, and again to measure recall.
CALIBRATION_QUERIES = 500
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, part bigint, score double"
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one valid `vector` per `vec_id`. Only vectors with duplicate ids are shuffled."""
    vectors_df = df.select(F.col(id_column).cast("bigint"), vector_column).toDF(
        "vec_id", "vector"
    )
    duplicate_ids = (
        vectors_df.groupBy("vec_id").count().where("count > 1").select("vec_id")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    vectors_df = vectors_df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    if duplicate_ids.isEmpty():
        return vectors_df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated_df = (
        vectors_df.join(duplicate_ids, "vec_id").groupBy("vec_id").agg(F.min("vector"))
    )
    return vectors_df.join(duplicate_ids, "vec_id", "left_anti").union(deduplicated_df)


def _find_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest candidates, excluding itself, as `MATCHES_SCHEMA` rows."""
    candidates = candidates.sort_by("vec_id")
    indices, distances = find_k_nearest(
        as_matrix(queries["vector"]), as_matrix(candidates["vector"]), k + 1
    )
    query_ids = queries["vec_id"].to_numpy()
    neighbour_ids = candidates["vec_id"].to_numpy()[indices]
    not_self = neighbour_ids != query_ids[:, None]
    top_k_mask = not_self & (not_self.cumsum(axis=1) <= k)
    return pa.table(
        {
            "query_id": query_ids.repeat(top_k_mask.sum(axis=1)),
            "vec_id": neighbour_ids[top_k_mask],
            "part": candidates["part"].to_numpy()[indices[top_k_mask]],
            "score": distances[top_k_mask],
        }
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _drop_excess_duplicates(
    vectors_df: DataFrame, oversized_partitions: DataFrame, k: int
) -> DataFrame:
    """Drop duplicate vectors that can never rank in the top `k` from `oversized_partitions`."""
    if oversized_partitions.isEmpty():
        return vectors_df
    oversized_partitions = broadcast_if_small(
        oversized_partitions.select("part").distinct()
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("part", "vector").orderBy("vec_id")
    )
    capped_df = (
        vectors_df.join(oversized_partitions, "part")
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
    )
    remaining_df = vectors_df.join(oversized_partitions, "part", "left_anti")
    return stage_to_parquet(capped_df.select(vectors_df.columns)).unionByName(
        remaining_df
    )


@dataclass(frozen=True)
class LearnedIndex:
    """An index of all valid vectors of length `dimension`. `tree` is None if there are none.

    `n_left_out` counts otherwise valid vectors that were excluded for a dimension mismatch.
    """

    tree: PartitionTree | None
    dimension: int
    n_left_out: int
    options: IndexOptions

    def queries(
        self, df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> DataFrame:
        """Select and checkpoint the valid query vectors, in the schema the other methods expect."""
        valid_df = _select_valid_vectors(df, id_column, vector_column)
        return checkpoint(valid_df.where(F.array_size("vector") == self.dimension))

    def trial_sample(self, queries: DataFrame) -> DataFrame:
        """Return a query sample small enough to broadcast for brute-force search."""
        sample_size = min(
            CALIBRATION_QUERIES, max(1, MAX_SAMPLE_VALUES // self.dimension)
        )
        return bounded_sample(
            queries["vec_id", "vector"], "vec_id", sample_size, ~self.options.seed
        )

    def true_neighbours(self, query_sample: DataFrame, k: int) -> DataFrame:
        """Return exact `MATCHES_SCHEMA` rows for a `trial_sample`, using one brute-force scan."""
        broadcast_queries = query_sample.sparkSession.sparkContext.broadcast(
            query_sample.toArrow()
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_matches(
                    broadcast_queries.value, pa.table(batch), k
                ).to_batches()

        return checkpoint(
            _top_k_matches(self.tree.rows.mapInArrow(search_batches, MATCHES_SCHEMA), k)
        )

    def probes_for(
        self, query_sample: DataFrame, target_recall: float, k: int = 10
    ) -> int:
        """Return the number of probes needed to reach `target_recall` at `k` on a `trial_sample`.

        The probe count needed for a neighbour is the worst beam rank (`turn`) of any partition on
        its path. With no ground-truth neighbours, this falls back to `max_parts`.
        """
        ground_truth = self.true_neighbours(query_sample, k)
        required_hits = math.ceil(target_recall * ground_truth.count())
        beam_width = self.options.max_parts
        path_nodes = ground_truth.select(
            "query_id", "rank", "part", F.explode(self.tree.path_to("part"))
        )
        path_nodes = path_nodes.toDF("vec_id", "rank", "home", "part")
        while required_hits:
            beams = reduce(
                DataFrame.unionByName, self.tree.beams(query_sample, beam_width)
            )
            probes_per_neighbour = (
                path_nodes.join(beams, ["vec_id", "part"])
                .groupBy("vec_id", "rank")
                .agg(
                    F.when(
                        F.bool_or(F.col("part") == F.col("home")), F.max("turn")
                    ).alias("turn")
                )
            )
            probe_counts = np.sort(
                probes_per_neighbour.toArrow()["turn"].drop_null().to_numpy()
            )
            if len(probe_counts) >= required_hits:
                return int(probe_counts[required_hits - 1])
            beam_width *= 4
        return beam_width

    def routes(self, queries: DataFrame, n_probes: int, k: int = 10) -> DataFrame:
        """Return each query's top `n_probes` partitions, plus more if needed to cover `k` other rows.

        Summing `n_rows` for a query gives the number of distance computations it requires.
        """
        cumulative_rows = F.sum("n_rows").over(
            Window.partitionBy("vec_id").orderBy("turn")
        )
        beam = self.tree.beams(queries, max(n_probes, k + 1))[-1]
        if n_probes <= k:
            beam = beam.withColumn("held", cumulative_rows).where(
                f"turn <= {n_probes} OR held - n_rows <= {k}"
            )
        return beam.select("vec_id", "part", "n_rows")

    def search(self, queries: DataFrame, n_probes: int, k: int = 10) -> DataFrame:
        """Return each query's `k` nearest neighbours within its `routes`, as `RESULT_SCHEMA` rows."""
        if k < 1 or n_probes < 1:
            raise ValueError("k and probes must be at least 1")
        if self.tree is None:
            return empty_table(queries.sparkSession, RESULT_SCHEMA)
        routes = self.routes(queries, n_probes, k)
        block_rows = self.options.block_rows
        candidates = _drop_excess_duplicates(
            self.tree.rows, routes.where(F.col("n_rows") > block_rows), k
        )

        def rerank(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _find_matches(query_block, candidate_block, k)

        matches = apply_to_block_pairs(
            queries.join(routes, "vec_id"),
            candidates,
            block_rows,
            rerank,
            MATCHES_SCHEMA,
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")


def build_index(
    df: DataFrame,
    options: IndexOptions = IndexOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Fit partitions on seeded samples, then assign and stage all valid rows in shared storage."""
    valid_df = _select_valid_vectors(df, id_column, vector_column)
    length_counts = valid_df.groupBy(F.array_size("vector").alias("length")).count()
    most_common_length = F.max_by("length", F.struct("count", -F.col("length")))
    dimension, n_excluded = length_counts.agg(
        most_common_length, F.sum("count") - F.max("count")
    ).first()
    if dimension is None:
        return LearnedIndex(None, 0, 0, options)
    if n_excluded:
        log.warning(
            "%d vectors are left out, as their length is not %d", n_excluded, dimension
        )
    tree = build_partition_tree(
        valid_df.where(F.array_size("vector") == dimension), dimension, options
    )
    return LearnedIndex(tree, dimension, n_excluded, options)


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    options: IndexOptions = IndexOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index `df` and search it, calibrating the number of probes to the target recall.

    Returns up to `k` rows per query with `query_id`, one-based `rank`, `vec_id` and `score` (the
    exact Euclidean distance). A query never matches its own id, and ties are broken by lowest id.
    `n_probes` and `measured_recall` are constant across rows. Recall is measured on the results of
    up to `CALIBRATION_QUERIES` queries. The probe count is calibrated on a disjoint sample of `df`
    with the same size limit, so tuning does not inflate the reported recall.

    Rows are excluded from both inputs if the id is null or the vector is null, empty, all zeros,
    contains a null or non-finite value, or does not have the most common dimension in `df`.
    Duplicate ids are resolved by keeping the smallest vector. Empty input gives empty output, and
    all other columns are ignored.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("the target recall must be above 0 and at most 1")
    index = build_index(df, options, id_column, vector_column)
    if index.tree is None:
        return empty_table(
            df.sparkSession, f"{RESULT_SCHEMA}, n_probes int, measured_recall double"
        )
    valid_queries = index.queries(queries, id_column, vector_column)
    eval_queries = index.trial_sample(valid_queries)
    calibration_pool = index.tree.rows.join(
        F.broadcast(eval_queries.select("vec_id")), "vec_id", "left_anti"
    )
    n_probes = index.probes_for(index.trial_sample(calibration_pool), target_recall, k)
    results = stage_to_parquet(index.search(valid_queries, n_probes, k))
    ground_truth = index.true_neighbours(eval_queries, k)
    hits = results.join(F.broadcast(ground_truth), ["query_id", "vec_id"]).count()
    n_true = ground_truth.count()
    recall = hits / n_true if n_true else 1.0
    return results.withColumns(
        {"n_probes": F.lit(n_probes), "measured_recall": F.lit(recall)}
    )
