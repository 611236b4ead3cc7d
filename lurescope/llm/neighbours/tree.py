"""A tree of learned partitions whose partition count grows with the table.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier learns
to predict which ones contain a vector's neighbours. Each row is assigned to its most probable
partition. Oversized partitions are split recursively in parallel, each within a single task.
Only the root router is broadcast. Child routers are stored as rows and cogrouped with the vectors.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.llm.joins import bounded_sample
from lurescope.llm.neighbours.distances import as_matrix, find_k_nearest
from lurescope.llm.neighbours.partitioning import partition_graph
from lurescope.llm.neighbours.router import Router, train_router
from lurescope.llm.neighbours.tiles import apply_to_block_pairs
from lurescope.llm.tasks import make_batch_udf
from lurescope.models.sparse import to_lists
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import checkpoint, stage_to_parquet

MAX_SAMPLE_VALUES = 8_000_000
# A partition id encodes its path from the root, with one digit in this base per level.
BASE, MAX_LEVELS, TOP = 1000, 6, 0
ROUTES_SCHEMA = "vec_id bigint, part bigint, n_rows bigint, cost double"

# New partitions target the size limit divided by this factor, so few need to be split again.
_HEADROOM = 4


@dataclass(frozen=True)
class IndexOptions:
    """Index settings. Each router is fitted on `sample_size` vectors, capped by `MAX_SAMPLE_VALUES`.

    A router has at most `max_parts` partitions and needs `min_part_size` sampled vectors for each.
    A partition with more than `part_rows` distinct vectors is split by its own router. A task
    processes about `block_rows` vectors from a partition and as many queries at a time.
    """

    sample_size: int = 20_000
    max_parts: int = 256
    min_part_size: int = 16
    part_rows: int = 2_048
    graph_neighbours: int = 10
    block_rows: int = 8_192
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.max_parts < BASE or min(self.part_rows, self.block_rows) < 1:
            raise ValueError(
                f"a router has 1 to {BASE - 1} parts, and parts and blocks need a row"
            )

    def sample_rows(self, dimension: int) -> int:
        """Return the maximum training sample size per router for the given dimension."""
        return min(self.sample_size, max(1, MAX_SAMPLE_VALUES // dimension))


def _fit_router(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    target_partitions: int,
    options: IndexOptions,
) -> Router:
    n_partitions = max(
        1,
        min(
            target_partitions, options.max_parts, len(vectors) // options.min_part_size
        ),
    )
    rng = np.random.default_rng(options.seed)
    labels = partition_graph(vectors, neighbours, n_partitions, rng)
    return train_router(vectors, labels[neighbours], n_partitions, rng)


def _fit_root_router(
    vectors_df: DataFrame, dimension: int, options: IndexOptions
) -> Router:
    """Fit the root router. As there is only one, its k-NN graph is built in parallel across tasks."""
    sc = vectors_df.sparkSession.sparkContext
    sample = bounded_sample(
        vectors_df, "vec_id", options.sample_rows(dimension), options.seed
    )
    broadcast_vectors = sc.broadcast(
        as_matrix(sample.toArrow().sort_by("vec_id")["vector"])
    )

    def find_sample_neighbours(block: pa.Array) -> pa.Array:
        return to_lists(
            find_k_nearest(
                as_matrix(block), broadcast_vectors.value, options.graph_neighbours + 1
            )[0]
        )

    neighbour_indices = make_batch_udf(
        vectors_df.sparkSession, find_sample_neighbours, "array<bigint>"
    )("vector")
    graph = sample.repartition(sc.defaultParallelism).select(
        "vec_id", neighbour_indices.alias("rows")
    )
    neighbours = as_matrix(graph.toArrow().sort_by("vec_id")["rows"]).astype(np.int64)
    return _fit_router(broadcast_vectors.value, neighbours, options.max_parts, options)


def _fit_child_routers(
    vectors_df: DataFrame, dimension: int, options: IndexOptions
) -> DataFrame:
    """Fit one `router` per `part`. Input rows must include their partition's `n_vectors`."""
    sample_size = options.sample_rows(dimension)

    def fit(sample: pa.Table) -> pa.Table:
        vectors = as_matrix(sample.sort_by("draw")["vector"][:sample_size])
        neighbours, _ = find_k_nearest(vectors, vectors, options.graph_neighbours + 1)
        target_partitions = math.ceil(
            _HEADROOM * sample["n_vectors"][0].as_py() / options.part_rows
        )
        router = _fit_router(vectors, neighbours, target_partitions, options)
        return pa.table({"part": sample["part"][:1], "router": [pickle.dumps(router)]})

    sample_key = (
        F.xxhash64("vector", "part", F.lit(options.seed)).bitwiseAND(2**52 - 1) / 2**52
    )
    return stage_to_parquet(
        vectors_df.select("part", "n_vectors", "vector", sample_key.alias("draw"))
        .where(F.col("draw") < (sample_size + 100) / F.col("n_vectors"))
        .distinct()
        .groupBy("part")
        .applyInArrow(fit, "part bigint, router binary")
    )


def _predict_partition(
    router: Router, parent_id: int, vectors: pa.Array | pa.ChunkedArray
) -> pa.Array:
    return pa.array(
        parent_id * BASE + 1 + router.costs(as_matrix(vectors)).argmin(axis=1)
    )


def _assign_child_partitions(block: pa.Table, fork: pa.Table) -> pa.Table:
    (fork,) = fork.to_pylist()
    partition_ids = _predict_partition(
        pickle.loads(fork["router"]), fork["part"], block["vector"]
    )
    return block.select(["vec_id", "vector"]).append_column("part", partition_ids)


def _partition_sizes(vectors_df: DataFrame) -> DataFrame:
    distinct_count = F.approx_count_distinct(F.xxhash64("vector")).alias("n_vectors")
    return checkpoint(
        vectors_df.groupBy("part").agg(F.count("*").alias("n_rows"), distinct_count)
    )


def _route_to_children(
    queries: pa.Table, router: Router, children: pa.Table, beam_width: int
) -> pa.Table:
    """Return each query's `beam_width` most probable non-empty `children` as `ROUTES_SCHEMA` rows."""
    costs = router.costs(as_matrix(queries["vector"]))[
        :, children["part"].to_numpy() % BASE - 1
    ]
    top_indices = np.argsort(costs, axis=1, kind="stable")[:, :beam_width]
    path_costs = (
        np.take_along_axis(costs, top_indices, axis=1)
        + queries["cost"].to_numpy()[:, None]
    )
    query_ids = queries["vec_id"].to_numpy().repeat(top_indices.shape[1])
    columns = query_ids, *children.take(top_indices.ravel()).columns, path_costs.ravel()
    return pa.table(columns, ["vec_id", "part", "n_rows", "cost"])


@dataclass(frozen=True)
class PartitionTree:
    """A partition tree whose `rows` hold each `vec_id`, `vector` and leaf partition (`part`).

    `top` holds the root router and its children. Each DataFrame in `levels` has the `part`,
    `router` and `children` of the internal nodes at that depth.
    """

    rows: DataFrame
    top: Broadcast
    levels: tuple[DataFrame, ...]
    block_rows: int

    def path_to(self, partition_column: str) -> Column:
        """Return an array of the partition id in `partition_column` and all its ancestors."""
        return F.array(
            *(
                F.expr(f"{partition_column} div {BASE**levels_up}")
                for levels_up in range(len(self.levels) + 1)
            )
        )

    def beams(self, queries: DataFrame, beam_width: int) -> list[DataFrame]:
        """Run beam search for materialized queries, returning each level's beam ranked by `turn`.

        A partition's cost is the sum of the negative log probabilities along its path.
        """
        root = self.top
        rank_window = Window.partitionBy("vec_id").orderBy("cost", "part")

        def expand_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _route_to_children(
                    pa.table(batch), *root.value, beam_width
                ).to_batches()

        def expand_node(query_block: pa.Table, fork: pa.Table) -> pa.Table:
            (fork,) = fork.to_pylist()
            children = pa.Table.from_pylist(fork["children"])
            return _route_to_children(
                query_block, pickle.loads(fork["router"]), children, beam_width
            )

        def prune_beam(routes: DataFrame) -> DataFrame:
            ranked_routes = routes.withColumn("turn", F.row_number().over(rank_window))
            return checkpoint(ranked_routes.where(F.col("turn") <= beam_width))

        beams = [
            prune_beam(
                queries.withColumn("cost", F.lit(0.0)).mapInArrow(
                    expand_root, ROUTES_SCHEMA
                )
            )
        ]
        for internal_nodes in self.levels:
            leaf_routes = (
                beams[-1].join(internal_nodes, "part", "left_anti").drop("turn")
            )
            active_routes = (
                beams[-1]
                .join(internal_nodes, "part", "left_semi")
                .join(queries, "vec_id")
            )
            child_routes = apply_to_block_pairs(
                active_routes,
                internal_nodes,
                self.block_rows,
                expand_node,
                ROUTES_SCHEMA,
            )
            beams.append(prune_beam(child_routes.unionByName(leaf_routes)))
        return beams


def build_partition_tree(
    vectors_df: DataFrame, dimension: int, options: IndexOptions
) -> PartitionTree:
    """Build a tree from a non-empty DataFrame with unique `vec_id` and equal-length `vector` values.

    Duplicate vectors cannot be separated, so they count once towards the partition size limit. A
    partition that received all of its parent's rows is not split again.
    """
    spark = vectors_df.sparkSession
    root_router = spark.sparkContext.broadcast(
        _fit_root_router(vectors_df, dimension, options)
    )

    def predict_top_partition(vectors: pa.Array) -> pa.Array:
        return _predict_partition(root_router.value, TOP, vectors)

    vectors_df = stage_to_parquet(
        vectors_df.withColumn(
            "part", make_batch_udf(spark, predict_top_partition, "bigint")("vector")
        )
    )
    sizes = _partition_sizes(vectors_df)
    leaf_rows = vectors_df.limit(0)
    levels = []
    root = root_router.value, sizes.select("part", "n_rows").toArrow().sort_by("part")
    while len(levels) + 1 < MAX_LEVELS:
        oversized_partitions = sizes.where(F.col("n_vectors") > options.part_rows)
        if oversized_partitions.isEmpty():
            break
        oversized_partitions = broadcast_if_small(oversized_partitions)
        leaf_rows = leaf_rows.unionByName(
            vectors_df.join(oversized_partitions, "part", "left_anti")
        )
        routers = _fit_child_routers(
            vectors_df.join(oversized_partitions, "part"), dimension, options
        )
        vectors_df = stage_to_parquet(
            apply_to_block_pairs(
                vectors_df,
                routers,
                options.block_rows,
                _assign_child_partitions,
                vectors_df.schema.toDDL(),
            )
        )
        sizes = _partition_sizes(vectors_df)
        parent_id = F.expr(f"part div {BASE}")
        children = F.sort_array(F.collect_list(F.struct("part", "n_rows")))
        children_by_parent = (
            sizes.groupBy(parent_id).agg(children).toDF("part", "children")
        )
        levels.append(stage_to_parquet(routers.join(children_by_parent, "part")))
        has_siblings = F.count("*").over(Window.partitionBy(parent_id)) > 1
        sizes = (
            sizes.withColumn("divided", has_siblings).where("divided").drop("divided")
        )
    broadcast_root = spark.sparkContext.broadcast(root)
    return PartitionTree(
        leaf_rows.unionByName(vectors_df),
        broadcast_root,
        tuple(levels),
        options.block_rows,
    )
