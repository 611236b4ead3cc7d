"""Iterative numeric aggregation over rows cached on the executors."""

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from lurescope.tasks import prepare_tasks

MERGE_FAN_IN = 16


def _sum_partition(
    number: int, parts: Iterator[np.ndarray]
) -> list[tuple[int, np.ndarray]]:
    return [(number, reduce(operator.iadd, parts, 0.0))]


def _merge_partition_sums(partial_sums: RDD, fan_in: int) -> RDD:
    """Merge the sums of every `fan_in` adjacent partitions in a deterministic order."""
    num_groups = math.ceil(partial_sums.getNumPartitions() / fan_in)
    grouped = partial_sums.repartitionAndSortWithinPartitions(
        num_groups, lambda number: number // fan_in
    )
    return grouped.values().mapPartitionsWithIndex(_sum_partition)


class Blocks:
    """A DataFrame packed into NumPy blocks, one per Arrow batch, and cached with lineage intact.

    Training runs many short passes that return model-sized arrays, so an RDD is used to avoid
    per-pass query planning and allow tree aggregation. The input is coalesced to at most one
    partition per core, without a shuffle, because every task emits a partial sum and reports
    metrics to the driver, and larger tables also need more passes.
    """

    def __init__(self, table: DataFrame, pack_fn: Callable[[pa.RecordBatch], Any]):
        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch([[pickle.dumps(pack_fn(batch))]], ["block"])

        prepare_tasks(table.sparkSession)
        num_cores = table.sparkSession.sparkContext.defaultParallelism
        serialized_rdd = table.mapInArrow(serialize, "block binary").rdd.coalesce(
            num_cores
        )
        self._blocks = serialized_rdd.map(lambda row: pickle.loads(row.block))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def sum(
        self,
        map_fn: Callable[[Any], np.ndarray],
        finalize_fn: Callable[[np.ndarray], Any] = lambda total: total,
    ) -> Any:
        """Apply `map_fn` to each block and sum the results by tree aggregation on the executors.

        Only `finalize_fn(total)` is collected to the driver, regardless of the partition count.
        `treeAggregate` would collect a partial sum for each child of the root.
        """
        partial_sums = self._blocks.map(map_fn).mapPartitionsWithIndex(_sum_partition)
        while partial_sums.getNumPartitions() > 1:
            partial_sums = _merge_partition_sums(partial_sums, MERGE_FAN_IN)
        result_rdd = partial_sums.values().map(finalize_fn)
        results = result_rdd.collect()
        result_rdd.cleanShuffleDependencies()
        return results[0] if results else finalize_fn(0.0)
