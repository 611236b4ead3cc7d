"""Limit Python task memory usage by sizing batches in bytes rather than rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lurescope.session import ship_package

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024
SLICE_BYTES = 2 * 1024 * 1024


def prepare_tasks(spark: SparkSession) -> None:
    """Distribute this package to the executors and cap the Arrow batch size unless already set.

    Spark's default batch size is 64 MB, and each running task holds several copies in memory.
    """
    ship_package(spark)
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def slice_by_bytes(array: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array into slices of at most `max_bytes`. An oversized row gets its own slice."""
    if array.nbytes <= max_bytes or len(array) <= 1:
        yield array
        return
    num_slices = min(len(array), array.nbytes // max_bytes + 1)
    offsets = np.linspace(0, len(array), num_slices + 1).astype(int)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield from slice_by_bytes(array[start:end], max_bytes)
