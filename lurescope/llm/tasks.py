"""Running NumPy code on texts inside Spark tasks, with bounded memory."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurescope.tasks import SLICE_BYTES, prepare_tasks, slice_by_bytes


def make_batch_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Make a column function of `compute`, which is given bounded slices of whole rows.

    The result is marked non-deterministic only so that a filter on it does not compute it twice.
    """
    prepare_tasks(spark)

    def by_slice(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(part) for part in slice_by_bytes(column, slice_bytes)]
        )

    by_slice.__name__ = compute.__name__
    return F.arrow_udf(by_slice, result_type).asNondeterministic()
