"""Order-dependent operations that never move a whole table or group into a single task.

All sort orders are ascending; negate a numeric column to sort it in descending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.session import get_shuffle_partitions
from lurescope.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

RANGE_ID_COLUMN = "_range"
MAX_TOP_CANDIDATES = 20_000_000


def seeded_digest(seed: int, value: Column | str) -> Column:
    """Hash the seed and value into a pseudorandom sort key, stable across reruns and retries."""
    return F.md5(F.concat(F.lit(f"{seed}|"), value))


def first_per_key(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the `order_by` and `extra_columns` values of each key's first row, plus `aggregates`.

    Unlike a ranking window, an aggregation reduces hot keys before the shuffle.
    """
    first_row = F.min(F.struct(*order_by, *extra_columns)).alias("_first")
    grouped = table.groupBy(*keys).agg(
        first_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_first.*", *aggregates)


def partition_by_range(
    table: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Partition the table into similarly sized ranges and add the range id as `RANGE_ID_COLUMN`.

    Range bounds are sampled, so the result is checkpointed to keep them stable across later passes.
    """
    return checkpoint(
        table.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _join_per_range(
    partitioned: DataFrame, range_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join with one range per task. Hash partitioning would distribute the ranges unevenly."""
    num_partitions = get_shuffle_partitions(partitioned.sparkSession)
    left, right = (
        df.repartitionById(num_partitions, RANGE_ID_COLUMN)
        for df in (partitioned, range_stats)
    )
    return left.join(right.hint("shuffle_hash"), [*keys, RANGE_ID_COLUMN])


def with_running_totals(
    partitioned: DataFrame, keys: Sequence[str], order_by: SortOrder, **amounts: Column
) -> DataFrame:
    """Add each amount's running sum `<name>` and overall sum `<name>_total` within `keys`.

    `partitioned` must come from `partition_by_range` with the same non-null keys and a sort order
    without ties. Each range is summed independently and offset by the sums of the preceding
    ranges. The window that computes those offsets processes only one row per range.
    """
    key_window = Window.partitionBy(*keys)
    range_window = key_window.orderBy(RANGE_ID_COLUMN)
    row_window = (
        Window.partitionBy(*keys, RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_sums = partitioned.groupBy(*keys, RANGE_ID_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    range_offsets = range_sums.select(
        *keys,
        RANGE_ID_COLUMN,
        *(
            (F.sum(name).over(range_window) - F.col(name)).alias(f"{name}_start")
            for name in amounts
        ),
        *(F.sum(name).over(key_window).alias(f"{name}_total") for name in amounts),
    )
    running_totals = {
        name: F.col(f"{name}_start") + F.sum(amount).over(row_window)
        for name, amount in amounts.items()
    }
    joined = _join_per_range(partitioned, range_offsets, keys)
    return joined.withColumns(running_totals).drop(
        RANGE_ID_COLUMN, *(f"{name}_start" for name in amounts)
    )


def with_lag_and_lead(
    partitioned: DataFrame, keys: Sequence[str], order_by: SortOrder, value: Column
) -> DataFrame:
    """Add the lag (`previous`) and lead (`next`) of a non-null `value` per key, across ranges."""
    sort_key = F.struct(*order_by)
    range_window = Window.partitionBy(*keys).orderBy(RANGE_ID_COLUMN)
    boundary_values = partitioned.groupBy(*keys, RANGE_ID_COLUMN).agg(
        F.lag(F.max_by(value, sort_key)).over(range_window).alias("previous"),
        F.lead(F.min_by(value, sort_key)).over(range_window).alias("next"),
    )
    row_window = Window.partitionBy(*keys, RANGE_ID_COLUMN).orderBy(*order_by)
    lag_lead_columns = {
        "previous": F.coalesce(F.lag(value).over(row_window), "previous"),
        "next": F.coalesce(F.lead(value).over(row_window), "next"),
    }
    return _join_per_range(partitioned, boundary_values, keys).withColumns(
        lag_lead_columns
    )


def with_row_number(
    table: DataFrame, order_by: SortOrder, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within `keys`. Scales to groups of any size."""
    partitioned = partition_by_range(table, keys, order_by)
    return with_running_totals(partitioned, keys, order_by, **{name: F.lit(1)}).drop(
        f"{name}_total"
    )


def top(table: DataFrame, order_by: SortOrder, limit: int, name: str) -> DataFrame:
    """Return the first `limit` rows (0 means all), numbered from 1 in the column `name`.

    Spark's top-k merges `limit` candidates from every partition in one task, and the global window
    then processes only the top rows. If there would be too many candidates, rows are numbered
    using range partitioning instead. `table` should come from a shuffle, which bounds its
    partition count.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if 0 < limit * get_shuffle_partitions(table.sparkSession) <= MAX_TOP_CANDIDATES:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return table.orderBy(*order_by).limit(limit).withColumn(name, row_number)
    ranked = with_row_number(table, order_by, name)
    return ranked.where(F.col(name) <= limit) if limit else ranked


def seeded_sample(table: DataFrame, id_column: str, seed: int, limit: int) -> DataFrame:
    """Sample `limit` rows (0 means all) by seeded hash of a unique column and add `position`."""
    return top(table, [seeded_digest(seed, id_column), id_column], limit, "position")
