"""Cogroup two DataFrames by index partition, salting the key to bound group size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lurescope.operators.joins import broadcast_if_small


def apply_to_block_pairs(
    left: DataFrame,
    right: DataFrame,
    block_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every pair of `left` and `right` blocks with the same `part`.

    Each partition is hashed on the first column into blocks of about `block_rows` rows, so skew
    adds tasks rather than memory pressure. Both inputs are read twice; materialize them first.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        n_blocks = F.ceil(F.count("*") / block_rows).cast("int")
        return df.groupBy("part").agg(n_blocks.alias(f"{side}_blocks"))

    def salt_and_group(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salt = F.pmod(F.xxhash64(df.columns[0], "part"), f"{side}_blocks").cast("int")
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1))
        salted_df = df.join(block_counts, "part").select(
            *df.columns, salt.alias(side), other_salts.alias(other_side)
        )
        return salted_df.groupBy("part", "left", "right")

    block_counts = broadcast_if_small(
        count_blocks(left, "left").join(count_blocks(right, "right"), "part")
    )
    block_pairs = salt_and_group(left, "left", "right").cogroup(
        salt_and_group(right, "right", "left")
    )
    return block_pairs.applyInArrow(func, schema)
