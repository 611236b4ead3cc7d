"""Join and sampling helpers that are robust to key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import checkpoint

MAX_HOT_KEYS = 10_000


def digest_key(*columns: Column | str) -> Column:
    """Hash values of any length into a 16-byte join key. Null is treated as a distinct value."""
    return F.unhex(F.md5(F.to_json(F.array(*columns))))


def join_group_facts(
    rows: DataFrame, group_stats: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join `rows` to `group_stats`, which has one row per key, handling skewed keys.

    `size` names the column of `group_stats` that holds each group's row count. Hot keys have at
    least 1 / `MAX_HOT_KEYS` of all rows, so there are at most `MAX_HOT_KEYS` of them. They use a
    broadcast join to avoid shuffling their rows; all other keys use a shuffle join. Both inputs
    are read more than once, so stage them first.
    """
    total_rows = group_stats.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) >= max(total_rows / MAX_HOT_KEYS, 2)
    hot_stats = group_stats.where(is_hot)
    hot_rows = rows.join(F.broadcast(hot_stats), key)
    remaining_rows = rows.join(F.broadcast(hot_stats.select(key)), key, "left_anti")
    return hot_rows.unionByName(
        remaining_rows.join(group_stats.where(~is_hot), key, "left")
    )


def exclude_ids(rows: DataFrame, rejected: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id is in `rejected`, broadcasting small id sets to avoid a shuffle."""
    rejected = broadcast_if_small(rejected.select(id_column))
    return rows.join(rejected, id_column, "left_anti").select(
        *map(_quote_identifier, rows.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(table: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `table`."""
    existing_names = {column.lower() for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows by a seeded hash of `key`, so reruns and retries are deterministic.

    Pre-filtering on the hash leaves about twice that many rows, which bounds the top-k merge.
    """
    uniform_hash = F.xxhash64(key, F.lit(seed)).bitwiseAND(2**52 - 1) / 2**52
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return checkpoint(
        rows.where(uniform_hash < fraction).orderBy(uniform_hash, key).limit(size)
    )
