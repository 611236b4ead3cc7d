"""Versioned, immutable job outputs.

Each write creates a standard Spark output folder, `<path>/version=<number>-full` or `...-delta`,
and is committed once Spark writes its `_SUCCESS` marker. A table consists of its latest full
version plus all subsequent deltas. A job that fails mid-write therefore leaves the previous data
readable, and no job ever deletes anything.

Upserted tables store their key columns in the name of a marker file, `<path>/_key.<column>...`.
Versions are merged on that key at read time.
"""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lurescope.operators.joins import broadcast_if_small
from lurescope.sources import filesystem
from lurescope.sources.tables import empty_table

FULL, DELTA = "full", "delta"
KEY_MARKER = "_key."


def list_current_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the current snapshot's version folders, oldest first, or [] if none is committed."""
    markers = filesystem.glob(spark, path, "version=*/_SUCCESS")
    committed = [marker.removesuffix("/_SUCCESS") for marker in markers]
    start = max(
        (i for i, folder in enumerate(committed) if folder.endswith(FULL)), default=0
    )
    return committed[start:]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has at least one committed version."""
    return bool(list_current_versions(spark, path))


def has_versions(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has any versions, committed or not."""
    return bool(filesystem.glob(spark, path, "version=*"))


def get_next_version_path(spark: SparkSession, path: str, version_type: str) -> str:
    """Return the output folder for the next `FULL` or `DELTA` version of `path`."""
    names = [
        folder.rpartition("=")[2]
        for folder in filesystem.glob(spark, path, "version=*")
    ]
    next_version = max((int(name.partition("-")[0]) for name in names), default=0) + 1
    return f"{path}/version={next_version:09d}-{version_type}"


def _write_version(
    table: DataFrame, path: str, version_type: str, partition_by: Sequence[str]
) -> DataFrame:
    spark = table.sparkSession
    folder = get_next_version_path(spark, path, version_type)
    table.write.partitionBy(*partition_by).parquet(folder)
    written_df = spark.read.schema(table.schema).parquet(filesystem.escape_glob(folder))
    return written_df.select(*table.columns) if partition_by else written_df


def replace(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `table` as a new full version of `path` and return the stored rows."""
    return _write_version(table, path, FULL, partition_by)


def add(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    batch_id: int | None = None,
) -> None:
    """Append `df` to `path`, skipping a micro-batch whose `batch_id` is already committed."""
    version_type = DELTA if batch_id is None else f"batch{batch_id}-{DELTA}"
    if batch_id is None or not filesystem.glob(
        df.sparkSession, path, f"*-{version_type}/_SUCCESS"
    ):
        _write_version(df, path, version_type, partition_by)


def get_upsert_key(spark: SparkSession, path: str) -> list[str]:
    """Return the table's upsert key columns, or [] if it is append-only."""
    markers = filesystem.glob(spark, path, f"{KEY_MARKER}*")
    return markers[0].rpartition(f"/{KEY_MARKER}")[2].split(".") if markers else []


def upsert(
    df: DataFrame, path: str, key_cols: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert `df`, replacing all stored rows with the same key (e.g. a page, model or day).

    Returns the upserted rows, read back from storage.
    """
    spark = df.sparkSession
    if not (existing_key_cols := get_upsert_key(spark, path)):
        filesystem.write_new_file(
            spark, f"{path}/{KEY_MARKER}{'.'.join(key_cols)}", b""
        )
    elif existing_key_cols != list(key_cols):
        raise ValueError(
            f"the table at {path} has the key {existing_key_cols}, not {list(key_cols)}"
        )
    return _write_version(df, path, DELTA, partition_by)


def compact_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Compact a table into one full version once multiple deltas total at least the base size.

    This stops read cost from growing with reruns, while compaction writes at most twice the size
    of the deltas. Partitioned tables need `schema`, as an empty one has no files to infer it from.
    """
    base_size, *delta_sizes = (
        filesystem.get_folder_size(spark, folder)
        for folder in list_current_versions(spark, path)
    )
    if len(delta_sizes) > 1 and sum(delta_sizes) >= base_size:
        replace(read(spark, path, schema), path, partition_by)


def read(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table's current snapshot. If `schema` is given, a missing table reads as empty."""
    folders = [
        filesystem.escape_glob(folder) for folder in list_current_versions(spark, path)
    ]
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no finished table at {path}")
        return empty_table(spark, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if len(folders) == 1:
        return reader.parquet(*folders)
    reader = reader.option("basePath", path)
    df = reader.parquet(*folders)
    # An empty partitioned version has no data files, so it exposes neither columns nor `version`.
    if "version" in df.columns and (key_cols := get_upsert_key(spark, path)):
        deltas_df = reader.schema(df.schema).parquet(*folders[1:])
        latest_df = broadcast_if_small(
            deltas_df.groupBy(*key_cols).agg(F.max("version").alias("newest"))
        )
        key_conditions = [df[name].eqNullSafe(latest_df[name]) for name in key_cols]
        df = df.join(
            latest_df, [*key_conditions, df.version < latest_df.newest], "left_anti"
        )
    return df.drop("version")


def replace_url_list(
    urls_df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> int:
    """Write the `url` column as text and return the number of lines.

    The part files, sorted by name, contain one URL per line in the given order. Line breaks inside
    a URL are percent-encoded.
    """
    line = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    lines_df = urls_df.orderBy(*partition_by, *order_by).select(
        *partition_by, line.alias("url")
    )
    lines_df.write.partitionBy(*partition_by).text(
        get_next_version_path(urls_df.sparkSession, path, FULL)
    )
    return urls_df.count()


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the current list at `path` into a `url` column. A missing list reads as empty."""
    return spark.read.text(
        [
            filesystem.escape_glob(folder)
            for folder in list_current_versions(spark, path)
        ]
    ).withColumnRenamed("value", "url")


def create_df_from_columns(spark: SparkSession, columns: dict[str, Any]) -> DataFrame:
    """Create a single-partition DataFrame from in-memory columns, e.g. a fitted model's arrays."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)
