"""Read input tables stored as `<folder>/<name>.parquet` (a single file or a folder of files)."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lurescope.sources import filesystem
from lurescope.sources.schemas import SCHEMAS

SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file source accepts only folders and globs, so express a single file as a glob.
        path = f"{filesystem.escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def has_full_scan_parallelism(table: DataFrame) -> bool:
    """Return False if the input files are too few and too small for a scan to use every core."""
    spark = table.sparkSession
    # Keep the file list in the JVM; fetch paths only if there are fewer files than cores.
    num_cores = spark.sparkContext.defaultParallelism
    files = table._jdf.inputFiles()
    if not 0 < len(files) < num_cores:
        return True
    total_bytes = sum(filesystem.file_size(spark, unquote(file)) for file in files)
    return total_bytes >= num_cores * SMALLEST_SPLIT_BYTES


def spread(
    table: DataFrame, key: str = "id", sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Inputs that already have enough parallelism are not shuffled. Streams have no known size, so
    pass a batch DataFrame as `sized_like` to estimate it.
    """
    if has_full_scan_parallelism(table if sized_like is None else sized_like):
        return table
    return table.repartition(table.sparkSession.sparkContext.defaultParallelism, key)
