"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lurescope.sources.filesystem import make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.lurescope.outputDir"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it on the SparkContext if it has none.

    Uses `spark.checkpoint.dir`, then the context's current folder. If neither is set, local mode
    falls back to a temporary folder and any other mode raises an error.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lurescope-")
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create a unique subfolder of the checkpoint folder that is deleted on application exit."""
    path = f"{ensure_checkpoint_folder(spark).rstrip('/')}/lurescope-{name}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def resolve_output_folder(spark: SparkSession, name: str) -> str:
    """Return the job output folder for a predefined query.

    Uses the persistent path `<spark.lurescope.outputDir>/<name>`, which lets a stream or run
    resume. Falls back to a new scratch folder if that setting is unset.
    """
    output_root = spark.conf.get(OUTPUT_SETTING, None)
    return (
        f"{output_root.rstrip('/')}/{name}"
        if output_root
        else create_scratch_folder(spark, name)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so later reads benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
