"""Ingest sample folders as their files arrive.

A stream-stream join without a watermark would keep every page's HTML in state indefinitely.
Instead, the state store holds only the keys of files already seen. Unmatched files are buffered in
the table `<out_dir>/waiting`, and each micro-batch is matched against it with a batch join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.metadata import parse_metadata
from lurescope.operators.joins import broadcast_if_small
from lurescope.operators.samples import page_columns
from lurescope.session import STATE_STORE_SETTINGS, apply_default_settings
from lurescope.sources import outputs
from lurescope.sources.schemas import HTML_FILE, METADATA_FILE, SCHEMAS
from lurescope.sources.scratch import checkpoint
from lurescope.sources.tables import empty_table
from lurescope.streaming import sinks

FILE_KEY = ["id", "file_name"]


def pair_files(files_df: DataFrame) -> DataFrame:
    """Join HTML and metadata files into one row per complete sample, with its `outcome`."""

    def select_file(file_name: str, content_col: str) -> DataFrame:
        return files_df.where(F.col("file_name") == file_name).select(
            "id",
            F.col("content").alias(content_col),
            F.col("modified_at").alias(f"{content_col}_at"),
        )

    metadata_df = select_file(METADATA_FILE, "raw_meta").hint("shuffle_hash")
    joined_df = select_file(HTML_FILE, "html").join(metadata_df, "id")
    is_corrupt = F.isnull("metadata")
    return joined_df.withColumn("metadata", parse_metadata(F.col("raw_meta"))).select(
        "id",
        *page_columns(F.col("metadata")),
        "html",
        F.greatest("html_at", "raw_meta_at").alias("completed_at"),
        F.when(is_corrupt, F.col("raw_meta")).alias("raw_meta"),
        F.when(is_corrupt, "corrupt_meta").otherwise("loaded").alias("outcome"),
    )


def ingest_samples(
    files_df: DataFrame, out_dir: str, interval: str | None = None
) -> sinks.LiveTable:
    """Append each sample once both of its files have arrived, regardless of the delay between them.

    The table is partitioned into `outcome=loaded` (valid pages) and `outcome=corrupt_meta`
    (quarantine). Samples are appended by batch ID and unmatched files are upserted, so replaying a
    micro-batch creates no duplicates. Files that have since been matched are periodically removed
    from the waiting table.
    """
    spark = files_df.sparkSession
    file_schema = SCHEMAS["sample_files"]
    table_path = f"{out_dir}/table"
    waiting_path = f"{out_dir}/waiting"
    schema = pair_files(empty_table(spark, file_schema)).schema

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = checkpoint(batch_df)
        session = batch_df.sparkSession
        waiting_df = outputs.read(session, waiting_path, file_schema)
        matched_df = waiting_df.join(
            broadcast_if_small(new_files_df.select("id")), "id", "left_semi"
        )
        samples_df = pair_files(new_files_df.unionByName(matched_df))
        outputs.add(samples_df, table_path, ["outcome"], batch_id)
        paired_ids_df = samples_df.select("id").hint("shuffle_hash")
        outputs.upsert(
            new_files_df.join(paired_ids_df, "id", "left_anti"), waiting_path, FILE_KEY
        )
        if len(outputs.list_current_versions(session, waiting_path)) > sinks.MAX_DELTAS:
            waiting_df = outputs.read(session, waiting_path, file_schema)
            ingested_df = outputs.read(session, table_path, schema)
            outputs.replace(
                waiting_df.join(ingested_df, "id", "left_anti"), waiting_path
            )

    apply_default_settings(spark, STATE_STORE_SETTINGS)
    is_valid_file = F.col("file_name").isin(HTML_FILE, METADATA_FILE) & F.isnotnull(
        "content"
    )
    deduped_df = files_df.where(is_valid_file).dropDuplicates(FILE_KEY)
    query = sinks.start(
        deduped_df.writeStream.foreachBatch(write_batch), out_dir, interval
    )
    return sinks.LiveTable(query, lambda: outputs.read(spark, table_path, schema))
