"""Streaming crawl log aggregations. Rows can be days late or duplicated, so no watermark is set."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.times import truncate
from lurescope.operators.fetch_log import NO_LABEL, is_stored
from lurescope.session import ship_package
from lurescope.streaming.sinks import LiveTable, upsert_changes


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming `dropDuplicates` alone would send all copies of a row to the same task.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def track_fetch_health(
    fetch_log_df: DataFrame, out_dir: str, interval: str | None = None
) -> LiveTable:
    """Count stored and failed fetches per hour and label.

    Rows are deduplicated by SHA-256 digest, so the state holds 32 bytes instead of each full row.
    """
    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    stored = F.col("stored")
    precheck_failed = F.col("failed_check")
    fetches_df = fetch_log_df.where(F.isnotnull("fetched_at")).select(
        F.unhex(F.sha2(row_json, 256)).alias("digest"),
        truncate(F.col("fetched_at"), "hour").alias("hour_start"),
        F.coalesce("label", F.lit(NO_LABEL)).alias("label"),
        is_stored().alias("stored"),
        F.col("precheck").eqNullSafe("fail").alias("failed_check"),
    )
    ship_package(fetch_log_df.sparkSession)
    deduped_df = fetches_df.mapInArrow(
        _deduplicate_per_batch, fetches_df.schema
    ).dropDuplicates(["digest"])
    hourly_counts_df = deduped_df.groupBy("hour_start", "label").agg(
        F.count("*").alias("fetches"),
        F.count_if(stored).alias("stored"),
        F.count_if(~stored & precheck_failed).alias("precheck_failed"),
        F.count_if(~stored & ~precheck_failed).alias("other_failed"),
    )
    return upsert_changes(hourly_counts_df, ["hour_start", "label"], out_dir, interval)


def track_url_state(
    fetch_log_df: DataFrame, out_dir: str, interval: str | None = None
) -> LiveTable:
    """Track the latest fetch per URL, breaking ties by stored pages first, then highest run ID."""
    latest = F.max(F.struct("fetched_at", is_stored().alias("stored"), "run_id"))
    state_df = (
        fetch_log_df.where(F.isnotnull("fetched_at"))
        .groupBy("url")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            latest["fetched_at"].alias("last_fetched_at"),
            latest["run_id"].alias("last_run_id"),
            latest["stored"].alias("last_stored"),
            F.max(F.when(is_stored(), F.col("fetched_at"))).alias("last_stored_at"),
        )
    )
    return upsert_changes(state_df, ["url"], out_dir, interval)
