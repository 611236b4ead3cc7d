"""Restartable sinks, with data in `<out_dir>/table` and checkpoints in `<out_dir>/checkpoint`.

With a trigger `interval` such as "1 minute", a query runs until stopped. Without one, it processes
all available data and terminates (`availableNow`), which suits scheduled jobs.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lurescope.session import STATE_STORE_SETTINGS, apply_default_settings
from lurescope.sources import filesystem, outputs

MAX_DELTAS = 50


class LiveTable(NamedTuple):
    """A streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under `out_dir`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_rows(df: DataFrame, out_dir: str, interval: str | None) -> LiveTable:
    """Append every row exactly once, using the commit log of Spark's file sink."""
    path = f"{out_dir}/table"
    writer = df.writeStream.format("parquet").option("path", path)
    reader = df.sparkSession.read.schema(df.schema)
    return LiveTable(
        start(writer, out_dir, interval),
        lambda: reader.parquet(filesystem.escape_glob(path)),
    )


def upsert_changes(
    agg_df: DataFrame, key_cols: Sequence[str], out_dir: str, interval: str | None
) -> LiveTable:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch.

    Rows contain full values rather than increments, so replaying a batch is idempotent. Deltas are
    periodically compacted into a full version to keep reads fast.
    """
    spark = agg_df.sparkSession
    path = f"{out_dir}/table"
    apply_default_settings(spark, STATE_STORE_SETTINGS)

    def read_snapshot() -> DataFrame:
        return outputs.read(spark, path, agg_df.schema)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        outputs.upsert(batch_df, path, key_cols)
        if len(outputs.list_current_versions(spark, path)) > MAX_DELTAS:
            outputs.replace(read_snapshot(), path)

    return LiveTable(
        start(
            agg_df.writeStream.outputMode("update").foreachBatch(write_batch),
            out_dir,
            interval,
        ),
        read_snapshot,
    )
