"""Index archives written by other tools to make them splittable."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lurescope.llm.warc.files import OFFSETS_SUFFIX, resolve_filesystem, write_offsets
from lurescope.llm.warc.source import OFFSET_STEP_BYTES, read_warc
from lurescope.sources.filesystem import get_qualified_uri


def index_archives(
    spark: SparkSession, path: str, step_bytes: int = OFFSET_STEP_BYTES
) -> int:
    """Write any missing sidecar offsets files and return the number of splittable archives.

    A single header scan finds the first record in every `step_bytes` of a file, so that multiple
    tasks can later read it in parallel. Archives are not modified, and those with no records are
    skipped. Offsets files are written atomically, so the job is safe to interrupt and rerun.
    """
    qualified_uri = get_qualified_uri(spark, path)

    def write_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(qualified_uri)
        for batch in batches:
            for archive, offsets in zip(*batch.to_pydict().values()):
                if not filesystem.get_file_info(archive + OFFSETS_SUFFIX).is_file:
                    temp_path = f"{posixpath.dirname(archive)}/.{uuid.uuid4().hex}{OFFSETS_SUFFIX}"
                    size = filesystem.get_file_info(archive).size
                    write_offsets(filesystem, temp_path, sorted({0, *offsets, size}))
                    filesystem.move(temp_path, archive + OFFSETS_SUFFIX)
            yield batch.select(["path"])

    return (
        read_warc(spark, path, "path string, offset bigint")
        .groupBy("path", F.call_function("div", F.col("offset"), F.lit(step_bytes)))
        .agg(F.min("offset").alias("offset"))
        .groupBy("path")
        .agg(F.collect_list("offset").alias("offsets"))
        .mapInArrow(write_sidecars, "path string")
        .count()
    )
