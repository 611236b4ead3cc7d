"""Python data source implementing the `warc` format for `spark.read` and `DataFrame.write`.

Tasks open files directly through `pyarrow.fs`, so paths may be local, `hdfs://`, `s3://` or any
other scheme that PyArrow supports.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from lurescope.llm.warc import columns
from lurescope.llm.warc.files import (
    OFFSETS_SUFFIX,
    FilePartition,
    FileRange,
    resolve_filesystem,
    plan_partitions,
    write_offsets,
)
from lurescope.llm.warc.messages import MAX_DECODED_BYTES, Message
from lurescope.llm.warc.records import (
    CorruptArchiveError,
    read_records,
    serialize_record,
)
from lurescope.sources.filesystem import get_qualified_uri
from lurescope.tasks import BATCH_BYTES, prepare_tasks

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
MAX_PARTITION_BYTES = 128 * 1024 * 1024
MAX_FILE_BYTES = 1024 * 1024 * 1024
OFFSET_STEP_BYTES = 256 * 1024
BUFFER_BYTES = 256 * 1024
VALUE_OVERHEAD_BYTES = 100
COMMIT_THREADS = 32
REQUIRED_COLUMNS = ("record_type", "record_id", "date")


def format_warc_date(timestamp: datetime | None = None) -> str:
    """Format a timestamp as a WARC date in UTC, defaulting to the current time."""
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _estimate_size_bytes(value: object) -> int:
    if isinstance(value, dict):
        return sum(map(_estimate_size_bytes, value.values()))
    return VALUE_OVERHEAD_BYTES + (len(value) if isinstance(value, str | bytes) else 0)


class WarcReader(DataSourceReader):
    """Reader that filters on WARC headers, then on HTTP headers, before reading a record's body."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema, self.path = schema, options["path"]
        self.max_bytes = int(options.get("maxPartitionBytes", MAX_PARTITION_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.max_decoded = int(options.get("maxDecodedBytes", MAX_DECODED_BYTES))
        self.filters: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down filters on header columns and return the rest for Spark to evaluate."""
        unsupported_filters = []
        header_columns = {
            field.name
            for field in self.schema
            if isinstance(field.dataType, StringType | IntegralType)
            and field.name not in columns.BODY_COLUMNS
        }
        for predicate in filters:
            name = columns.get_filter_column(predicate)
            if name in header_columns:
                self.filters.append((name, predicate))
            else:
                unsupported_filters.append(predicate)
        self.filters.sort(key=lambda pushed: pushed[0].startswith(columns.HTTP_PREFIX))
        return unsupported_filters

    def partitions(self) -> list[FilePartition]:
        return plan_partitions(self.path, self.max_bytes, self.min_partitions)

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(split, schema) for split in partition.ranges
        ):
            rows.append(row)
            batch_bytes += _estimate_size_bytes(row)
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: FileRange, schema: pa.Schema) -> Iterator[dict]:
        """Yield a row for each record in the file split that matches the pushed filters."""
        fs, _ = resolve_filesystem(self.path)
        readers = {
            field.name: columns.make_column_reader(field, split.path)
            for field in schema
        }
        with io.BufferedReader(fs.open_input_file(split.path), BUFFER_BYTES) as file:
            try:
                for record in read_records(file, *split.on_record_bounds(fs)):
                    message = Message(record, self.max_decoded)
                    if all(
                        columns.evaluate_filter(predicate, readers[name](message))
                        for name, predicate in self.filters
                    ):
                        yield {
                            name: reader(message) for name, reader in readers.items()
                        }
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(
                    f"{split.path}, near byte {file.tell()}: {error}"
                ) from error


@dataclass
class WarcCommitMessage(WriterCommitMessage):
    """File names of the archives written by one task attempt."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writer that stages output as hidden files and renames them on commit.

    Only files from committed task attempts are published, so executor loss and speculative
    execution never produce duplicate records.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = format_warc_date()
        self.compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.max_file_bytes = int(options.get("maxFileBytes", MAX_FILE_BYTES))
        self.offset_step = int(options.get("offsetStepBytes", OFFSET_STEP_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = (
            serialize_record(
                columns.build_header_fields(row),
                columns.build_record_block(row),
                self.compress,
            )
            for batch in iterator
            for row in batch.to_pylist()
        )
        return WarcCommitMessage(
            [self._fill_file(chain([first], records)) for first in records]
        )

    def _fill_file(self, records: Iterator[bytes]) -> str:
        """Write one staging file until the input ends or the size limit is hit; return its name."""
        fs, output_dir = resolve_filesystem(self.path)
        suffix = ".warc.gz" if self.compress else ".warc"
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
        fs.create_dir(output_dir)
        offsets, bytes_written = [0], 0
        with fs.open_output_stream(f"{output_dir}/.{name}", None, BUFFER_BYTES) as file:
            bytes_written += file.write(self._file_record(name))
            for record in records:
                if bytes_written - offsets[-1] >= self.offset_step:
                    offsets.append(bytes_written)
                bytes_written += file.write(record)
                if bytes_written >= self.max_file_bytes:
                    break
        write_offsets(
            fs, f"{output_dir}/.{name}{OFFSETS_SUFFIX}", [*offsets, bytes_written]
        )
        return name

    def _file_record(self, name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: lurescope\r\nformat: WARC File Format 1.1\r\n"
        return serialize_record(headers.items(), block, self.compress)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        fs, output_dir = resolve_filesystem(self.path)
        fs.create_dir(output_dir)

        def commit_archive(name: str) -> None:
            for filename in (name + OFFSETS_SUFFIX, name):
                fs.move(f"{output_dir}/.{filename}", f"{output_dir}/{filename}")

        names = chain.from_iterable(message.names for message in messages if message)
        with ThreadPoolExecutor(COMMIT_THREADS) as pool:
            list(pool.map(commit_archive, names))
        fs.open_output_stream(f"{output_dir}/_SUCCESS").close()


class WarcDataSource(DataSource):
    """Data source with one row per record. See `read_warc` and `write_warc` for usage."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return columns.DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        if missing := [name for name in REQUIRED_COLUMNS if name not in schema.names]:
            raise ValueError(f"every record needs the columns {missing}")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown.

    Spark 4.1 caches one reader per `load`, which retains the most recently pushed filters. Call
    `load` again for each query, or use `read_warc`, whose result is safe to reuse.
    """
    prepare_tasks(spark)
    spark.conf.set(PUSHDOWN_SETTING, "true")
    # Spark resolves formats through the calling thread's active session, which new threads lack.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = columns.DEFAULT_SCHEMA,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read a WARC file, or all WARC files under a directory, as one row per record.

    `schema` selects the columns. In addition to the defaults, it may include any WARC or HTTP
    header, such as `warc_ip_address string` or `http_content_type string`. Missing headers and
    non-numeric values in numeric columns are null. `payload` is the raw body, and
    `decoded_payload binary` is the dechunked, decompressed body, or null if it cannot be fully
    decoded. `decoding string` reports the status: `ok`, `damaged`, `too_large` or
    `unknown_coding`. Bodies are read only if one of these three columns is selected.

    Predicates in `where` on headers and `http_status` are pushed down and evaluated before the body
    is read. A corrupt file fails the job with its path and byte offset instead of returning partial
    results. A directory with no archives yields an empty DataFrame.

    Options are `maxPartitionBytes`, `minPartitions` and `maxDecodedBytes` (per decompressed body).
    """
    register(spark)
    options = {"minPartitions": spark.sparkContext.defaultParallelism} | options
    reader = spark.read.format("warc").schema(schema).options(**options)
    # The non-deterministic filter blocks further pushdown, so all queries can share the reader.
    return (
        reader.load(get_qualified_uri(spark, path))
        .where(where)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append one WARC record per row to a directory of archives.

    `payload` becomes the record block, wrapped in an HTTP response if the row has an `http_status`.
    Every other non-null column becomes a WARC header, or an HTTP header if prefixed with `http_`.
    Options are `compression` (`gzip` or `none`), `maxFileBytes` and `offsetStepBytes` (the spacing
    between a file's split points).
    """
    spark = records.sparkSession
    register(spark)
    records.write.format("warc").mode("append").options(**options).save(
        get_qualified_uri(spark, path)
    )
