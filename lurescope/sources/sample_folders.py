"""Read and write sample folders, one per page, on the executors.

Spark's built-in file scan would list every file on the driver and skip empty files. Here the
driver tracks only the root paths, and tasks open the folders through `pyarrow.fs`.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.strings import drop_invalid_utf8
from lurescope.session import ship_package, get_shuffle_partitions
from lurescope.sources.filesystem import is_folder, get_qualified_uri
from lurescope.sources.schemas import HTML_FILE, METADATA_FILE
from lurescope.sources.scratch import stage_to_parquet

BATCH_BYTES = 8 * 1024 * 1024
BATCH_ROWS = 10_000

_FILES_SCHEMA = "id string, file_name string, modified_at timestamp, content binary"
_FILE_ARROW_TYPE = pa.struct(
    {
        "id": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


def _list_entries(fs: FileSystem, folder: str, file_type: FileType) -> list[FileInfo]:
    """Return a folder's non-hidden entries of `file_type`, or [] if it no longer exists."""
    entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if entry.type == file_type and not entry.base_name.startswith(".")
    ]


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root in batch["root"].to_pylist():
            folders = _list_entries(*FileSystem.from_uri(root), FileType.Directory)
            for start in range(0, len(folders), BATCH_ROWS):
                names = [
                    folder.base_name for folder in folders[start : start + BATCH_ROWS]
                ]
                yield pa.record_batch(
                    [pa.repeat(root, len(names)), names], ["root", "id"]
                )


def _read_file_content(fs: FileSystem, file: FileInfo) -> bytes | None:
    if file.base_name not in (HTML_FILE, METADATA_FILE):
        return None
    try:
        with fs.open_input_stream(file.path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    fs_cache = {}
    for batch in batches:
        for root, sample_id in zip(*batch.to_pydict().values()):
            if root not in fs_cache:
                fs_cache[root] = FileSystem.from_uri(root)
            fs, path = fs_cache[root]
            files = _list_entries(fs, f"{path}/{sample_id}", FileType.File)
            for file in files:
                yield sample_id, file.base_name, file.mtime, _read_file_content(
                    fs, file
                )
            if not files:
                yield sample_id, None, None, None


def _read_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in _iter_files(batches):
        rows.append(row)
        buffered_bytes += len(row[-1] or b"")
        if buffered_bytes >= BATCH_BYTES or len(rows) == BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _FILE_ARROW_TYPE))
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _FILE_ARROW_TYPE))


def list_sample_folders(spark: SparkSession, roots: str | Sequence[str]) -> DataFrame:
    """Return the `root` and `id` of every immediate subfolder of the roots.

    Listing a folder is sequential, so each root is listed by a single task. Split very large
    datasets across multiple roots.
    """
    roots = [roots] if isinstance(roots, str) else roots
    if missing := [root for root in roots if not is_folder(spark, root)]:
        raise FileNotFoundError(f"these are no folders: {', '.join(missing)}")
    ship_package(spark)
    uris = sorted({get_qualified_uri(spark, root) for root in roots})
    roots_df = spark.createDataFrame(pa.table({"root": pa.array(uris, pa.string())}))
    return roots_df.repartition(max(1, len(uris))).mapInArrow(
        _list_folders, "root string, id string"
    )


def read_sample_folders(
    spark: SparkSession,
    roots: str | Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Read the sample folders under the roots as `sample_files`, opening each file only once.

    Folders whose `id` is in `existing_df` are skipped. Folders are deduplicated by name, keeping
    the one whose root sorts last. A folder without files yields one row with a null `file_name`
    so it can be quarantined. Invalid UTF-8 bytes are dropped from HTML. `content` is null for
    metadata with invalid UTF-8, unreadable files, and files other than the page and its metadata.
    """
    folders_df = list_sample_folders(spark, roots)
    if existing_df is not None:
        folders_df = folders_df.join(existing_df.select("id"), "id", "left_anti")
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    deduped_df = (
        folders_df.repartition(num_partitions, "id")
        .groupBy("id")
        .agg(F.max("root").alias("root"))
    )
    files_df = deduped_df.select("root", "id").mapInArrow(_read_folders, _FILES_SCHEMA)
    text = F.col("content").cast("string")
    content = F.when(F.col("file_name") == HTML_FILE, drop_invalid_utf8(text))
    return stage_to_parquet(
        files_df.withColumns(
            {
                "modified_at": F.col("modified_at").cast("timestamp_ntz"),
                "content": content.otherwise(F.try_validate_utf8(text)),
            }
        )
    )


def write_sample_folders(files_df: DataFrame, root: str) -> int:
    """Export `sample_files` rows as folders for file-based tools and return the file count.

    Each task writes its own rows, and a retried task overwrites the same files.
    """
    root_uri = get_qualified_uri(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for sample_id, file_name, content in zip(*batch.to_pydict().values()):
                if any(
                    part in ("", ".", "..") or "/" in part
                    for part in (sample_id, file_name)
                ):
                    raise ValueError(
                        f"{sample_id!r}/{file_name!r} would not stay inside {root_uri}"
                    )
                fs.create_dir(f"{root_path}/{sample_id}")
                with fs.open_output_stream(
                    f"{root_path}/{sample_id}/{file_name}", compression=None
                ) as stream:
                    stream.write(content.encode())
            yield pa.record_batch([[len(batch)]], ["files"])

    counts_df = (
        files_df.select("id", "file_name", "content")
        .dropna()
        .mapInArrow(write_partition, "files bigint")
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0
