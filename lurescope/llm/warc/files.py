"""Plan input partitions as byte ranges of archive files.

WARC has no reliable record boundary marker, since a payload may itself contain records. A file is
therefore splittable only if it has a sidecar offsets file, as created by this package's writer and
by `index_archives`. Any other file, by convention at most a gigabyte, is read by a single task.
Small files are packed into the same partition.
"""

import os
import posixpath
from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql.datasource import InputPartition

ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
OFFSETS_SUFFIX = ".offsets"
OPEN_COST_BYTES = 4 * 1024 * 1024


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a URI or local path, and the path within it."""
    return fs.FileSystem.from_uri(
        path if urlsplit(path).scheme else os.path.abspath(path)
    )


def write_offsets(filesystem: fs.FileSystem, path: str, offsets: list[int]) -> None:
    """Write record boundary offsets, which must ascend from 0 to the archive size."""
    with filesystem.open_output_stream(path) as file:
        file.write("".join(f"{offset}\n" for offset in offsets).encode())


@dataclass(frozen=True)
class FileRange:
    """A file split: the records between `start` and `end`, each rounded up to an indexed offset."""

    path: str
    start: int
    end: int
    file_size: int

    def on_record_bounds(self, filesystem: fs.FileSystem) -> tuple[int, int]:
        """Return the range aligned to record boundaries, so each record is in exactly one split."""
        if (self.start, self.end) == (0, self.file_size):
            return self.start, self.end
        with filesystem.open_input_file(self.path + OFFSETS_SUFFIX) as file:
            offsets = [int(line) for line in file.read().split()]
        if offsets[:1] != [0] or offsets[-1] != self.file_size:
            raise ValueError(
                f"{self.path}{OFFSETS_SUFFIX} does not belong to its archive"
            )
        return (
            offsets[bisect_left(offsets, self.start)],
            offsets[bisect_left(offsets, self.end)],
        )


@dataclass
class FilePartition(InputPartition):
    """The file ranges read by one task."""

    ranges: list[FileRange]


def _list_archives(
    filesystem: fs.FileSystem, path: str
) -> list[tuple[fs.FileInfo, bool]]:
    """List the archive at `path`, or non-hidden ones under it, and whether each is splittable."""
    root_info = filesystem.get_file_info(path)
    if root_info.is_file:
        return [(root_info, filesystem.get_file_info(path + OFFSETS_SUFFIX).is_file)]
    listing = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    files = {file.path: file for file in listing}
    return [
        (file, name + OFFSETS_SUFFIX in files)
        for name, file in sorted(files.items())
        if file.is_file
        and name.endswith(ARCHIVE_SUFFIXES)
        and not any(
            part[0] in "._" for part in posixpath.relpath(name, path).split("/")
        )
    ]


def plan_partitions(
    path: str, max_bytes: int, min_partitions: int
) -> list[FilePartition]:
    """Plan partitions of up to about `max_bytes`, smaller if needed to approach `min_partitions`."""
    archives = _list_archives(*resolve_filesystem(path))
    total_bytes = sum(file.size + OPEN_COST_BYTES for file, _ in archives)
    target_bytes = min(max_bytes, max(OPEN_COST_BYTES, total_bytes // min_partitions))
    partitions, remaining_bytes = [], 0
    for file, can_split in archives:
        split_size = target_bytes if can_split else max(file.size, 1)
        for start in range(0, file.size, split_size):
            end = min(start + split_size, file.size)
            if end - start > remaining_bytes:
                partitions.append(FilePartition([]))
                remaining_bytes = target_bytes
            partitions[-1].ranges.append(FileRange(file.path, start, end, file.size))
            remaining_bytes -= end - start + OPEN_COST_BYTES
    return partitions or [FilePartition([])]
