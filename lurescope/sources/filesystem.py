"""Hadoop FileSystem helpers that work on any file system Spark can read."""

import re
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark matches the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths under `folder` matching `pattern`, or [] if the folder is missing."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def is_readable(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file that can be opened."""
    fs, hadoop_path = _resolve(spark, path)
    try:
        fs.open(hadoop_path).close()
    except Py4JJavaError:
        return False
    return True


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into driver memory. Use only for small files."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
