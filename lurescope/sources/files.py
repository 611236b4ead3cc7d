"""Read raw feeds, rankings, URL lists and suffix lists into the input table schemas."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import PurePosixPath
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.strings import drop_invalid_utf8
from lurescope.operators.ordering import with_row_number
from lurescope.session import run_in_parallel
from lurescope.sources import outputs
from lurescope.sources.csv_splits import assemble, scan_lines
from lurescope.sources.filesystem import escape_glob, is_readable
from lurescope.sources.schemas import SCHEMAS, get_column_names
from lurescope.sources.tables import empty_table

log = logging.getLogger(__name__)

_UNCOMPRESSED_SUFFIXES = ("", ".txt", ".csv")
_PRIVATE_SECTION_START = "===BEGIN PRIVATE DOMAINS==="


def _read_text_lines(
    spark: SparkSession, files: Sequence[tuple[str, Mapping]], file_key: str
) -> list[DataFrame]:
    """Read text files with line numbers and per-file constant columns. Large files are split.

    A folder is treated as a single file, with its part files ordered by name.
    """
    if not files:
        return []
    sort_key = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    dfs = (
        spark.read.text(escape_glob(path))
        .select(
            drop_invalid_utf8(F.col("value")).alias("line"), sort_key.alias("place")
        )
        .withColumns({name: F.lit(value) for name, value in constants.items()})
        for path, constants in files
    )
    return [
        with_row_number(
            reduce(DataFrame.unionByName, dfs), ["place"], "line_no", keys=[file_key]
        )
    ]


def _read_csv_records(
    spark: SparkSession, files: Sequence[tuple[str, Mapping]]
) -> tuple[list[DataFrame], dict[int, int]]:
    """Return CSV feed records and the record number of each unclosed quote by `source_order`."""
    if not files:
        return [], {}
    scans = (
        scan_lines(spark, path, F.lit("{source_order}/{source}".format(**constants)))
        for path, constants in files
    )
    records_df, unclosed_quotes, *_ = assemble(reduce(DataFrame.union, scans))
    lines_df = records_df.select(
        F.substring_index("file", "/", 1).cast("bigint").alias("source_order"),
        F.substring_index("file", "/", -1).alias("source"),
        F.lit("csv").alias("file_format"),
        F.col("record_no").alias("line_no"),
        F.col("record").alias("line"),
    )
    return [lines_df], {
        int(file.split("/")[0]): record_no
        for file, record_no in unclosed_quotes.items()
    }


def _union_with_schema(
    spark: SparkSession, table_name: str, dfs: Sequence[DataFrame]
) -> DataFrame:
    projected_dfs = (df.select(*get_column_names(table_name)) for df in dfs)
    return reduce(
        DataFrame.unionByName, projected_dfs, empty_table(spark, SCHEMAS[table_name])
    )


class FeedFile(NamedTuple):
    """A feed file and its `status`: `ok`, `missing`, `damaged` or `unclosed_quote`.

    `open_record` is the number of the record containing the unclosed quote.
    """

    source_order: int
    source: str
    file_format: str
    path: str
    status: str = "ok"
    open_record: int | None = None


class Feeds(NamedTuple):
    """The `feed_lines` of the readable files and the read status of every file."""

    lines: DataFrame
    files: list[FeedFile]


def _inspect_feed_file(spark: SparkSession, source_order: int, path: str) -> FeedFile:
    """Determine a feed file's source name, format and status.

    Potentially compressed files are read in full to detect corruption.
    """
    base_path = PurePosixPath(path.removesuffix(".gz"))
    file = FeedFile(
        source_order,
        base_path.stem,
        "csv" if base_path.suffix.lower() == ".csv" else "text",
        path,
    )
    if not is_readable(spark, path):
        return file._replace(status="missing")
    if PurePosixPath(path).suffix.lower() not in _UNCOMPRESSED_SUFFIXES:
        try:
            spark.read.option("ignoreCorruptFiles", False).text(
                escape_glob(path)
            ).count()
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            return file._replace(status="damaged")
    return file


def read_feeds(spark: SparkSession, paths: Sequence[str]) -> Feeds:
    """Read text and `.csv` feeds in order as `feed_lines`, deriving `source` from the file name.

    Missing or corrupt files are skipped entirely with a warning, so one bad feed does not fail the
    job and a partial feed is not mistaken for a complete one. A CSV file with an unclosed quote
    also logs a warning and is read line by line from that record onward.
    """
    files = run_in_parallel(
        spark, lambda item: _inspect_feed_file(spark, *item), list(enumerate(paths))
    )
    files_by_format = {"text": [], "csv": []}
    for source_order, source, file_format, path, status, _ in files:
        if status == "ok":
            constants = {
                "source_order": source_order,
                "source": source,
                "file_format": file_format,
            }
            files_by_format[file_format].append((path, constants))
        else:
            log.warning("skipping the %s feed %s", status, path)
    csv_dfs, unclosed_quotes = _read_csv_records(spark, files_by_format["csv"])
    for source_order, record_no in sorted(unclosed_quotes.items()):
        log.warning(
            "feed %s: the quote in record %d never closes",
            paths[source_order],
            record_no,
        )
        files[source_order] = files[source_order]._replace(
            status="unclosed_quote", open_record=record_no
        )
    log.info("feed files: %s", dict(Counter(file.status for file in files)))
    text_dfs = _read_text_lines(spark, files_by_format["text"], "source_order")
    return Feeds(_union_with_schema(spark, "feed_lines", [*text_dfs, *csv_dfs]), files)


def read_rankings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ranking CSV files in the given order as `ranking_lines`. Headers are optional."""
    if missing := [path for path in paths if not is_readable(spark, path)]:
        raise FileNotFoundError(
            f"ranking files are missing or unreadable: {', '.join(missing)}"
        )
    files = [
        (path, {"source_order": source_order})
        for source_order, path in enumerate(paths)
    ]
    return _union_with_schema(
        spark, "ranking_lines", _read_text_lines(spark, files, "source_order")
    )


def read_url_lists(
    spark: SparkSession,
    phish_paths: Sequence[str] = (),
    benign_paths: Sequence[str] = (),
) -> DataFrame:
    """Read URL text files or job outputs as `url_lists`, treating missing lists as empty."""
    files = []
    for kind, paths in (("phish", phish_paths), ("benign", benign_paths)):
        for path in paths:
            locations = (
                [path]
                if is_readable(spark, path)
                else outputs.list_current_versions(spark, path)
            )
            files += [
                (location, {"list_id": len(files), "kind": kind})
                for location in locations
            ]
            if not locations:
                log.warning(
                    "treating the %s list %s as empty: missing or unreadable",
                    kind,
                    path,
                )
    return _union_with_schema(
        spark, "url_lists", _read_text_lines(spark, files, "list_id")
    )


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format as `suffix_rules`."""
    (lines_df,) = _read_text_lines(spark, [(path, {"file": 0})], "file")
    private_start_line = (
        lines_df.where(F.col("line").contains(_PRIVATE_SECTION_START))
        .select(F.min("line_no"))
        .scalar()
    )
    section = F.when(F.col("line_no") > private_start_line, "private").otherwise(
        "public"
    )
    rules_df = lines_df.select(
        F.lower(F.regexp_extract("line", r"^(?!//)\S+", 0)).alias("rule"),
        section.alias("section"),
    )
    return rules_df.where(F.col("rule") != "")
