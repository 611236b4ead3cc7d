"""Archive a page table as WARC with deduplicated payloads, and list the archived pages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.strings import null_if_empty, coalesce_or_empty
from lurescope.llm.joins import digest_key, join_group_facts
from lurescope.llm.warc.columns import HTTP_RESPONSE_CONTENT_TYPE
from lurescope.llm.warc.source import read_warc, format_warc_date, write_warc
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import stage_to_parquet

MIN_REVISIT_BYTES = 100
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
PAGE_RECORDS = (
    "page_id bigint, target_uri string, record_type string, record_id string, refers_to string, "
    "path string, offset bigint, payload binary"
)


def _make_record_id(page_id: Column, date: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries keep ids."""
    name = F.concat_ws(" ", F.lit(date), "digest", page_id.cast("string"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with duplicate payloads and their `original` page, without shuffling payloads."""
    is_eligible = (F.octet_length("payload") >= min_bytes) & F.col(
        "page_id"
    ).isNotNull()
    digests = stage_to_parquet(
        pages.where(is_eligible).select("page_id", "url", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("page_id", "url")).alias("original"),
    )
    duplicate_groups = stage_to_parquet(originals.where(F.col("copies") > 1))
    return (
        join_group_facts(digests.drop("url"), duplicate_groups, "digest", "copies")
        .where(F.col("page_id") != F.col("original.page_id"))
        .select("page_id", "digest", "original")
        .distinct()
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    **options: object,
) -> None:
    """Write one record per row of `page_id`, `url` and `html`, passing `options` to `write_warc`.

    The payload is the full HTML in UTF-8, or empty if it is null. Among pages with identical
    payloads of at least `min_revisit_bytes`, the one with the smallest id is written as a response
    and the rest as revisits of it. All other pages, including those with a null id, are responses.
    A null or empty URL is stored as `about:blank`. Duplicate rows produce duplicate records, empty
    input produces an empty directory, and all other columns are ignored.
    """
    date = format_warc_date(captured_at)
    pages = pages.select(
        "page_id",
        F.coalesce(null_if_empty("url"), F.lit(UNKNOWN_URI)).alias("url"),
        coalesce_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    revisits = broadcast_if_small(_find_revisits(pages, min_revisit_bytes))
    is_revisit = F.col("original").isNotNull()
    http_headers = F.create_map(
        F.lit("Content-Type"),
        F.lit("text/html; charset=utf-8"),
        F.lit("Content-Length"),
        F.octet_length("payload").cast("string"),
    )
    records = pages.join(revisits, ["page_id", "digest"], "left").select(
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _make_record_id(F.col("page_id"), date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, _make_record_id(F.col("original.page_id"), date)).alias(
            "refers_to"
        ),
        F.col("original.url").alias("refers_to_target_uri"),
        F.when(is_revisit, date).alias("refers_to_date"),
        "page_id",
        F.lit(HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        F.lit(200).alias("http_status"),
        http_headers.alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per response or revisit record in a directory, with its file and offset.

    `payload_bytes` and `payload_digest` (hex SHA-256) are computed from the stored bytes, not taken
    from headers. A revisit inherits them from the response whose page it `refers_to`; all three
    are null if that response is not in the directory. Duplicate records are preserved, and a
    directory with no archives returns no rows.
    """
    records = read_warc(
        spark, path, PAGE_RECORDS, F.col("record_type").isin(RESPONSE, REVISIT)
    )
    is_response = F.col("record_type") == RESPONSE
    payload_stats = F.struct(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    response_id = F.when(is_response, F.col("record_id")).otherwise(F.col("refers_to"))
    record_metadata = stage_to_parquet(
        records.withColumns(
            {
                "holder": digest_key(response_id),
                "stored": F.when(is_response, payload_stats),
            }
        ).drop("payload", "record_id", "refers_to")
    )
    response_stats = stage_to_parquet(
        record_metadata.groupBy("holder").agg(
            F.count("*").alias("users"), F.min("stored").alias("response")
        )
    )
    return join_group_facts(
        record_metadata.drop("stored"), response_stats, "holder", "users"
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
        F.col("target_uri").alias("url"),
        F.substring_index("path", "/", -1).alias("file"),
        "offset",
    )
