"""Clean and summarise the append-only crawl log. Exact duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.strings import null_if_empty, coalesce_or_empty
from lurescope.operators.domains import NO_DOMAIN, group_key
from lurescope.session import get_shuffle_partitions
from lurescope.sources.scratch import checkpoint

NO_LABEL = -1
PRECHECK_PREFIX = "precheck:"

_REQUIRED_COLUMNS = ("label", "fetched_at", "list_index", "attempts", "precheck")
_EMPTY_AS_NULL_COLUMNS = ("html_path", "domain", "error")

# A shuffle partition is skewed if its row count exceeds both _SKEW_FACTOR * mean and _SKEW_ROWS.
_SKEW_FACTOR = 1.25
_SKEW_ROWS = 10_000


def is_stored() -> Column:
    """Return whether the logged fetch stored a page."""
    return coalesce_or_empty("html_path") != ""


def is_truncated() -> Column:
    """Return whether a log row was only partially written, leaving a required column null."""
    return F.greatest(*(F.isnull(name) for name in _REQUIRED_COLUMNS))


def compact(fetch_log: DataFrame) -> DataFrame:
    """Drop truncated rows, null out empty values, deduplicate and add `copies` and `fetch_date`."""
    complete_rows = fetch_log.where(~is_truncated()).withColumns(
        {name: null_if_empty(name) for name in _EMPTY_AS_NULL_COLUMNS}
    )
    deduplicated = complete_rows.groupBy(*fetch_log.columns).agg(
        F.count("*").alias("copies")
    )
    return deduplicated.withColumn("fetch_date", F.col("fetched_at").cast("date"))


def count_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Count fetches per run, label and outcome (`stored`, a precheck result or an error class)."""
    error = coalesce_or_empty("error")
    outcome = (
        F.when(is_stored(), "stored")
        .when(error == "", "unknown")
        .when(
            error.startswith(PRECHECK_PREFIX),
            F.substr(error, F.lit(len(PRECHECK_PREFIX) + 1)),
        )
        .otherwise(F.substring_index(error, ":", 1))
    )
    return (
        fetch_log.distinct()
        .fillna({"label": NO_LABEL, "attempts": 0})
        .groupBy("run_id", "label", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("url").alias("distinct_urls"),
            F.sum("attempts").alias("attempts"),
            F.avg("text_len").alias("avg_text_len"),
        )
    )


def _is_skewed_by_url(fetch_log: DataFrame) -> bool:
    """Return whether a shuffle by domain and URL would be skewed. Reads only those columns."""
    num_partitions = get_shuffle_partitions(fetch_log.sparkSession)
    partition_sizes = fetch_log.groupBy(
        F.pmod(F.hash(group_key(), "url"), num_partitions)
    ).count()
    skew_threshold = F.greatest(
        F.sum("count") / num_partitions * _SKEW_FACTOR, F.lit(_SKEW_ROWS)
    )
    return bool(partition_sizes.agg(F.max("count") > skew_threshold).first()[0])


def _deduplicate_and_flag_first_url(fetch_log: DataFrame) -> DataFrame:
    """Deduplicate rows, replace `domain` with its group key and add a `first_of_url` flag.

    Duplicates share a URL, so one shuffle and sort finds both the duplicates and each URL's first
    row. `logged_as` keeps null and empty domains distinct once both are mapped to `NO_DOMAIN`.
    """
    logged_as = F.when(group_key() == NO_DOMAIN, F.col("domain"))
    df = fetch_log.withColumns({"domain": group_key(), "logged_as": logged_as})
    url_window = Window.partitionBy("domain", "url").orderBy(
        *df.drop("domain", "url").columns
    )
    row_number = F.row_number().over(url_window)
    rank = F.rank().over(url_window)
    flags = {
        "is_copy": row_number > rank,
        "first_of_url": (row_number == 1) & F.isnotnull("url"),
    }
    return df.withColumns(flags).where("NOT is_copy").drop("is_copy", "logged_as")


def profile_domains(fetch_log: DataFrame) -> DataFrame:
    """Compute each domain's fetch count, stored pages by label and share of all stored pages.

    The log is shuffled once, by domain and URL, which spreads a large domain over all tasks. If hot
    URLs would skew that shuffle, it is keyed on all columns and a second shuffle counts the URLs.
    """
    if _is_skewed_by_url(fetch_log):
        deduplicated = fetch_log.distinct()
        url_count = F.count_distinct("url")
    else:
        deduplicated = _deduplicate_and_flag_first_url(fetch_log)
        url_count = F.count_if("first_of_url")
    stored, label = is_stored(), F.col("label")
    profile = checkpoint(
        deduplicated.groupBy(group_key().alias("group_key")).agg(
            F.count("*").alias("fetches"),
            url_count.alias("distinct_urls"),
            F.count_if(stored).alias("stored"),
            F.count_if(stored & (label == 1)).alias("stored_phish"),
            F.count_if(stored & (label == 0)).alias("stored_benign"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    share = F.zeroifnull(
        F.try_divide("stored", profile.select(F.sum("stored")).scalar())
    )
    *leading_columns, first_fetched_at, last_fetched_at = profile.columns
    return profile.select(
        *leading_columns, share.alias("stored_share"), first_fetched_at, last_fetched_at
    )


def reconcile(fetch_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return logged pages missing from the corpus and corpus pages missing from the log."""
    folder = F.try_element_at(F.split("html_path", r"[/\\]"), F.lit(-2))
    logged_pages = (
        fetch_log.where(folder != "")
        .distinct()
        .groupBy(folder.alias("id"))
        .agg(F.count("*").alias("log_rows"), F.max("fetched_at").alias("logged_at"))
    )
    joined = logged_pages.join(
        pages.select("id", "fetched_at", F.lit(True).alias("in_corpus")), "id", "full"
    )
    return joined.where(F.isnull("log_rows") | F.isnull("in_corpus")).select(
        "id",
        F.when(F.col("in_corpus"), "log_missing")
        .otherwise("page_missing")
        .alias("problem"),
        F.zeroifnull("log_rows").alias("log_rows"),
        F.coalesce("logged_at", "fetched_at").alias("fetched_at"),
    )
