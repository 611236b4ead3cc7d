"""Tests that domain profiling shuffles the fetch log only once, unless it is skewed by URL.

All log rows are synthetic test data.
"""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lurescope.operators import fetch_log
from lurescope.sources.schemas import get_column_names
from tests.support import table

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 2)
STORED_FETCH = (
    1,
    "u",
    1,
    "a/page.html",
    "a.test",
    True,
    200,
    9,
    EARLY,
    1,
    None,
    1,
    "ok",
)
FAILED_FETCH = (2, "U", 0, "", "A.test", False, 404, 0, LATE, 2, "", 2, "fail")


def make_fetch_row(**overrides):
    return tuple(
        (dict(zip(get_column_names("fetch_log"), STORED_FETCH)) | overrides).values()
    )


@pytest.fixture(params=[False, True], ids=["even", "skewed"])
def profile_of(spark, monkeypatch, request):
    """Return a function that computes the sorted domain profile, with or without skew handling."""
    monkeypatch.setattr(fetch_log, "_is_skewed_by_url", lambda _: request.param)
    return lambda rows: sorted(
        fetch_log.profile_domains(table(spark, "fetch_log", rows)).collect()
    )


@pytest.fixture
def shuffle_keys(spark, monkeypatch):
    """Return a function that lists the partition keys of each shuffle in execution order.

    Its keyword arguments set hot key values on 20% of the log rows.
    """

    def get_shuffle_keys(**hot_keys):
        list_index = F.col("list_index")
        checkpointed_dfs = []
        log_df = table(spark, "fetch_log", [STORED_FETCH]).withColumn(
            "list_index", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        )
        for name in ("domain", "url"):
            hot_value = F.when(list_index % 5 == 0, hot_keys.get(name))
            log_df = log_df.withColumn(
                name, F.coalesce(hot_value, list_index.cast("string"))
            )
        monkeypatch.setattr(
            fetch_log, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
        )
        fetch_log.profile_domains(log_df)
        plan = checkpointed_dfs[0]._jdf.queryExecution().executedPlan().toString()
        shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
        return [re.findall(r"(\w+)#", shuffle) for shuffle in reversed(shuffles)]

    return get_shuffle_keys


@pytest.mark.parametrize("common", [{}, {"domain": "host.test"}])
def test_shuffles_log_once_by_domain_and_url(shuffle_keys, common):
    row_keys, aggregate_keys = shuffle_keys(**common)
    assert row_keys == ["domain", "url"] and len(aggregate_keys) == 1


def test_partitions_by_all_columns_when_skewed_by_url(shuffle_keys):
    row_keys, *_ = shuffle_keys(domain="host.test", url="https://host.test/")
    assert sorted(row_keys) == sorted(get_column_names("fetch_log"))


def test_removes_only_exact_duplicates(profile_of):
    variants = [
        make_fetch_row(**{name: value})
        for name, value in zip(get_column_names("fetch_log"), FAILED_FETCH)
    ]
    assert profile_of([STORED_FETCH, *variants] * 3) == [
        ("A.test", 1, 1, 1, 1, 0, 1 / 13, EARLY, EARLY),
        ("a.test", 13, 2, 12, 11, 1, 12 / 13, EARLY, LATE),
    ]


def test_groups_missing_domains_after_deduplication(profile_of):
    rows = [make_fetch_row(domain=domain) for domain in (None, "", "__NA__")]
    assert profile_of(rows * 2) == [("__NA__", 3, 1, 3, 3, 0, 1.0, EARLY, EARLY)]


def test_all_null_row_counts_as_fetch_without_url(profile_of):
    assert profile_of([(None,) * len(STORED_FETCH)] * 2) == [
        ("__NA__", 1, 0, 0, 0, 0, 0.0, None, None)
    ]


def test_empty_log_returns_empty_profile(spark):
    assert fetch_log.profile_domains(table(spark, "fetch_log", [])).collect() == []
