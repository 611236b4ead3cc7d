"""Tests for global ordering across partitions and code paths used only for large inputs."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lurescope.operators import joins, ordering, splits
from lurescope.plans.catalog import discover_queries
from tests.brute_force import group_by
from tests.support import assert_same_rows, collect_records, setting, table


def test_running_totals_split_skewed_key_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        ("hot" if i % 4 else f"k{i % 7}", i * 10**12, rng.randint(0, 9))
        for i in range(400)
    ]
    partitioned_df = ordering.partition_by_range(
        table(spark, "key string, at bigint, n int", rows), ["key"], ["at"]
    )
    assert (
        partitioned_df.where("key = 'hot'")
        .select(ordering.RANGE_ID_COLUMN)
        .distinct()
        .count()
        > 2
    )
    partitioned_df = ordering.with_lag_and_lead(
        partitioned_df, ["key"], ["at"], F.col("n")
    )
    running_totals = collect_records(
        ordering.with_running_totals(
            partitioned_df, ["key"], ["at"], so_far=F.col("n")
        ).orderBy("at")
    )
    for group in group_by(running_totals, "key").values():
        amounts = [row["n"] for row in group]
        assert [row["so_far"] for row in group] == list(accumulate(amounts))
        assert [row["next"] for row in group] == [*amounts[1:], None]
        assert [row["previous"] for row in group] == [None, *amounts[:-1]]
        assert {row["so_far_total"] for row in group} == {sum(amounts)}


def test_top_k_matches_range_partitioned_result(spark, monkeypatch):
    ids_df = spark.range(300).select(F.col("id").cast("string"))
    expected = collect_records(ordering.seeded_sample(ids_df, "id", 42, 120))
    monkeypatch.setattr(ordering, "MAX_TOP_CANDIDATES", 10)
    assert_same_rows(
        collect_records(ordering.seeded_sample(ids_df, "id", 42, 120)), expected
    )
    assert_same_rows(
        collect_records(
            ordering.seeded_sample(ids_df, "id", 42, 0).where("position <= 120")
        ),
        expected,
    )


def test_sampling_preserves_scan_parallelism(spark):
    pages_df = spark.range(300, numPartitions=50).select(F.col("id").cast("string"))
    plan = (
        splits.sample_explanation_ids(pages_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "TakeOrdered" in plan
        and "hashpartitioning(id" in plan
        and "Coalesce" not in plan
    )


def test_only_small_lookups_are_broadcast(spark):
    def get_join_plan(broadcast_limit):
        with setting(spark, joins.BROADCAST_LIMIT_SETTING, broadcast_limit), setting(
            spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
        ):
            joined_df = spark.range(1000).join(
                joins.broadcast_if_small(spark.range(100)), "id"
            )
            return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan("100000")
    assert "Broadcast" not in get_join_plan("1000")


@pytest.mark.parametrize(
    "name", ["ranked_domains_read", "corpus_upsert", "errors_by_domain"]
)
def test_results_do_not_depend_on_broadcasts(spark, odd_dir, name):
    expected = collect_records(discover_queries()[name](spark, odd_dir))
    with setting(spark, joins.BROADCAST_LIMIT_SETTING, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        assert_same_rows(
            collect_records(discover_queries()[name](spark, odd_dir)), expected
        )
