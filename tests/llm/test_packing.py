"""Test length bucket bounds against an exhaustive search and validate the packed batches."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurescope.llm import queries
from lurescope.llm.packing import (
    PackingOptions,
    find_optimal_bucket_bounds,
    pack_batches,
    pack_token_ids,
    padding_report,
)
from tests.brute_force import group_by
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_records, table

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
OPTIONS = PackingOptions(n_buckets=3, max_length=40, token_budget=100)


def total_padding(histogram, bounds):
    return sum(
        count * (min(bound for bound in bounds if bound >= length) - length)
        for length, count in histogram.items()
    )


def min_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidate_bounds = combinations(
        shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
    )
    return min(
        total_padding(histogram, [*bounds, max_length]) for bounds in candidate_bounds
    )


def assert_valid_batches(rows, token_budget):
    batches = group_by(rows, "batch_id")
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (padded_length,) = {row["padded_length"] for row in batch}
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
        assert all(
            0 <= row["padding"] == padded_length - row["n_tokens"] for row in batch
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0]["padded_length"] > padded_length
        )
        assert (
            len(batch) <= token_budget // padded_length
            if is_last_in_bucket
            else len(batch) == token_budget // padded_length
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, n_buckets):
    bounds = find_optimal_bucket_bounds(histogram, n_buckets)
    assert bounds == sorted(set(bounds)) and len(bounds) <= n_buckets
    assert total_padding(histogram, bounds) == min_padding(histogram, n_buckets)


def test_packs_every_token_once_with_minimal_padding(spark):
    rng = random.Random(1)
    lengths = [7] * 300 + [rng.randint(1, 40) for _ in range(400)] + [41, 80, 1001]
    docs_df = table(spark, LENGTHS_SCHEMA, enumerate(lengths))
    batches_df = pack_batches(with_conflicting_columns(docs_df), OPTIONS)
    rows = collect_records(batches_df)
    assert_valid_batches(rows, OPTIONS.token_budget)
    for doc_id, chunks in group_by(
        sorted(rows, key=lambda row: row["piece"]), "doc_id"
    ).items():
        token_offsets = [
            row["first_token"] + i for row in chunks for i in range(row["n_tokens"])
        ]
        assert token_offsets == list(range(lengths[doc_id]))
    histogram = Counter(row["n_tokens"] for row in rows)
    assert sum(row["padding"] for row in rows) == min_padding(
        histogram, OPTIONS.n_buckets
    )
    assert_same_rows(
        collect_records(pack_batches(docs_df.repartition(7), OPTIONS)), rows
    )

    report = collect_records(padding_report(batches_df))
    assert sum(row["n_tokens"] for row in report) == sum(lengths)
    assert sum(row["n_batches"] for row in report) == len(
        {row["batch_id"] for row in rows}
    )


def test_handles_invalid_lengths_null_ids_and_duplicate_rows(spark):
    docs_df = table(
        spark, LENGTHS_SCHEMA, [(1, None), (2, 0), (3, -4), (None, 5), (4, 5), (4, 5)]
    )
    rows = collect_records(pack_batches(docs_df, OPTIONS))
    assert sorted(row["doc_id"] for row in rows if row["batch_id"] is None) == [1, 2, 3]
    assert sorted(row["slot"] for row in rows if row["batch_id"] == 0) == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_preserves_row_count_when_input_has_no_tokens(spark, rows):
    assert pack_batches(table(spark, LENGTHS_SCHEMA, rows)).count() == len(rows)


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="budget"):
        PackingOptions(max_length=10, token_budget=9)


def test_length_bucket_batches_query_preserves_token_counts(spark, small_dir):
    rows = collect_records(queries.length_bucket_batches(spark, small_dir))
    assert_valid_batches(rows, PackingOptions().token_budget)
    chunks_by_doc = group_by(rows, "doc_id").items()
    packed_counts = {
        doc_id: sum(row["n_tokens"] for row in chunks)
        for doc_id, chunks in chunks_by_doc
    }
    assert packed_counts == dict(
        queries.token_counts(spark, small_dir)["doc_id", "n_tokens"].collect()
    )


def test_packed_token_ids_match_batch_plan(spark):
    rng = random.Random(6)
    options = PackingOptions(n_buckets=3, max_length=20, token_budget=60)
    sizes = [*(rng.randrange(45) for _ in range(40)), 0, 20, 20, 20, 1000]
    rows = [
        (rng.choice([None, 7, i]), list(range(10_000 * i, 10_000 * i + size)))
        for i, size in enumerate(sizes)
    ]
    rows += [rows[0], (1, None)]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, token_ids array<int>", rows)
    )
    chunks, slot_assignments = [], []
    for batch in pack_token_ids(docs_df, -1, options).collect():
        for slot, (token_ids, length) in enumerate(
            zip(batch.input_ids, batch.lengths, strict=True)
        ):
            assert token_ids[length:] == [-1] * (batch.padded_length - length)
            chunks.append((batch.doc_ids[slot], batch.pieces[slot], token_ids[:length]))
            slot_assignments.append((batch.batch_id, slot, batch.doc_ids[slot], length))
    expected = [
        (doc_id, start // 20, token_ids[start : start + 20])
        for doc_id, token_ids in rows
        for start in range(0, len(token_ids or []), 20)
    ]
    assert sorted(chunks, key=repr) == sorted(expected, key=repr)
    plan_df = pack_batches(
        docs_df.selectExpr("doc_id", "array_size(token_ids) AS n_tokens"), options
    )
    plan_df = plan_df.where("n_tokens > 0").select(
        "batch_id", "slot", "doc_id", "n_tokens"
    )
    assert sorted(slot_assignments) == sorted(plan_df.collect())
    assert pack_token_ids(docs_df.limit(0), -1).collect() == []
