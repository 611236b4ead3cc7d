"""Test the array helpers against plain Python lists."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lurescope.llm import joins
from lurescope.llm.ragged import Ragged
from lurescope.llm.tasks import slice_by_bytes
from lurescope.llm.words import WHITESPACE_SPLIT_TABLE, Words
from tests.support import table

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.lists(st.integers(0, 5)), min_size=1))
def test_ragged_operations_match_python_lists(rows):
    ragged = Ragged.of_lists(pa.array([[9], *rows], pa.list_(pa.int64()))[1:])
    rows = [row or [] for row in rows]
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert ragged.distinct().to_lists().to_pylist() == [
        sorted(set(row)) for row in rows
    ]
    assert ragged.take(np.arange(len(rows))[::-1]).to_lists().to_pylist() == rows[::-1]
    odd = ragged.where(ragged.values % 2 == 1)
    assert odd.to_lists().to_pylist() == [
        [value for value in row if value % 2] for row in rows
    ]


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*"aA \n\0é", "longword"])).map("".join)
    )
)
def test_hashes_and_ids_map_one_to_one_to_words(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], WHITESPACE_SPLIT_TABLE)
    expected = [re.findall("[^ \n]+", (text or "").lower()) for text in texts]
    all_words = [word for text in expected for word in text]
    for actual in (words.hashes(), words.numbers()):
        assert actual.lengths.tolist() == list(map(len, expected))
        assert (
            len(set(all_words))
            == len(set(actual.values))
            == len(set(zip(all_words, actual.values)))
        )


def test_slices_preserve_rows_and_respect_byte_limit():
    texts = pa.array(["x" * size for size in [10] * 50 + [5000] + [300] * 9])
    chunks = list(slice_by_bytes(texts, 1000))
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes <= 1000 or len(chunk) == 1 for chunk in chunks)


def test_join_keeps_hot_key_rows_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 4)
    keys = ["hot"] * 400 + [f"cold{i % 50}" for i in range(100)] + ["unknown", None]
    df = table(spark, "key string", zip(keys)).repartition(4)
    counts_df = df.where("key != 'unknown'").groupBy("key").count()
    joined_df = joins.join_group_facts(df, counts_df, "key", "count")
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(actual) == len(keys)
        and len({row.task for row in actual if row.key == "hot"}) == 4
    )
    expected_counts = {key: keys.count(key) for key in keys[:-2]}
    assert all(row["count"] == expected_counts.get(row.key) for row in actual)


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        sorted(
            joins.bounded_sample(
                spark.range(0, 5000, 1, n_partitions), "id", 40, 1
            ).collect()
        )
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 40
