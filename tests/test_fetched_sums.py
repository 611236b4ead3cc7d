"""Tests that results collected to the driver during training do not depend on partition count."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, TaskContext

from lurescope.models import blocks, logistic
from lurescope.models.sparse import SparseRows
from lurescope.models.tfidf import Vocabulary
from lurescope.models.training_set import TrainingSet
from lurescope.plans.catalog import discover_queries
from tests.support import write_tables

WORDS = [f"w{i}" for i in range(40)]
NUM_TERMS = len(WORDS) * (len(WORDS) + 1)


@pytest.fixture
def fetched(monkeypatch):
    """Record the serialized size in bytes of each `RDD.collect` result."""
    sizes, original_collect = [], RDD.collect

    def recording_collect(rdd):
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", recording_collect)
    return sizes


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus of labeled pages of random words and return its directory."""
    texts = map(" ".join, np.random.default_rng(3).choice(WORDS, (120, 100)))
    pages = [
        (f"p{i}", f"http://d{i}.test/", None, f"d{i}.test", False, 200, None, text)
        for i, text in enumerate(texts)
    ]
    tables = {
        "collected_pages": pages,
        "page_labels": [(f"p{i}", i % 2) for i in range(120)],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_sum_collects_one_result_for_any_partition_count(
    spark, fetched, monkeypatch, partitions
):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
    ids_df = spark.range(7, numPartitions=partitions)
    with blocks.Blocks(ids_df, lambda batch: batch["id"].to_numpy()) as id_blocks:
        total = id_blocks.sum(lambda ids: np.full(1000, ids.sum()))
    assert total.tolist() == [21] * 1000
    assert sum(fetched) < 1.1 * total.nbytes


def test_sum_reads_all_partitions_with_one_task_per_core(spark):
    def sum_by_task(ids):
        return np.bincount([TaskContext.get().partitionId()], [ids.sum()], 13)

    ids_df = spark.range(100, numPartitions=13)
    with blocks.Blocks(ids_df, lambda batch: batch["id"].to_numpy()) as id_blocks:
        first_pass = id_blocks.sum(sum_by_task)
        second_pass = id_blocks.sum(sum_by_task)
    assert (
        first_pass.sum() == sum(range(100))
        and first_pass.tolist() == second_pass.tolist()
    )
    assert np.count_nonzero(first_pass) == spark.sparkContext.defaultParallelism


def test_text_fit_balances_skewed_partitions_across_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    task_page_counts = []

    def count_pages_by_task(pages):
        return np.bincount(
            [TaskContext.get().partitionId()], [len(pages.labels)], num_cores
        )

    class RecordingBlocks(blocks.Blocks):
        def __enter__(self):
            task_page_counts.append(self.sum(count_pages_by_task))
            return self

    def fit(num_partitions):
        df = spark.range(4800, numPartitions=num_partitions).selectExpr(
            "string(id) AS id",
            "if(id < 400, 'train', 'test') AS split",
            "int(id % 2) AS label",
            "concat('w', id % 4, ' w', id % 7) AS text",
        )
        training_set = TrainingSet(df, {("train", 0): 200, ("train", 1): 200})
        return logistic.fit_text_models(
            training_set, Vocabulary(pa.array(WORDS), np.ones(40)), [1.0]
        )[0]

    monkeypatch.setattr(logistic, "Blocks", RecordingBlocks)
    model_a, model_b = fit(12), fit(31)
    assert [counts.sum() for counts in task_page_counts] == [400, 400] and np.max(
        task_page_counts
    ) < 1.3 * 400 / num_cores
    assert (
        model_a.coefficients.tolist() == model_b.coefficients.tolist()
        and model_a.coefficients.any()
    )


@pytest.mark.parametrize("size", [0.0, 1e-30, 1.0, 1e30])
def test_packed_gradient_preserves_relative_precision(size):
    gradient = size * np.array([-3.0, 0.0, 0.1, 1e-7])
    value, unpacked_gradient = logistic._Objective.packed(np.pi, gradient).unpacked()
    assert value == np.pi and unpacked_gradient == pytest.approx(
        gradient, rel=2**-11, abs=0
    )


def test_dot_product_of_empty_sparse_rows_is_zero():
    rows = SparseRows(
        np.array([0, 0, 2, 2, 3, 3]), np.array([0, 1, 1]), np.array([1.0, 2, 3]), 2
    )
    assert rows.dot(np.array([10.0, 1])).tolist() == [0, 12, 0, 3, 0]
    assert rows.between(0, 1).dot(np.ones(2)).tolist() == [0]


@pytest.mark.parametrize(
    ("query", "models"),
    [
        ("train_text_logistic_grid", 7),
    ],
)
def test_training_pass_collects_about_two_bytes_per_term(
    spark, corpus_dir, fetched, query, models
):
    discover_queries()[query](spark, corpus_dir)
    # Skip the first and last passes, which compute exact means.
    intermediate_sizes = fetched[1:-1]
    assert intermediate_sizes and max(intermediate_sizes) < 2.5 * NUM_TERMS * models
