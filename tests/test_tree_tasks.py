"""Tests for how boosted tree training data is partitioned into Spark ML tasks."""

import pytest

from lurescope.jobs import training
from lurescope.models import boosted_trees
from lurescope.models.training_set import TrainingSet

TWO_TREE_OPTIONS = boosted_trees.BoostingOptions(max_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def data(spark):
    """Return a synthetic training set of single-word pages."""
    df = spark.range(3000).selectExpr(
        "string(id) AS id",
        "if(id < 2800, 'train', 'val') AS split",
        "int(id % 10 < 2 OR id % 100 >= 75) AS label",
        "id % 100 AS url_len",
        "concat('w', id % 10) AS text",
    )
    class_counts = df.groupBy("split", "label").count().collect()
    return TrainingSet(
        df, {(split, label): count for split, label, count in class_counts}
    )


def test_concurrent_fits_use_fewer_tasks_with_same_losses(data, monkeypatch, tmp_path):
    task_counts = []
    original_first_round = boosted_trees._Booster.first_round

    def spy_first_round(booster):
        task_counts.append(booster.pages.rdd.getNumPartitions())
        return original_first_round(booster)

    monkeypatch.setattr(boosted_trees._Booster, "first_round", spy_first_round)
    monkeypatch.setattr(boosted_trees, "MIN_CELLS_PER_TASK", 20_000)
    options = training.TrainingOptions(boosting=TWO_TREE_OPTIONS)
    single_result, concurrent_result = (
        training.train_tree_models(
            data, model_names, f"{tmp_path}/{len(model_names)}", options
        )
        for model_names in (["url_only"], ["url_only", "all_numeric"])
    )
    assert task_counts == [4, 2, 2]
    assert concurrent_result.fits[0].losses == pytest.approx(
        single_result.fits[0].losses, abs=1e-12
    )


@pytest.mark.parametrize(("rows", "width"), [(60_000, 225), (10**6, 9), (10**9, 5000)])
def test_large_fit_task_count_is_unaffected_by_concurrency(rows, width):
    assert boosted_trees.choose_task_count(
        rows, width, 8, 4
    ) == boosted_trees.choose_task_count(rows, width, 8)
