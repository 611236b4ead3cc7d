"""Tests for boosted trees and text models: correctness, held-out quality and persistence."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import functions as F

from lurescope.jobs import training
from lurescope.models import boosted_trees, limits, logistic
from lurescope.models.forest import LEAF, from_nodes, to_nodes
from lurescope.models.inputs import ModelInputs, make_unscaled_inputs
from lurescope.models.log_odds import log_loss, margins_to_probabilities
from lurescope.models.tfidf import Vocabulary
from lurescope.models.training_set import TrainingSet
from lurescope.operators.features import TextSource
from lurescope.plans import training as queries
from lurescope.sources import outputs
from lurescope.sources.tables import read_table, stream_table
from tests.brute_force import Tables, group_by, metrics, pages
from tests.brute_force.boosting import boosting_losses
from tests.support import collect_records, setting, table
from tests.test_text_reduction import weight_matrix

FEATURE_NAMES = ["signed", "count", "sparse", "constant"]
# Keep trees shallow: each level runs a Spark job, and the synthetic signal only needs depth 2.
SHALLOW_TREE_OPTIONS = boosted_trees.BoostingOptions(max_depth=4)
SCHEMA = "id string, domain string, label int, " + ", ".join(
    f"{name} double" for name in FEATURE_NAMES
)


def synthetic_rows(num_rows):
    rng = np.random.default_rng(5)
    signed = rng.normal(size=num_rows)
    count = rng.integers(0, 5, num_rows)
    sparse = rng.random(num_rows).clip(0.7) - 0.7
    labels = rng.random(num_rows) < margins_to_probabilities(
        -3 * (signed < -0.5) * (count > 1) + 12 * sparse + signed - 0.7
    )
    return [
        (f"p{i}", f"d{i}", int(label), *map(float, row), 3.0)
        for i, (label, *row) in enumerate(zip(labels, signed, count, sparse))
    ]


@pytest.fixture(scope="module")
def data(spark):
    df = table(spark, SCHEMA, synthetic_rows(1500))
    return TrainingSet.build(df.drop("label"), df.select("id", "label"))


@pytest.fixture(scope="module")
def fitted(data):
    return boosted_trees.fit_boosted_trees(
        data, make_unscaled_inputs(FEATURE_NAMES), SHALLOW_TREE_OPTIONS
    )


def collect_split_arrays(data, split):
    rows = np.array(data.part(split).select("label", *FEATURE_NAMES).collect())
    return rows[:, 1:], rows[:, 0]


def truncate_forest(forest, num_trees):
    return forest._replace(roots=forest.roots[:num_trees])


def test_reported_losses_match_stored_trees(data, fitted):
    best_round = len(fitted.forest.roots)
    assert best_round == fitted.losses[:, 1].argmin() + 1 == len(fitted.losses) - 50
    assert (fitted.kept, fitted.grown) == (best_round, best_round + 50)
    for split_index, split in enumerate(("train", "val")):
        matrix, labels = collect_split_arrays(data, split)
        for num_trees in (1, 7, best_round):
            margins = truncate_forest(fitted.forest, num_trees).margins(matrix)
            assert fitted.losses[num_trees - 1, split_index] == pytest.approx(
                np.mean(np.logaddexp(0, margins) - labels * margins)
            )


def test_loss_curve_matches_reference_booster(data, fitted):
    expected = boosting_losses(
        collect_split_arrays(data, "train"),
        collect_split_arrays(data, "val"),
        SHALLOW_TREE_OPTIONS,
    )
    assert fitted.losses == pytest.approx(expected)


def test_training_runs_to_max_trees_while_loss_improves(spark):
    df = table(spark, SCHEMA, synthetic_rows(60))
    small_data = TrainingSet.build(df.drop("label"), df.select("id", "label"))
    options = boosted_trees.BoostingOptions()
    expected = boosting_losses(
        collect_split_arrays(small_data, "train"),
        collect_split_arrays(small_data, "val"),
        options,
    )
    assert len(expected) == options.max_trees
    limited_options = replace(options, max_trees=12, patience=2)
    fitted = boosted_trees.fit_boosted_trees(
        small_data, make_unscaled_inputs(FEATURE_NAMES), limited_options
    )
    assert fitted.kept == 12 and fitted.losses == pytest.approx(expected[:12])


def gradients_and_hessians(data, forest, num_trees):
    """Return train features and weighted negative gradients and Hessians after `num_trees` trees."""
    matrix, labels = collect_split_arrays(data, "train")
    weights = np.where(labels, data.tree_weight, 1)
    scores = margins_to_probabilities(
        truncate_forest(forest, num_trees).margins(matrix)
    )
    hessians = np.maximum(scores * (1 - scores), boosted_trees.MIN_HESSIAN)
    return matrix, weights * (labels - scores), weights * hessians


def test_leaf_values_are_newton_steps_scaled_by_learning_rate(data, fitted):
    forest = fitted.forest
    assert data.tree_weight > 1 and len(forest.roots) > 21
    for tree_index in (0, 1, 9, 10, 11, 20, len(forest.roots) - 1):
        matrix, gradients, hessians = gradients_and_hessians(data, forest, tree_index)
        leaf_values = forest._replace(
            roots=forest.roots[tree_index : tree_index + 1]
        ).margins(matrix)
        for value in np.unique(leaf_values):
            leaf_mask = leaf_values == value
            assert leaf_mask.sum() >= 20
            assert value == pytest.approx(
                0.05 * gradients[leaf_mask].sum() / hessians[leaf_mask].sum()
            )


@pytest.mark.parametrize(
    ("rows", "width", "cores", "tasks"),
    [
        (600, 14, 8, 1),
        (10**6, 14, 8, 8),
        (10**9, 14, 4000, 4000),
        (10**9, 5000, 4000, 20_000),
    ],
)
def test_task_count_scales_with_data_and_cluster_size(rows, width, cores, tasks):
    assert boosted_trees.choose_task_count(rows, width, cores) == tasks


@pytest.mark.parametrize(("width", "tasks"), [(9, 4), (14, 5), (25, 6)])
def test_tall_narrow_input_uses_multiple_tasks(width, tasks):
    assert boosted_trees.choose_task_count(60_000, width, 12) == tasks


@pytest.fixture
def trees_fitted(monkeypatch):
    """Record the round number of every tree fitted by Spark ML."""
    round_numbers = []
    original_fit_tree = boosted_trees._Booster._fit_tree

    def spy_fit_tree(booster, pages_df, round_no):
        round_numbers.append(round_no)
        return original_fit_tree(booster, pages_df, round_no)

    monkeypatch.setattr(boosted_trees._Booster, "_fit_tree", spy_fit_tree)
    return round_numbers


def test_fit_resumes_from_saved_rounds(data, fitted, trees_fitted, out_dir):
    def fit(training_set=data, **overrides):
        options = replace(SHALLOW_TREE_OPTIONS, **overrides)
        return boosted_trees.fit_boosted_trees(
            training_set, make_unscaled_inputs(FEATURE_NAMES), options, out_dir
        )

    initial_fit = fit(max_trees=5)
    longer_fit = fit(max_trees=8)
    shorter_fit = fit(max_trees=3)
    assert trees_fitted == list(range(1, 9))
    assert [result.grown for result in (initial_fit, longer_fit, shorter_fit)] == [
        5,
        3,
        0,
    ]
    assert (
        longer_fit.losses == pytest.approx(fitted.losses[:8], abs=1e-12)
        and shorter_fit.kept == 3
    )
    matrix, _ = collect_split_arrays(data, "test")
    assert longer_fit.forest.margins(matrix) == pytest.approx(
        truncate_forest(fitted.forest, 8).margins(matrix)
    )
    relabelled_data = replace(
        data, rows=data.rows.withColumn("label", 1 - F.col("label"))
    )
    assert (
        fit(relabelled_data, max_trees=1).grown
        == fit(max_trees=1, max_depth=2).grown
        == 1
    )


def test_numeric_inputs_use_dense_vectors_and_match_sparse_fit(
    data, monkeypatch, tmp_path
):
    vector_types = []
    original_first_round = boosted_trees._Booster.first_round

    def spy_first_round(booster):
        vector_types.append(type(booster.pages.first().features).__name__)
        return original_first_round(booster)

    def fit_and_resume(path):
        for max_trees in (2, 4):
            options = replace(SHALLOW_TREE_OPTIONS, max_trees=max_trees)
            fit = boosted_trees.fit_boosted_trees(
                data, make_unscaled_inputs(FEATURE_NAMES), options, path
            )
        return fit

    monkeypatch.setattr(boosted_trees._Booster, "first_round", spy_first_round)
    dense_fit = fit_and_resume(f"{tmp_path}/dense")
    assert vector_types == ["DenseVector"] * 2
    monkeypatch.setattr(boosted_trees, "MAX_DENSE_COLUMNS", 0)
    sparse_fit = fit_and_resume(f"{tmp_path}/sparse")
    assert (
        vector_types[2:] == ["SparseVector"] * 2
        and dense_fit.grown == sparse_fit.grown == 2
    )
    np.testing.assert_equal(tuple(dense_fit.forest), tuple(sparse_fit.forest))


def test_svd_inputs_use_dense_vectors_and_match_sparse_fit(data, monkeypatch):
    vector_layouts = []
    original_first_round = boosted_trees._Booster.first_round

    def spy_first_round(booster):
        features = booster.pages.first().features
        vector_layouts.append((type(features).__name__, features.size))
        return original_first_round(booster)

    svd_col = F.expr("transform(sequence(1, 222), i -> sin(i * signed))")
    wide_data = replace(data, rows=data.rows.withColumn("svd", svd_col))
    inputs = make_unscaled_inputs([*FEATURE_NAMES, *(f"svd_{i}" for i in range(222))])
    options = replace(SHALLOW_TREE_OPTIONS, max_trees=2)
    monkeypatch.setattr(boosted_trees._Booster, "first_round", spy_first_round)
    dense_fit = boosted_trees.fit_boosted_trees(wide_data, inputs, options)
    monkeypatch.setattr(boosted_trees, "MAX_DENSE_COLUMNS", 0)
    sparse_fit = boosted_trees.fit_boosted_trees(wide_data, inputs, options)
    assert vector_layouts == [("DenseVector", 225), ("SparseVector", 225)]
    np.testing.assert_equal(tuple(dense_fit.forest), tuple(sparse_fit.forest))


def test_only_current_round_margins_are_cached(spark, data, monkeypatch):
    round_dfs = []
    original_fit_tree = boosted_trees._Booster._fit_tree

    def spy_fit_tree(booster, pages_df, round_no):
        round_dfs.append(pages_df)
        cache_flags = [df.storageLevel.useMemory for df in round_dfs]
        assert cache_flags == [False] * (round_no - 1) + [True]
        return original_fit_tree(booster, pages_df, round_no)

    monkeypatch.setattr(boosted_trees._Booster, "_fit_tree", spy_fit_tree)
    monkeypatch.setattr(boosted_trees, "ROUNDS_PER_CHECKPOINT", 3)
    options = replace(SHALLOW_TREE_OPTIONS, max_trees=5)
    fit = boosted_trees.fit_boosted_trees(
        data, make_unscaled_inputs(FEATURE_NAMES), options
    )
    assert [df.storageLevel.useMemory for df in round_dfs] == [False] * 5
    expected = boosting_losses(
        collect_split_arrays(data, "train"), collect_split_arrays(data, "val"), options
    )
    assert fit.losses == pytest.approx(expected)


def test_params_are_transferred_to_jvm_once_per_fit(data, monkeypatch):
    transferred_classes = []
    original_transfer = JavaParams._transfer_params_to_java

    def spy_transfer(instance):
        transferred_classes.append(type(instance).__name__)
        original_transfer(instance)

    monkeypatch.setattr(JavaParams, "_transfer_params_to_java", spy_transfer)
    options = replace(SHALLOW_TREE_OPTIONS, max_trees=3)
    fit = boosted_trees.fit_boosted_trees(
        data, make_unscaled_inputs(FEATURE_NAMES), options
    )
    assert transferred_classes == ["RandomForestRegressor"]
    expected = boosting_losses(
        collect_split_arrays(data, "train"), collect_split_arrays(data, "val"), options
    )
    assert fit.losses == pytest.approx(expected)


def test_merging_duplicate_rows_preserves_loss_curve(spark, monkeypatch, out_dir):
    df = table(spark, SCHEMA, synthetic_rows(3000))
    signed = F.expr("greatest(-2, least(2, round(signed)))")
    df = df.withColumns({"signed": signed, "sparse": F.signum("sparse")})
    binned_data = TrainingSet.build(df.drop("label"), df.select("id", "label"))
    duplicate_counts = Counter(
        binned_data.part("train", "val")
        .select("split", "label", *FEATURE_NAMES)
        .collect()
    )
    assert min(duplicate_counts.values()) < 20 < max(duplicate_counts.values())
    row_counts = []
    original_first_round = boosted_trees._Booster.first_round

    def spy_first_round(booster):
        row_counts.append(booster.pages.count())
        return original_first_round(booster)

    monkeypatch.setattr(boosted_trees._Booster, "first_round", spy_first_round)
    for max_trees in (2, 4):
        options = boosted_trees.BoostingOptions(max_trees=max_trees)
        fit = boosted_trees.fit_boosted_trees(
            binned_data, make_unscaled_inputs(FEATURE_NAMES), options, out_dir
        )
    assert (
        row_counts == [sum(min(count, 20) for count in duplicate_counts.values())] * 2
        and fit.grown == 2
    )
    expected = boosting_losses(
        collect_split_arrays(binned_data, "train"),
        collect_split_arrays(binned_data, "val"),
        options,
    )
    assert fit.losses == pytest.approx(expected, abs=1e-12)


def test_warm_start_adds_trees_only_if_validation_loss_improves(data, fitted):
    inputs, (matrix, labels) = make_unscaled_inputs(
        FEATURE_NAMES
    ), collect_split_arrays(data, "val")
    nodes = to_nodes(fitted.forest, FEATURE_NAMES)
    initial_forest = from_nodes(
        [node for node in map(with_all_fields, nodes) if node["tree"] < 4],
        FEATURE_NAMES,
    )
    continued_fit = boosted_trees.fit_boosted_trees(
        data, inputs, replace(SHALLOW_TREE_OPTIONS, max_trees=3), start=initial_forest
    )
    assert (continued_fit.kept, len(continued_fit.forest.roots)) == (3, 7)
    assert log_loss(
        continued_fit.forest.margins(matrix), labels
    ).mean() == pytest.approx(continued_fit.losses[2, 1])
    assert continued_fit.losses == pytest.approx(fitted.losses[4:7])

    is_train = F.col("split") == "train"
    flipped_df = data.rows.withColumn(
        "label", F.abs(is_train.cast("int") - F.col("label"))
    )
    flipped_fit = boosted_trees.fit_boosted_trees(
        replace(data, rows=flipped_df),
        inputs,
        replace(SHALLOW_TREE_OPTIONS, patience=2),
        start=initial_forest,
    )
    assert (
        flipped_fit.kept,
        len(flipped_fit.losses),
        len(flipped_fit.forest.roots),
    ) == (0, 2, 4)


def test_terms_bundled_in_one_column_are_split_independently(spark, caplog):
    rng = np.random.default_rng(2)
    words = ["aa", "bb", "cc", "dd", "ee"]
    counts = rng.integers(0, 6, (600, 5)) ** 2 + [0, 0, 0, 0, 9]
    counts[::2, :2] = counts[1::2, 2:4] = 0
    matrix = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    labels = (
        rng.random(600) < margins_to_probabilities(matrix @ [4, -4, 4, -4, 0])
    ).astype(int)
    texts = [" ".join(np.repeat(words, term_counts)) for term_counts in counts]
    schema = "id string, domain string, label int, text string"
    df = table(
        spark, schema, [(str(i), f"d{i}", labels[i], texts[i]) for i in range(600)]
    )
    data = TrainingSet.build(df.drop("label"), df.select("id", "label"))
    inputs = ModelInputs(
        (), np.ones(0), tuple(words), Vocabulary(pa.array(words), np.ones(5))
    )
    with caplog.at_level("INFO", "lurescope"):
        fitted = boosted_trees.fit_boosted_trees(
            data, inputs, replace(SHALLOW_TREE_OPTIONS, max_trees=3)
        )
    assert "5 splittable inputs in 3 columns" in caplog.text and fitted.splits[:4].all()
    losses = log_loss(fitted.forest.margins(matrix), labels)
    for split, reported_loss in zip(("train", "val"), fitted.losses[fitted.kept - 1]):
        row_indices = [int(row.id) for row in data.part(split).collect()]
        assert losses[row_indices].mean() == pytest.approx(reported_loss)


def with_all_fields(node):
    return dict.fromkeys(("feature", "split_at", "leaf_value")) | node


def test_training_stops_when_no_split_is_possible(data, trees_fitted):
    options = replace(SHALLOW_TREE_OPTIONS, min_leaf_pages=1000)
    fit = boosted_trees.fit_boosted_trees(
        data, make_unscaled_inputs(FEATURE_NAMES), options
    )
    assert len(fit.losses) == 1 and fit.forest.feature.tolist() == [LEAF]
    assert trees_fitted == [1, 2]


def test_gains_sum_to_training_loss_reduction(data, fitted):
    matrix, labels = collect_split_arrays(data, "train")
    loss_reductions = np.log(2) - log_loss(fitted.forest.margins(matrix), labels)
    assert fitted.gains.sum() == pytest.approx(
        loss_reductions @ np.where(labels, data.tree_weight, 1)
    )


def test_informative_features_have_higher_gain(fitted):
    assert (
        fitted.splits.tolist()
        == np.bincount(
            fitted.forest.feature[fitted.forest.feature != LEAF], minlength=4
        ).tolist()
    )
    assert fitted.gains[0] > fitted.gains[1] > fitted.gains[3] == 0


def test_boosting_is_deterministic_across_partitioning_and_refits(spark, data, fitted):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        repartitioned_data = replace(data, rows=data.rows.repartition(7, "signed"))
        options = replace(SHALLOW_TREE_OPTIONS, max_trees=7, patience=2)
        refit = boosted_trees.fit_boosted_trees(
            repartitioned_data, make_unscaled_inputs(FEATURE_NAMES), options
        )
    assert len(refit.losses) > 4
    assert refit.losses == pytest.approx(fitted.losses[: len(refit.losses)], abs=1e-12)


def fit_reference_text_model(matrix, labels, c):
    """Fit L2-regularized logistic regression by Newton's method in the row space of `matrix`."""
    basis = np.linalg.svd(matrix, full_matrices=False).Vh
    inputs = np.column_stack([matrix @ basis.T, np.ones(len(matrix))])
    weights = c * (len(labels) / 2 / np.bincount(labels))[labels]
    penalty = np.diag([1.0] * len(basis) + [0.0])
    params = np.zeros(len(penalty))
    for _ in range(30):
        probabilities = margins_to_probabilities(inputs @ params)
        hessian = (
            penalty
            + inputs.T * (weights * probabilities * (1 - probabilities)) @ inputs
        )
        params -= np.linalg.solve(
            hessian, penalty @ params + inputs.T @ (weights * (probabilities - labels))
        )
    return basis.T @ params[:-1], params[-1]


def text_arrays(tables, rows):
    matrix = weight_matrix(
        tables, [row["id"] for row in rows], pages.train_vocabulary(tables, 80_000, 2)
    )
    return matrix, np.array([row["label"] for row in rows])


def test_text_models_converge_to_reference_solution(spark, small_dir):
    tables = Tables(small_dir)
    rows_by_model = group_by(
        collect_records(queries.train_text_logistic_grid(spark, small_dir)), "model"
    )
    assert sorted(rows_by_model) == sorted(
        f"lr_text_C{c}" for c in ("0p01", "0p03", "0p1", "0p3", "1p0", "3p0", "10p0")
    )
    for rows in rows_by_model.values():
        coefficients, intercept = fit_reference_text_model(
            *text_arrays(tables, pages.rows_in_splits(tables, "train")), rows[0]["c"]
        )
        assert sorted(row["id"] for row in rows) == sorted(
            row["id"] for row in pages.rows_in_splits(tables, "val", "test")
        )
        expected = margins_to_probabilities(
            text_arrays(tables, rows)[0] @ coefficients + intercept
        )
        assert [row["score"] for row in rows] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("name", ["csv_train_and_rescore"])
def test_csv_trained_models_reproduce_training_scores_on_raw_pages(
    result_of, small_dir, name
):
    rows = result_of(name, small_dir)
    assert list(rows[0]) == ["model", "id", "label", "training_score", "raw_score"]
    assert len(rows) == 11 * len(group_by(rows, "id"))
    assert all(abs(row["training_score"] - row["raw_score"]) < 1e-9 for row in rows)


@pytest.mark.parametrize("name", ["continue_stored_models"])
def test_continued_training_does_not_increase_validation_loss(
    result_of, small_dir, name
):
    validation_rows = [
        row for row in result_of(name, small_dir) if row["split"] == "val"
    ]
    rows_by_model = group_by(validation_rows, "model")
    assert rows_by_model.keys() == {
        row["model"] for row in Tables(small_dir).model_bundles
    }
    for rows in rows_by_model.values():
        loss_before, loss_after = (
            -sum(np.log(abs(1 - row["label"] - row[score_col])) for row in rows)
            for score_col in ("score_before", "score")
        )
        assert loss_after <= loss_before


@pytest.mark.parametrize(
    "name",
    [
        "train_url_model",
        "train_html_model",
        "train_numeric_model",
        "train_text_numeric_model",
    ],
)
def test_each_tree_query_scores_every_held_out_page(result_of, small_dir, name):
    rows = result_of(name, small_dir)
    assert list(rows[0]) == ["id", "split", "label", "score"]
    assert all(0 < row["score"] < 1 for row in rows)
    assert sorted((row["id"], row["split"], row["label"]) for row in rows) == sorted(
        (row["id"], row["split"], row["label"])
        for row in pages.rows_in_splits(Tables(small_dir), "val", "test")
    )


@pytest.mark.parametrize("name", ["gain_importance"])
def test_gain_importance_ranks_every_feature(result_of, small_dir, name):
    rows_by_model = group_by(result_of(name, small_dir), "model")
    feature_counts = {model: len(rows) for model, rows in rows_by_model.items()}
    assert feature_counts == {"url_only": 14, "html_only": 9, "all_numeric": 225}
    for rows in rows_by_model.values():
        ranked = sorted(rows, key=lambda row: (-row["gain"], row["feature"]))
        assert [row["gain_rank"] for row in ranked] == list(range(1, len(rows) + 1))
        assert ranked[0]["gain"] > 0
        assert all((row["gain"] > 0) == (row["splits"] > 0) for row in rows)


def test_text_models_raise_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(limits.ConvergenceError):
        queries.train_text_logistic_grid(spark, small_dir)


def test_no_label_leakage_from_test_split(data, out_dir):
    flipped_df = data.rows.withColumn(
        "label",
        F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label")),
    )
    options = training.TrainingOptions(
        boosting=replace(SHALLOW_TREE_OPTIONS, max_trees=30)
    )
    baseline_result, flipped_result = (
        training.train_tree_models(training_set, ["all_numeric"], out_dir, options)
        for training_set in (data, replace(data, rows=flipped_df))
    )
    assert sorted(baseline_result.scores.drop("label").collect()) == sorted(
        flipped_result.scores.drop("label").collect()
    )
    validation_rows = collect_records(
        baseline_result.scores.where("split = 'val'").withColumnRenamed(
            "label", "y_true"
        )
    )
    assert (
        baseline_result.models[0].threshold
        == flipped_result.models[0].threshold
        == metrics.best_f1(validation_rows)["threshold"]
    )


def test_suite_without_text_or_label_table(spark, out_dir):
    features_df = table(spark, SCHEMA, synthetic_rows(100))
    summary_df = training.train_suite(features_df, None, out_dir).table
    for models_df in (summary_df, outputs.read(spark, f"{out_dir}/tree_models")):
        assert [row.model for row in models_df.collect()] == ["all_numeric"]
    with pytest.raises(ValueError, match="label"):
        training.train_suite(features_df.drop("label"), None, out_dir)


@pytest.mark.parametrize(("domains", "classes"), [(1, 2), (3, 2), (20, 1)])
def test_suite_handles_empty_and_single_class_splits(spark, out_dir, domains, classes):
    rows = [
        (f"p{i}", f"d{i % domains}", i % classes, i, f"some words {i % 4}0")
        for i in range(40)
    ]
    features_df = table(
        spark, "id string, domain string, label int, url_len int, body string", rows
    )
    summary = collect_records(
        training.train_suite(
            features_df, None, out_dir, training.TrainingOptions(c_grid=[1]), "body"
        ).table
    )
    assert {row["model"] for row in summary} == {
        "url_only",
        "all_numeric",
        "text_numeric",
        "lr_text_C1p0",
    }
    assert all(
        (row["auc"] is None) == (classes == 1) and 0 <= row["accuracy"] <= 1
        for row in summary
    )


def test_loss_curve_and_unlabelled_pages(spark, medium_dir, odd_dir):
    curve = collect_records(
        queries.early_stopping_curve(spark, medium_dir).orderBy("round_no")
    )
    assert (
        [row for row in curve if row["is_best"]]
        == [min(curve, key=lambda row: row["val_loss"])]
        == [curve[-51]]
    )
    scored_rows = collect_records(queries.score_unlabelled_pages(spark, odd_dir))
    expected_statuses = {
        row["id"]: row["label_status"]
        for row in pages.training_labels(Tables(odd_dir))
        if row["label"] is None
    }
    assert {row["id"]: row["label_status"] for row in scored_rows} == expected_statuses
    assert all(
        row["predicted"] == (row["score"] >= row["threshold"]) for row in scored_rows
    )
