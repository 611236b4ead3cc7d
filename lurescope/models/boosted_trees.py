"""Gradient-boosted trees for log loss, trained one Spark ML regression tree at a time.

Each page's margin is stored in a column. Each round fits a tree to the training pages' Newton
steps, weighted by the Hessian of the loss. Least squares then selects splits by second-order gain
and sets each leaf to its gradient sum divided by its Hessian sum. Margins are cached after every
round and checkpointed periodically, so no tree is fitted or applied twice, and none is fitted past
the stopping round.
"""

import hashlib
import logging
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lurescope.models.forest import LEAF, Forest, from_preorder
from lurescope.models.inputs import ModelInputs, numeric_values, tokenize_for_inputs
from lurescope.models.levels import Levels, fit_levels, pair_terms
from lurescope.models.rounds import (
    Round,
    add_rounds,
    best_round,
    forest_of,
    read_rounds,
)
from lurescope.models.sparse import SparseRows, from_lists, to_lists
from lurescope.models.training_set import TrainingSet
from lurescope.sources.scratch import checkpoint

log = logging.getLogger(__name__)

ROUNDS_PER_CHECKPOINT = 10

# Task size limits: a task should scan more data than it shuffles as histograms at each tree level,
# and Spark ML caches four bytes per feature matrix cell.
MIN_ROWS_PER_TASK = 700
MIN_CELLS_PER_TASK = 500_000
MAX_CELLS_PER_TASK = 250_000_000
# Approximate per-row overhead, in cells, of Spark ML reading each row three times per tree.
ROW_COST_IN_CELLS = 30

# Use dense vectors up to this width. Numeric and reduced text features have so few zeros that
# sparse indices would use more memory, and Spark ML would search them for every cell of every tree.
MAX_DENSE_COLUMNS = 256

# Collapse pages with identical binned features up to this width. Wider rows are rarely duplicates.
MAX_MERGED_COLUMNS = 20

# Keeps the Newton step finite for highly confident predictions.
MIN_HESSIAN = 1e-3

_CELLS_PER_STEP = 4_000_000
_LOG_LOSS_SQL = (
    "pages * (log1p(exp(-abs(margin))) + greatest(margin, 0) - label * margin)"
)
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters. Training stops after `patience` rounds without a lower validation loss.

    A depth of 9 allows 512 leaves. Each split considers a random `feature_share` fraction of the
    features, and `max_bins` quantiles per numeric feature.
    """

    learning_rate: float = 0.05
    max_trees: int = 2000
    max_depth: int = 9
    min_leaf_pages: int = 20
    feature_share: float = 0.9
    max_bins: int = 32
    patience: int = 50
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.max_trees, self.patience, self.min_leaf_pages, self.max_bins - 1)
            < 1
        ):
            raise ValueError(
                "boosting needs a tree, a round of patience, a page a leaf, two bins"
            )


class BoostingResult(NamedTuple):
    """The model, per-round training and validation losses, and per-feature split counts and gains.

    The model and the feature statistics include only the first `kept` rounds. `grown` is the
    number of rounds trained in this run, excluding those restored from saved progress.
    """

    forest: Forest
    losses: np.ndarray
    splits: np.ndarray
    gains: np.ndarray
    kept: int = 0
    grown: int = 0


def choose_task_count(
    rows: int, width: int, num_cores: int, concurrent_fits: int = 1
) -> int:
    """Choose one task per core given enough work, or multiple waves if tasks would be too large.

    Concurrent fits already keep the cores busy, so extra tasks mostly add histogram shuffle
    overhead. The minimum work per task is therefore scaled by `concurrent_fits`.
    """
    cost = rows * (width + ROW_COST_IN_CELLS)
    max_useful_tasks = min(
        rows // MIN_ROWS_PER_TASK,
        math.ceil(cost // MIN_CELLS_PER_TASK / concurrent_fits),
    )
    num_waves = math.ceil(rows * width / (MAX_CELLS_PER_TASK * num_cores))
    return max(1, min(max_useful_tasks, num_waves * num_cores))


def _predict_margins(forest: Forest, rows: SparseRows) -> np.ndarray:
    chunk_size = _CELLS_PER_STEP // rows.width + 1
    chunks = (
        rows.between(start, start + chunk_size)
        for start in range(0, rows.height, chunk_size)
    )
    return np.concatenate(
        [np.zeros(0), *(forest.margins(chunk.dense()) for chunk in chunks)]
    )


def _to_vectors(rows: SparseRows, dense: bool) -> pa.StructArray:
    """Convert rows to Spark ML vectors. Sparse vectors cost a binary search per element lookup."""
    if dense:
        indices = pa.nulls(rows.height, pa.list_(pa.int32()))
        values = to_lists(rows.dense())
    else:
        indices = pa.ListArray.from_arrays(rows.starts, rows.columns)
        values = pa.ListArray.from_arrays(rows.starts, rows.values)
    types = np.full(rows.height, dense, np.int8)
    sizes = np.full(rows.height, rows.width, np.int32)
    return pa.StructArray.from_arrays(
        [types, sizes, indices, values], ["type", "size", "indices", "values"]
    )


def _collapse_duplicate_examples(examples: DataFrame, min_leaf_pages: int) -> DataFrame:
    """Collapse each group of duplicate examples into at most `min_leaf_pages` weighted rows.

    Duplicates always share a leaf and a margin. The `pages` column holds each row's weight, so sums
    are preserved and a node meets the minimum leaf size exactly when the original pages would.
    """
    group_keys = ["split", "label", "features", "margin"]
    weight = (F.col("count") / min_leaf_pages).alias("pages")
    group_weights = (
        examples.groupBy(*group_keys)
        .count()
        .select(*group_keys, weight)
        .where("pages > 1")
    )
    # Spark also applies the rank limit before the shuffle, so large groups do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("id"))
    collapsed = examples.withColumn("place", row_number).where(
        F.col("place") <= min_leaf_pages
    )
    return (
        collapsed.drop("place")
        .join(group_weights, group_keys, "left")
        .fillna(1.0, "pages")
    )


def _build_examples(
    pages: DataFrame,
    inputs: ModelInputs,
    levels: Levels,
    start: Forest | None,
    num_partitions: int,
    min_leaf_pages: int,
) -> DataFrame:
    """Build `split`, `label`, binned `features`, the `margin` from `start` and a `pages` weight.

    Rows are partitioned and sorted by id so that training is independent of the input layout.
    """
    dense = len(levels.columns) <= MAX_DENSE_COLUMNS

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = inputs.sparse(batch["numbers"], batch["words"])
            features = _to_vectors(levels.of(values), dense)
            margins = pa.array(
                _predict_margins(start, values) if start else np.zeros(len(batch))
            )
            metadata = batch.select(["id", "split", "label"])
            yield metadata.append_column("features", features).append_column(
                "margin", margins
            )

    schema = pages.select("id", "split", "label").schema
    rows = pages.mapInArrow(
        vectorize, schema.add("features", VectorUDT()).add("margin", "double")
    )
    if len(levels.columns) <= MAX_MERGED_COLUMNS:
        rows = _collapse_duplicate_examples(rows, min_leaf_pages)
    else:
        rows = rows.withColumn("pages", F.lit(1.0))
    return rows.repartition(num_partitions, "id").sortWithinPartitions("id").drop("id")


class _JvmTree(JavaWrapper):
    """Lightweight wrapper around a fitted Spark ML tree in the JVM.

    PySpark's model class would fetch the parameters, build a second model for the single tree and
    send the parameters back, costing hundreds of Py4J calls per round.
    """

    def __init__(self, model):
        super().__init__(model)
        self.nodes = _NODE_PATTERN.findall(model.toDebugString())
        if len(self.nodes) != model.totalNumNodes():
            raise RuntimeError(
                "this version of Spark ML describes its trees in an unknown way"
            )

    def importances(self) -> np.ndarray:
        """Return each feature column's fraction of the total split gain."""
        return self._call_java("featureImportances").toArray()

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add a `prediction` column with each page's leaf value."""
        return DataFrame(self._java_obj.transform(pages._jdf), pages.sparkSession)


class _Booster:
    """Boosting state: training and validation pages with their margins, checkpointed and cached."""

    def __init__(
        self,
        examples: DataFrame,
        data: TrainingSet,
        bins: int,
        options: BoostingOptions,
    ):
        self.data, self.options = data, options
        self.pages = checkpoint(examples).persist()
        # Use a single-tree forest on all rows because a plain decision tree cannot sample features.
        # A forest is also broadcast once, whereas a plain tree is serialized with every later task.
        self.estimator = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy=str(float(options.feature_share)),
            maxDepth=options.max_depth,
            maxBins=bins,
            minInstancesPerNode=options.min_leaf_pages,
            labelCol="step",
            weightCol="weight",
        )
        self.learner = self.estimator._to_java()

    def __enter__(self) -> "_Booster":
        return self

    def __exit__(self, *_) -> None:
        self.pages.unpersist()

    def fingerprint(self) -> str:
        """Hash the data and options that determine the trees, excluding the stopping criteria."""
        row_hash = "xxhash64(split, label, features, pages, round(margin, 9))"
        summary = self.pages.selectExpr(
            "count(*)", f"sum(cast({row_hash} AS decimal(28)))"
        ).first()
        options = replace(self.options, max_trees=1, patience=1)
        return hashlib.sha256(repr((*summary, options)).encode()).hexdigest()[:32]

    def first_round(self) -> Round:
        """Return round 0, which holds the baseline losses before any tree is added."""
        return Round(0, [], [], [], *self._losses())

    def replay(self, rounds: Sequence[Round]) -> None:
        """Update the margins with the trees from saved rounds in a single pass."""
        forest = forest_of(rounds)

        @F.arrow_udf("double")
        def predict_margin_delta(vectors: pa.Array) -> pa.Array:
            indices = vectors.field("indices")
            values = vectors.field("values")
            if indices.null_count:
                return pa.array(forest.margins(from_lists(values, len(values[0]))))
            offsets = np.append(0, indices.value_lengths().to_numpy().cumsum())
            entries = indices.flatten().to_numpy(), values.flatten().to_numpy()
            width = vectors.field("size")[0].as_py()
            return pa.array(
                _predict_margins(forest, SparseRows(offsets, *entries, width))
            )

        margin = F.col("margin") + predict_margin_delta(F.unwrap_udt("features"))
        self._move_to(checkpoint(self.pages.withColumn("margin", margin)))

    def grow(self, previous: Round, count: int) -> list[Round]:
        """Train `count` rounds after `previous`, stopping early if no further split is possible."""
        rounds = [previous]
        end_round_no = previous.round_no + count
        margin_expr = (
            f"margin + {float(self.options.learning_rate)!r}D * prediction AS margin"
        )
        for round_no in range(previous.round_no + 1, end_round_no + 1):
            tree = self._fit_tree(self.pages, round_no)
            if len(tree.nodes) == 1 and round_no > 1:
                break
            pages = tree.transform(self.pages)
            pages = pages.selectExpr("split", "label", "features", "pages", margin_expr)
            losses = self._move_to(
                checkpoint(pages) if round_no == end_round_no else pages
            )
            rounds.append(self._round_after(rounds[-1], tree, *losses))
        return rounds[1:]

    def _fit_tree(self, pages: DataFrame, round_no: int) -> _JvmTree:
        hessian = f"greatest(score * (1 - score), {MIN_HESSIAN}D)"
        newton_steps = (
            pages.where("split = 'train'")
            .selectExpr("label", "features", "pages", "1 / (1 + exp(-margin)) AS score")
            .selectExpr(
                "features",
                f"(label - score) / {hessian} AS step",
                f"pages * if(label = 1, {self.data.tree_weight!r}D, 1D) * {hessian} AS weight",
            )
        )
        seed = np.random.default_rng([self.options.seed % 2**32, round_no]).integers(
            2**31
        )
        return _JvmTree(self.learner.setSeed(int(seed)).fit(newton_steps._jdf))

    def _move_to(self, pages: DataFrame) -> tuple[float, float, float]:
        """Replace the cached pages and return their `_losses`, which materializes the cache.

        Spark ML scans its input three times per tree. Without caching, each scan would reapply
        every tree since the last checkpoint.
        """
        previous_pages, self.pages = self.pages, pages.persist()
        try:
            return self._losses()
        finally:
            previous_pages.unpersist()

    def _losses(self) -> tuple[float, float, float]:
        """Return the mean train and validation losses and the objective, without a shuffle."""
        filters = {
            "benign": "split = 'train' AND label = 0",
            "phishing": "split = 'train' AND label = 1",
            "val": "split = 'val'",
        }
        loss_sums = (
            F.expr(f"sum(if({predicate}, {_LOG_LOSS_SQL}, 0D)) AS {name}")
            for name, predicate in filters.items()
        )
        observation = Observation()
        pages = self.pages.drop("features").observe(observation, *loss_sums)
        pages.write.format("noop").mode("append").save()
        benign_loss, phishing_loss, val_loss = itemgetter(*filters)(observation.get)
        return (
            (benign_loss + phishing_loss) / self.data.size("train"),
            val_loss / max(1, self.data.size("val")),
            benign_loss + self.data.tree_weight * phishing_loss,
        )

    def _round_after(self, previous: Round, tree: _JvmTree, *losses: float) -> Round:
        """Build a tree's `Round`, attributing the objective decrease to splits by feature gain."""
        columns = [int(column or LEAF) for column, _, _ in tree.nodes]
        rate = self.options.learning_rate
        node_values = [
            float(threshold) if threshold else rate * float(step)
            for _, threshold, step in tree.nodes
        ]
        column_gains = max(0.0, previous.objective - losses[-1]) * tree.importances()
        split_counts = Counter(columns)
        gains = [
            0.0 if i == LEAF else float(column_gains[i]) / split_counts[i]
            for i in columns
        ]
        return Round(previous.round_no + 1, columns, node_values, gains, *losses)


def fit_boosted_trees(
    data: TrainingSet,
    inputs: ModelInputs,
    options: BoostingOptions,
    progress_dir: str | None = None,
    start: Forest | None = None,
    concurrent_fits: int = 1,
) -> BoostingResult:
    """Fit on the training split and keep the trees up to the lowest unweighted validation loss.

    If `progress_dir` is set, rounds are saved at each checkpoint. A later fit with the same pages
    and tree options resumes from them, whether after an interruption or with a higher `max_trees`
    or `patience`. `start` is a warm-start model; new trees are kept only if they improve on it.
    `concurrent_fits` is the number of fits sharing the cluster, including this one.

    If either class is missing, no trees are trained and a new model predicts a constant. With no
    validation pages the loss cannot improve, so training stops after `patience` additional trees
    and keeps all of them.
    """
    spark = data.rows.sparkSession
    width = len(inputs.names)
    if not (data.has_both_classes and width):
        forest = start or from_preorder(
            np.array([LEAF]), np.array([data.smoothed_log_odds])
        )
        return BoostingResult(
            forest, np.zeros((0, 2)), np.zeros(width, int), np.zeros(width)
        )
    numeric_features = numeric_values(data.rows, inputs.numeric_names).alias("numbers")
    pages = data.part("train", "val").select(
        "id",
        "split",
        "label",
        numeric_features,
        tokenize_for_inputs(inputs).alias("words"),
    )
    train_pages = pages.where("split = 'train'")
    levels = fit_levels(train_pages, inputs, options.max_bins, options.min_leaf_pages)
    levels = pair_terms(pages, inputs, levels)
    log.info(
        "%d splittable inputs in %d columns",
        len(levels.splittable),
        len(levels.columns),
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = choose_task_count(
        data.size("train"), len(levels.columns), num_cores, concurrent_fits
    )
    examples = _build_examples(
        pages, inputs, levels, start, num_tasks, options.min_leaf_pages
    )

    def get_best_round() -> int:
        return best_round(
            [r.val_loss for r in rounds], options.patience, 0 if start else 1
        )

    def get_stop_round() -> int:
        return min(get_best_round() + options.patience, options.max_trees)

    with _Booster(examples, data, levels.n_bins, options) as booster:
        path = progress_dir and f"{progress_dir}/{booster.fingerprint()}"
        saved_rounds = read_rounds(spark, path, options.max_trees) if path else []
        rounds = [booster.first_round(), *saved_rounds]
        if saved_rounds and len(saved_rounds) < get_stop_round():
            booster.replay(saved_rounds)
        while (
            num_rounds := min(
                get_stop_round() - rounds[-1].round_no, ROUNDS_PER_CHECKPOINT
            )
        ) > 0:
            rounds += (new_rounds := booster.grow(rounds[-1], num_rounds))
            if path and new_rounds:
                add_rounds(spark, path, new_rounds)
            log.info(
                "%d rounds, lowest validation loss after %d",
                rounds[-1].round_no,
                get_best_round(),
            )
            if len(new_rounds) < num_rounds:
                break

    evaluated_rounds = rounds[1 : get_stop_round() + 1]
    selected_rounds = (
        evaluated_rounds[: get_best_round()] if data.size("val") else evaluated_rounds
    )
    forest = levels.on_inputs(forest_of(selected_rounds))
    is_split = forest.feature != LEAF
    gains = np.fromiter(chain.from_iterable(r.gains for r in selected_rounds), float)
    return BoostingResult(
        forest=start.followed_by(forest) if start else forest,
        losses=np.array([(r.train_loss, r.val_loss) for r in evaluated_rounds]),
        splits=np.bincount(forest.feature[is_split], minlength=width),
        gains=np.bincount(forest.feature[is_split], gains[is_split], width).astype(
            float
        ),
        kept=len(selected_rounds),
        grown=len(rounds) - 1 - len(saved_rounds),
    )


def build_loss_curve(data: TrainingSet, result: BoostingResult) -> DataFrame:
    """Return mean losses per round, flagging the best round. Empty without validation pages."""
    losses = result.losses.tolist() if data.size("val") else []
    sizes = data.size("train"), data.size("val")
    rows = [
        (round_no, *loss, round_no == result.kept, *sizes)
        for round_no, loss in enumerate(losses, 1)
    ]
    schema = (
        "round_no int, train_loss double, val_loss double, is_best boolean, "
        "train_rows bigint, val_rows bigint"
    )
    return data.rows.sparkSession.createDataFrame(rows, schema)
