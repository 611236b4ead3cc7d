"""Text-only logistic regression over a grid of regularisation strengths.

All models in the grid share each pass over the data. MLlib would fit them sequentially, and its
built-in scaling to unit variance makes rare terms so ill-conditioned that each fit takes hundreds
of passes.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.text import tokens
from lurescope.models import limits
from lurescope.models.blocks import Blocks
from lurescope.models.log_odds import log_loss, margins_to_probabilities
from lurescope.models.quasi_newton import HISTORY, Evaluation, inner, minimize_together
from lurescope.models.sparse import SparseRows
from lurescope.models.tfidf import Vocabulary, project_tfidf, term_weights
from lurescope.models.training_set import TrainingSet
from lurescope.operators.thresholds import DEFAULT_THRESHOLD
from lurescope.sources.scratch import checkpoint

C_GRID = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)
MAX_ITERATIONS = 5000

_TYPICAL_CURVATURE = 0.02
_MAX_GRADIENT = 2.0**15


class TextModel(NamedTuple):
    """A linear model with one coefficient per term. `c` is the inverse regularisation strength."""

    name: str
    c: float
    intercept: float
    coefficients: np.ndarray
    threshold: float = DEFAULT_THRESHOLD


def format_model_name(c: float) -> str:
    """Return the model name for grid value `c`, such as `lr_text_C0p3`."""
    return f"lr_text_C{float(c)}".replace(".", "p")


class _TrainingBlock(NamedTuple):
    vectors: SparseRows
    labels: np.ndarray
    weights: np.ndarray


class _Objective(NamedTuple):
    """A full-precision objective value and its gradient, stored as `scale` times float16 `slopes`.

    The gradient only sets the search direction. It is quantised after aggregation, so the rounding
    error is relative to each component, vanishes with it, and cannot shift the minimum.
    """

    value: float
    scale: float
    slopes: np.ndarray

    @classmethod
    def packed(cls, value: float, gradient: np.ndarray) -> "_Objective":
        scale = np.abs(gradient).max() / _MAX_GRADIENT or 1.0
        return cls(value, scale, (gradient / scale).astype(np.float16))

    def unpacked(self) -> Evaluation:
        return self.value, self.scale * self.slopes.astype(float)


def _compute_moments(pages: _TrainingBlock) -> np.ndarray:
    """Return each term's weighted sum (row 0) and weighted sum of squares (row 1)."""
    squares = pages.vectors._replace(values=pages.vectors.values**2)
    return np.array(
        [rows.weighted_sum(pages.weights) for rows in (pages.vectors, squares)], float
    )


def _loss_and_gradient(points: Broadcast, pages: _TrainingBlock) -> np.ndarray:
    """Return the weighted log loss and its gradient at each point (coefficients, then intercept)."""
    # Cast the indexes once, or NumPy would upcast them for every product.
    results = []
    vectors = pages.vectors._replace(columns=pages.vectors.columns.astype(np.intp))
    for point in points.value:
        margins = vectors.dot(point) + point[-1]
        loss = pages.weights @ log_loss(margins, pages.labels)
        residuals = pages.weights * (margins_to_probabilities(margins) - pages.labels)
        results.append(
            np.concatenate([[loss], vectors.weighted_sum(residuals), [residuals.sum()]])
        )
    return np.array(results)


def _regularized_objectives(
    points: Broadcast, strengths: Sequence[float], centre: Broadcast, sums: np.ndarray
) -> list[_Objective]:
    """Add the L2 penalty to each summed `_loss_and_gradient`, for features centred on `centre`."""
    results = []
    for point, c, total in zip(points.value, strengths, sums):
        coefficients, gradient = point[:-1], c * total[1:]
        gradient[:-1] += coefficients - gradient[-1] * centre.value
        value = c * total[0] + inner(coefficients, coefficients) / 2
        results.append(_Objective.packed(value, gradient))
    return results


def fit_text_models(
    data: TrainingSet, vocabulary: Vocabulary, grid: Sequence[float] = C_GRID
) -> list[TextModel]:
    """For each `c`, minimise `||w||^2 / 2 + c * (class-balanced log loss)` on the training split.

    The intercept is not penalised. It is reparameterised as the margin at the feature means, which
    decouples it from frequent terms. If either class is missing, the models are intercept-only.
    """
    if not data.has_both_classes:
        return [
            TextModel(
                format_model_name(c),
                float(c),
                data.smoothed_log_odds,
                np.zeros(vocabulary.size),
            )
            for c in grid
        ]
    shape = (len(grid), vocabulary.size + 1)
    limits.check_matrix_size(
        "the grid's coefficients", shape, limits.MAX_BROADCAST_BYTES
    )
    limits.check_matrix_size(
        "their search history", (2 * HISTORY, *shape), limits.MAX_WORKING_BYTES
    )
    sc = data.rows.sparkSession.sparkContext
    class_weights = np.array([data.balanced_weight(0), data.balanced_weight(1)])
    penalty_mask = np.append(np.ones(vocabulary.size), 0.0)

    def build_block(batch: pa.RecordBatch) -> _TrainingBlock:
        labels = batch["label"].to_numpy()
        return _TrainingBlock(
            vocabulary.weigh(batch["words"]), labels, class_weights[labels]
        )

    def recover_intercept(point: np.ndarray) -> np.ndarray:
        return np.append(point[:-1], point[-1] - inner(point[:-1], means))

    def evaluate(points: dict[int, np.ndarray]) -> list[Evaluation]:
        broadcast_points = sc.broadcast(
            [recover_intercept(point) for point in points.values()]
        )
        add_penalty = partial(
            _regularized_objectives, broadcast_points, [grid[i] for i in points], centre
        )
        objectives = blocks.sum(
            partial(_loss_and_gradient, broadcast_points), add_penalty
        )
        broadcast_points.destroy()
        return [objective.unpacked() for objective in objectives]

    with Blocks(
        data.dealt("train").select("label", tokens("text").alias("words")), build_block
    ) as blocks:
        total_weight = data.size("train")
        means, mean_squares = blocks.sum(_compute_moments) / total_weight
        curvature = (
            np.append(mean_squares - means**2, 1.0) * total_weight * _TYPICAL_CURVATURE
        )
        centre = sc.broadcast(means)
        minima = minimize_together(
            evaluate, [penalty_mask + c * curvature for c in grid], MAX_ITERATIONS
        )
        centre.destroy()
    return [
        TextModel(format_model_name(c), float(c), float(point[-1]), point[:-1])
        for c, point in zip(grid, map(recover_intercept, minima))
    ]


def score_texts(
    table: DataFrame,
    vocabulary: Vocabulary,
    models: Sequence[TextModel],
    keep: Sequence[str],
) -> DataFrame:
    """Return `model`, `c`, the `keep` columns and `score` for every model and row, in one pass."""
    products = project_tfidf(
        vocabulary, np.column_stack([model.coefficients for model in models])
    )
    scores = (
        F.struct(
            F.lit(model.name).alias("model"),
            F.lit(model.c).alias("c"),
            (1 / (1 + F.exp(-(F.col("products")[i] + model.intercept)))).alias("score"),
        )
        for i, model in enumerate(models)
    )
    scored_df = table.select(*keep, products.alias("products")).select(
        *keep, F.inline(F.array(*scores))
    )
    return scored_df.select("model", "c", *keep, "score")


def compute_term_importance(
    data: TrainingSet, vocabulary: Vocabulary, model: TextModel
) -> DataFrame:
    """Compute each term's mean absolute SHAP value on the test split, with train as background.

    A term contributes `coefficient * (weight - mean_weight)`. This is constant for pages without
    the term, so they are counted rather than materialised and the computation stays sparse. The
    broadcast table of means has one row per vocabulary term.
    """
    weights = F.inline(term_weights(vocabulary))
    mean_weight = F.col("mean_weight")
    means_df = (
        data.part("train")
        .select(weights)
        .groupBy("term")
        .agg((F.sum("weight") / data.size("train")).alias("mean_weight"))
    )
    means_df = checkpoint(means_df)
    excess_deviation = F.sum(F.abs(F.col("weight") - mean_weight) - mean_weight).alias(
        "excess"
    )
    excess_df = (
        data.part("test")
        .select(weights)
        .join(F.broadcast(means_df), "term")
        .groupBy("term")
        .agg(excess_deviation)
    )
    coefficients = pa.table(
        {"term": vocabulary.terms, "coefficient": model.coefficients}
    )
    mean_abs_deviation = mean_weight + F.try_divide(
        F.zeroifnull("excess"), F.lit(data.size("test"))
    )
    return (
        data.rows.sparkSession.createDataFrame(coefficients)
        .join(means_df, "term")
        .join(excess_df, "term", "left")
        .select(
            "term",
            "coefficient",
            mean_weight,
            (F.abs("coefficient") * mean_abs_deviation).alias("mean_abs_shap"),
        )
    )
