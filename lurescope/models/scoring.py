"""Tree model scoring and explanation. All models share one pass over the data, with no shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lurescope.models.bundles import TreeModel
from lurescope.models.inputs import numeric_values, tokenize_for_inputs
from lurescope.models.log_odds import margins_to_probabilities
from lurescope.models.shapley import Explainer
from lurescope.tasks import prepare_tasks

MAX_BACKGROUND_ROWS = 10_000
MAX_MATRIX_CELLS = 4_000_000
REASONS_PER_PAGE = 3
MIN_REASON_CONTRIBUTION = 1e-9
TIE_DECIMALS = 9

# Maps a model and its input matrix to each output row's source row index and the output columns.
Emitter = Callable[[TreeModel, np.ndarray], tuple[np.ndarray, list]]


def _prepare_inputs(
    df: DataFrame, models: Sequence[TreeModel], keep: Sequence[str] = ()
) -> DataFrame:
    """Select one numeric feature array per model, then the tokens, then the `keep` columns."""
    numeric_columns = (
        numeric_values(df, model.inputs.numeric_names).alias(f"_numbers_{i}")
        for i, model in enumerate(models)
    )
    return df.select(
        *numeric_columns,
        tokenize_for_inputs(*(model.inputs for model in models)).alias("_words"),
        *keep,
    )


def _apply_models(
    df: DataFrame,
    models: Sequence[TreeModel],
    keep: Sequence[str],
    output_ddl: str,
    emit: Emitter,
) -> DataFrame:
    model_field, *output_fields = StructType.fromDDL(f"model string, {output_ddl}")
    schema = StructType(
        [model_field, *(df.schema[name] for name in keep), *output_fields]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, model in enumerate(models):
                chunk_size = MAX_MATRIX_CELLS // (len(model.inputs.names) + 1) + 1
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    rows, output_columns = emit(
                        model, model.inputs.dense(chunk[i], chunk["_words"])
                    )
                    passthrough_columns = (chunk[name].take(rows) for name in keep)
                    yield pa.record_batch(
                        [
                            pa.repeat(model.name, len(rows)),
                            *passthrough_columns,
                            *output_columns,
                        ],
                        schema.names,
                    )

    prepare_tasks(df.sparkSession)
    return _prepare_inputs(df, models, keep).mapInArrow(process_batches, schema)


def _get_feature_names(model: TreeModel, feature_indexes: np.ndarray) -> pa.StringArray:
    return pa.array(model.inputs.names, pa.string()).take(feature_indexes)


def extract_input_values(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Return the non-zero feature values for every model and page."""

    def emit(model: TreeModel, matrix: np.ndarray):
        rows, feature_indexes = np.nonzero(matrix)
        return rows, [
            _get_feature_names(model, feature_indexes),
            matrix[rows, feature_indexes],
        ]

    return _apply_models(
        df, models, ["id"], "feature string, feature_value double", emit
    )


def score(
    df: DataFrame, models: Sequence[TreeModel], keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Compute `margin`, `score` and the `predicted` class per model and row. Supports streaming."""

    def emit(model: TreeModel, matrix: np.ndarray):
        margins = model.forest.margins(matrix)
        scores = margins_to_probabilities(margins)
        return (
            np.arange(len(matrix)),
            [margins, scores, (scores >= model.threshold).astype(np.int32)],
        )

    return _apply_models(
        df, models, keep, "margin double, score double, predicted int", emit
    )


def _make_explainer_factory(
    background_df: DataFrame, models: Sequence[TreeModel]
) -> Callable[[TreeModel], Explainer]:
    """Collect the background data and return a factory caching one explainer per model and task."""
    rows = (
        _prepare_inputs(background_df, models).limit(MAX_BACKGROUND_ROWS + 1).toArrow()
    )
    if len(rows) > MAX_BACKGROUND_ROWS:
        raise ValueError(
            f"the background is broadcast and may have at most {MAX_BACKGROUND_ROWS} pages"
        )
    token_lists = rows["_words"].combine_chunks()
    matrices = {
        model.name: model.inputs.dense(rows[i].combine_chunks(), token_lists)
        for i, model in enumerate(models)
    }
    cache = {}

    def get_explainer(model: TreeModel) -> Explainer:
        if model.name not in cache:
            cache[model.name] = Explainer(model.forest, matrices[model.name])
        return cache[model.name]

    return get_explainer


def compute_shap_values(
    df: DataFrame,
    background_df: DataFrame,
    models: Sequence[TreeModel],
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Compute SHAP values against `background_df` per model, page and feature, including zeros."""
    get_explainer = _make_explainer_factory(background_df, models)

    def emit(model: TreeModel, matrix: np.ndarray):
        rows, feature_indexes = np.indices(matrix.shape).reshape(2, -1)
        margins = model.forest.margins(matrix)[rows]
        return rows, [
            _get_feature_names(model, feature_indexes),
            matrix.ravel(),
            get_explainer(model).contributions(matrix).ravel(),
            np.full(len(rows), get_explainer(model).base_value),
            margins,
            (margins_to_probabilities(margins) >= model.threshold).astype(np.int32),
        ]

    output_ddl = (
        "feature string, feature_value double, shap_value double, base_value double, "
        "margin double, predicted int"
    )
    return _apply_models(df, models, keep, output_ddl, emit)


def explain_flagged_pages(
    df: DataFrame,
    background_df: DataFrame,
    models: Sequence[TreeModel],
    top_k: int = REASONS_PER_PAGE,
) -> DataFrame:
    """Return the `top_k` features by positive SHAP value for each page a model flags as phishing."""
    get_explainer = _make_explainer_factory(background_df, models)

    def emit(model: TreeModel, matrix: np.ndarray):
        scores = margins_to_probabilities(model.forest.margins(matrix))
        flagged = np.flatnonzero(scores >= model.threshold)
        shap_values = get_explainer(model).contributions(matrix[flagged])
        name_order = np.argsort(np.array(model.inputs.names, str))
        sort_keys = np.where(
            shap_values > MIN_REASON_CONTRIBUTION,
            shap_values.round(TIE_DECIMALS),
            -np.inf,
        )
        top_features = name_order[
            np.argsort(-sort_keys[:, name_order], axis=1, kind="stable")[:, :top_k]
        ]
        page_indexes, ranks = np.nonzero(
            np.take_along_axis(shap_values, top_features, axis=1)
            > MIN_REASON_CONTRIBUTION
        )
        rows = flagged[page_indexes]
        feature_indexes = top_features[page_indexes, ranks]
        reason_no = (ranks + 1).astype(np.int32)
        return (
            rows,
            [
                reason_no,
                _get_feature_names(model, feature_indexes),
                matrix[rows, feature_indexes],
                shap_values[page_indexes, feature_indexes],
                scores[rows],
            ],
        )

    output_ddl = "reason_no int, feature string, feature_value double, shap_value double, score double"
    return _apply_models(df, models, ["id"], output_ddl, emit)
