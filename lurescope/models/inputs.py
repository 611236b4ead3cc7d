"""Tree model input features, shared by training, scoring and explanation."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from lurescope.functions.text import tokens
from lurescope.models.sparse import SparseRows, from_lists
from lurescope.models.tfidf import EMPTY_VOCABULARY, Vocabulary
from lurescope.operators.features import compute_scaler_stats
from lurescope.tasks import prepare_tasks

NON_FEATURE_COLUMNS = ("id", "url", "label", "html")


class ModelInputs(NamedTuple):
    """A model's feature layout: TF-IDF weights, then numeric features divided by their scales."""

    numeric_names: tuple[str, ...]
    scales: np.ndarray
    term_names: tuple[str, ...] = ()
    vocabulary: Vocabulary = EMPTY_VOCABULARY

    @property
    def names(self) -> tuple[str, ...]:
        return self.term_names + self.numeric_names

    def dense(
        self, numeric_features: pa.ListArray, token_lists: pa.ListArray
    ) -> np.ndarray:
        """Build a dense matrix from `numeric_values` and token lists, one column per feature."""
        scaled = from_lists(numeric_features, len(self.scales)) / self.scales
        return (
            np.hstack([self.vocabulary.weigh(token_lists).dense(), scaled])
            if self.term_names
            else scaled
        )

    def sparse(
        self, numeric_features: pa.ListArray, token_lists: pa.ListArray
    ) -> SparseRows:
        """Build the sparse equivalent of `dense` without materialising zeros for absent terms."""
        tfidf = self.vocabulary.weigh(token_lists)
        scaled = from_lists(numeric_features, len(self.scales)) / self.scales
        rows, columns = np.nonzero(scaled)
        return SparseRows.from_entries(
            np.concatenate([tfidf.entry_rows(), rows]),
            np.concatenate([tfidf.columns, columns + tfidf.width]),
            np.concatenate([tfidf.values, scaled[rows, columns]]),
            (len(scaled), len(self.names)),
        )


def _get_numeric_columns(df: DataFrame) -> dict[str, bool]:
    """Map each numeric feature column to whether it is an array column."""
    types = {
        field.name: field.dataType
        for field in df.schema
        if field.name not in NON_FEATURE_COLUMNS
    }
    return {
        name: isinstance(dtype, ArrayType)
        for name, dtype in types.items()
        if isinstance(
            dtype.elementType if isinstance(dtype, ArrayType) else dtype, NumericType
        )
    }


def get_numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the numeric feature names. An array column `svd` expands to `svd_0`, `svd_1`, etc."""
    names = []
    for column, is_array in _get_numeric_columns(df).items():
        if is_array:
            size_row = df.select(F.array_size(column)).dropna().first()
            names += [f"{column}_{i}" for i in range(size_row[0] if size_row else 0)]
        else:
            names.append(column)
    return names


def _resolve_feature(
    name: str, columns: dict[str, bool]
) -> tuple[str, int | None] | None:
    """Return a feature's column and array index (None for scalars), or None if it is not found."""
    if columns.get(name) is False:
        return name, None
    column, _, index = name.rpartition("_")
    return (column, int(index)) if columns.get(column) and index.isdecimal() else None


def find_missing_features(df: DataFrame, inputs: ModelInputs) -> list[str]:
    """Return the names of the input features whose source columns are missing from `df`."""
    columns = _get_numeric_columns(df)
    missing_terms = () if "text" in df.columns else inputs.term_names
    return [
        *(name for name in inputs.numeric_names if not _resolve_feature(name, columns)),
        *missing_terms,
    ]


def _zero_if_missing_sql(expr: str) -> str:
    return f"nanvl(coalesce(double({expr}), 0D), 0D)"


def _array_items_sql(array: str, indexes: list[int]) -> str:
    """Build SQL that selects array elements by index, filling null, NaN and missing ones with 0."""
    # Use `transform`, as compiling one expression each for hundreds of elements takes seconds.
    transform_sql = f"transform(array({str(indexes)[1:-1]}), _i -> {_zero_if_missing_sql(f'get({array}, _i)')})"
    first, count = indexes[0], len(indexes)
    if indexes != list(range(first, first + count)):
        return transform_sql
    # `transform` is interpreted, so use `slice` for a contiguous range with no values to fill.
    # `array_contains` returns null rather than false if the array contains a null.
    slice_sql = f"cast(slice({array}, {first + 1}, {count}) AS array<double>)"
    is_valid_sql = f"array_size({array}) >= {first + count} AND NOT array_contains({slice_sql}, double('NaN'))"
    return f"if({is_valid_sql}, {slice_sql}, {transform_sql})"


def numeric_values(df: DataFrame, names: Sequence[str]) -> Column:
    """Assemble the named features into one array of doubles, replacing null and NaN with 0."""
    columns = _get_numeric_columns(df)
    arrays = [F.array().cast("array<double>")]
    for column, locations in groupby(
        (_resolve_feature(name, columns) for name in names), itemgetter(0)
    ):
        quoted = f"`{column.replace('`', '``')}`"
        if columns[column]:
            arrays.append(
                F.expr(_array_items_sql(quoted, [index for _, index in locations]))
            )
        else:
            arrays += [
                F.expr(f"array({_zero_if_missing_sql(quoted)})") for _ in locations
            ]
    return F.concat(*arrays)


def tokenize_for_inputs(*inputs: ModelInputs) -> Column:
    """Tokenise `text`, or return an empty array without reading it if no term features are used."""
    return (
        tokens("text")
        if any(model_inputs.term_names for model_inputs in inputs)
        else F.array().cast("array<string>")
    )


def make_unscaled_inputs(names: Sequence[str]) -> ModelInputs:
    """Create model inputs that use the named numeric features without scaling."""
    return ModelInputs(tuple(names), np.ones(len(names)))


def fit_mixed_inputs(
    train_df: DataFrame, names: Sequence[str], vocabulary: Vocabulary
) -> ModelInputs:
    """Combine TF-IDF features with numeric features scaled to unit variance on `train_df`."""
    values_df = train_df.select(
        F.posexplode(numeric_values(train_df, names)).alias("feature", "value")
    )
    stats = compute_scaler_stats(values_df).toArrow()
    scales = np.ones(len(names))
    scales[stats["feature"].to_numpy()] = stats["scale"].to_numpy()
    return ModelInputs(
        tuple(names),
        scales,
        tuple(f"tfidf_{i}" for i in range(vocabulary.size)),
        vocabulary,
    )


def build_design_matrix(
    df: DataFrame, inputs: ModelInputs, keep: Sequence[str]
) -> DataFrame:
    """Return one row per non-zero input, with the `keep` columns, `feature` and `feature_value`."""
    names = pa.array(inputs.names, pa.string())

    @F.arrow_udf("array<struct<feature:string,feature_value:double>>")
    def extract_entries(numeric_features: pa.Array, token_lists: pa.Array) -> pa.Array:
        rows = inputs.sparse(numeric_features, token_lists)
        pairs = pa.StructArray.from_arrays(
            [names.take(rows.columns), rows.values], ["feature", "feature_value"]
        )
        return pa.ListArray.from_arrays(rows.starts, pairs)

    prepare_tasks(df.sparkSession)
    entries_df = df.select(
        *keep,
        extract_entries(
            numeric_values(df, inputs.numeric_names), tokenize_for_inputs(inputs)
        ).alias("entries"),
    )
    return entries_df.select(*keep, F.inline_outer("entries")).where(
        F.isnotnull("feature")
    )


def to_entries(inputs: ModelInputs) -> list[dict]:
    """Serialise model inputs to the `features` entries of a model bundle."""
    term_features = zip(
        inputs.term_names,
        inputs.vocabulary.terms.to_pylist(),
        inputs.vocabulary.idf.tolist(),
    )
    numeric_features = zip(inputs.numeric_names, inputs.scales.tolist())
    return [
        *(
            {"name": name, "scale": None, "term": term, "idf": idf}
            for name, term, idf in term_features
        ),
        *(
            {"name": name, "scale": scale, "term": None, "idf": None}
            for name, scale in numeric_features
        ),
    ]


def from_entries(entries: Sequence[dict]) -> ModelInputs:
    """Deserialise model inputs from a bundle's `features`. A null or zero scale defaults to 1."""
    term_features = [entry for entry in entries if entry["term"] is not None]
    numeric_features = [entry for entry in entries if entry["term"] is None]
    return ModelInputs(
        tuple(entry["name"] for entry in numeric_features),
        np.array([entry["scale"] or 1.0 for entry in numeric_features]),
        tuple(entry["name"] for entry in term_features),
        Vocabulary(
            pa.array([entry["term"] for entry in term_features], pa.string()),
            np.array([entry["idf"] or 0.0 for entry in term_features]),
        ),
    )
