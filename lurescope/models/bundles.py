"""Tree model serialization. Each bundle row holds one model's threshold, inputs and trees."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescope.models.forest import Forest, from_nodes, to_nodes
from lurescope.models.inputs import (
    ModelInputs,
    from_entries,
    find_missing_features,
    to_entries,
)
from lurescope.sources.schemas import SCHEMAS, get_column_names

log = logging.getLogger(__name__)

# Models are sent to every executor. This limit allows four models of the largest trainable size.
MAX_BUNDLE_ENTRIES = 10_000_000
MAX_REPORTED_MISSING_FEATURES = 10


class TreeModel(NamedTuple):
    """A boosted-tree classifier. Scores at or above `threshold` are classified as phishing."""

    name: str
    threshold: float
    inputs: ModelInputs
    forest: Forest


def load_models(
    bundles: DataFrame, features: DataFrame
) -> tuple[list[TreeModel], dict[str, str]]:
    """Return the models compatible with `features`, and the rejection reasons for the rest."""
    num_entries = (
        bundles.agg(F.sum(F.size("features") + F.size("nodes") + 1)).first()[0] or 0
    )
    if num_entries > MAX_BUNDLE_ENTRIES:
        raise ValueError(
            f"the models have over {MAX_BUNDLE_ENTRIES} nodes and features; apply fewer at a time"
        )
    models, rejection_reasons = [], {}
    rows = bundles.select(*get_column_names("model_bundles")).toArrow()
    for bundle in rows.sort_by("model").to_pylist():
        try:
            models.append(_load_validated_model(bundle, features))
        except ValueError as error:
            log.warning("rejected model %s: %s", bundle["model"], error)
            rejection_reasons[bundle["model"]] = str(error)
    return models, rejection_reasons


def _load_validated_model(bundle: dict, features: DataFrame) -> TreeModel:
    inputs = from_entries(bundle["features"])
    if None in inputs.names:
        raise ValueError("one of its features has no name")
    if missing := find_missing_features(features, inputs):
        raise ValueError(
            f"{len(missing)} missing features: {', '.join(missing[:MAX_REPORTED_MISSING_FEATURES])}"
        )
    return TreeModel(
        bundle["model"],
        bundle["threshold"],
        inputs,
        from_nodes(bundle["nodes"], inputs.names),
    )


def are_models_equivalent(left: TreeModel, right: TreeModel) -> bool:
    """Return whether two models have the same threshold, inputs and trees."""
    return (
        left.threshold == right.threshold
        and to_entries(left.inputs) == to_entries(right.inputs)
        and all(
            np.array_equal(*pair, equal_nan=True)
            for pair in zip(left.forest, right.forest)
        )
    )


def _bundle_schema() -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS["model_bundles"]))


def build_inputs_table(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Build a one-row DataFrame of a bundle's `features`: ordered names, scales, terms and IDFs."""
    schema = pa.schema([_bundle_schema().field("features")])
    return spark.createDataFrame(
        pa.Table.from_pylist([{"features": to_entries(inputs)}], schema)
    )


def to_bundles(
    spark: SparkSession, models: Sequence[TreeModel], **metadata: Sequence
) -> DataFrame:
    """Serialize models to bundle rows, adding one column per `metadata` entry."""
    rows = [
        {
            "model": model.name,
            "threshold": model.threshold,
            "features": to_entries(model.inputs),
            "nodes": to_nodes(model.forest, model.inputs.names),
        }
        for model in models
    ]
    table = pa.Table.from_pylist(rows, _bundle_schema())
    for name, values in metadata.items():
        table = table.append_column(name, pa.array(values))
    return spark.createDataFrame(table)
