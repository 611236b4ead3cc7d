"""Preprocessing lineage, propagated from a feature table to the models trained on it.

A feature table records its text source in the `text` column metadata and the path of its SVD
reduction in the `svd` column metadata; CSV exports store both in sidecar files. Training copies
them into each saved model, so that it is self-contained and cannot be applied to the wrong text.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.models.svd import TextReduction, load_reduction
from lurescope.models.tfidf import Vocabulary
from lurescope.operators.features import TextSource, extract_model_features
from lurescope.sources.schemas import REDUCTION_METADATA_KEY

log = logging.getLogger(__name__)

_REDUCTION_TYPE = pa.struct(
    {
        "terms": pa.list_(pa.string()),
        "idf": pa.list_(pa.float64()),
        "loadings": pa.binary(),
    }
)


def with_lineage_metadata(
    features_df: DataFrame, text_source: TextSource, reduction_path: str
) -> DataFrame:
    """Attach lineage metadata to the `text` and `svd` columns. Parquet preserves this metadata."""
    annotated_df = features_df.withMetadata(
        "text", {"text_source": text_source._asdict()}
    )
    return annotated_df.withMetadata("svd", {REDUCTION_METADATA_KEY: reduction_path})


class Preparation(NamedTuple):
    """The preprocessing used at training time. `reduction` projects page text to `svd`."""

    text: TextSource = TextSource()
    reduction: TextReduction | None = None

    @classmethod
    def of_features(cls, features_df: DataFrame) -> "Preparation":
        """Read preprocessing settings from column metadata, using defaults if there is none."""
        metadata = {
            key: value
            for field in features_df.schema
            for key, value in field.metadata.items()
        }
        text_source = TextSource(**metadata.get("text_source", {}))
        if not (path := metadata.get(REDUCTION_METADATA_KEY)):
            return cls(text_source)
        try:
            return cls(text_source, load_reduction(features_df.sparkSession, path))
        except FileNotFoundError:
            log.warning("%s is gone, so models on svd cannot score raw pages", path)
            return cls(text_source)

    @classmethod
    def of_models(cls, models_df: DataFrame) -> "Preparation":
        """Read preprocessing settings from saved models, which must agree to share one pass."""
        if "text_source" not in models_df.columns:
            return cls()
        sources = models_df.select("text_source.*").dropna().distinct().take(2)
        svd_models_df = models_df.where(F.isnotnull("reduction"))
        if (
            len(sources) > 1
            or len(svd_models_df.select(F.xxhash64("reduction")).distinct().take(2)) > 1
        ):
            raise ValueError(
                "these models prepare pages in different ways; apply them separately"
            )
        text_source = TextSource(*sources[0]) if sources else TextSource()
        reductions = svd_models_df.select("reduction.*").limit(1).toArrow().to_pylist()
        if not reductions:
            return cls(text_source)
        terms, idf, loadings = reductions[0].values()
        vocabulary = Vocabulary(pa.array(terms, pa.string()), np.array(idf))
        components = np.frombuffer(loadings, "<f8").reshape(len(terms), -1)
        return cls(text_source, TextReduction(vocabulary, components))

    def to_columns(self, uses_svd: Sequence[bool]) -> dict[str, pa.Array]:
        """Serialise to columns with one row per model, including the reduction only if needed."""
        reduction = self.reduction and {
            "terms": self.reduction.vocabulary.terms.to_pylist(),
            "idf": self.reduction.vocabulary.idf,
            "loadings": self.reduction.components.astype("<f8").tobytes(),
        }
        reductions = [
            reduction if needs_reduction else None for needs_reduction in uses_svd
        ]
        return {
            "text_source": pa.array([self.text._asdict()] * len(uses_svd)),
            "reduction": pa.array(reductions, _REDUCTION_TYPE),
        }

    def features(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Extract features if `df` has an `html` column, and add a missing `svd` if possible."""
        features_df = (
            extract_model_features(df, keep, self.text) if "html" in df.columns else df
        )
        needs_svd = "text" in features_df.columns and not {"svd", "svd_0"} & set(
            features_df.columns
        )
        if self.reduction and needs_svd:
            return features_df.withColumn("svd", self.reduction.column())
        return features_df
