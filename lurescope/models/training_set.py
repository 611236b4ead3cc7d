"""Labelled feature rows with split assignments, materialised once and shared by all models."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.operators.labels import CLASSES, get_valid_labels
from lurescope.operators.splits import SEED, with_split
from lurescope.sources.scratch import stage_to_parquet
from lurescope.sources.tables import spread


@dataclass(frozen=True)
class TrainingSet:
    """Feature rows with `label` and `split` columns, and row counts per split and label."""

    rows: DataFrame
    sizes: dict[tuple[str, int], int]

    @classmethod
    def build(
        cls, features_df: DataFrame, labels_df: DataFrame, seed: int = SEED
    ) -> "TrainingSet":
        """Join features to valid labels and assign splits by domain."""
        split_df = with_split(
            stage_to_parquet(features_df.join(get_valid_labels(labels_df), "id")), seed
        ).drop("group_key")
        sizes = {
            (split, label): count
            for split, label, count in split_df.groupBy("split", "label")
            .count()
            .collect()
        }
        return cls(spread(split_df), sizes)

    def size(self, split: str, label: int | None = None) -> int:
        """Return the number of rows in a split, optionally filtered by label."""
        return sum(
            self.sizes.get((split, class_label), 0)
            for class_label in CLASSES
            if label in (None, class_label)
        )

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.where(F.col("split").isin(*splits))

    def dealt(self, split: str) -> DataFrame:
        """Repartition a split evenly for iterative training: one partition per core, sorted by id.

        Parquet input partitions can be heavily skewed, as a row group is never divided among them.
        """
        num_partitions = self.rows.sparkSession.sparkContext.defaultParallelism
        return (
            self.part(split)
            .repartition(num_partitions, "id")
            .sortWithinPartitions("id")
        )

    @property
    def has_both_classes(self) -> bool:
        return all(self.size("train", label) for label in CLASSES)

    @property
    def tree_weight(self) -> float:
        """The positive (phishing) class weight for boosting, relative to a benign weight of 1."""
        return max(1.0, self.size("train", 0) / max(1, self.size("train", 1)))

    @property
    def smoothed_log_odds(self) -> float:
        """The log-odds of phishing in the training split, finite even if a class is missing."""
        return math.log((self.size("train", 1) + 1) / (self.size("train", 0) + 1))

    def balanced_weight(self, label: int) -> float:
        """Return the sample weight that gives a class half of the total training weight."""
        return self.size("train") / (2 * self.size("train", label))
