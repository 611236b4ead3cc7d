"""Fixed-point BM25, so that scores and ties are reproducible across machines."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 with `b = length_percent / 100` and `k1 = saturation_tenths / 10`.

    A document's score is the sum of `weight * impact` over a query's terms, including duplicates.
    """

    length_percent: int = 75
    saturation_tenths: int = 8

    def __post_init__(self):
        if not 0 <= self.length_percent <= 100 or self.saturation_tenths < 0:
            raise ValueError(
                "the length share must be 0 to 100, and the saturation not negative"
            )

    def normaliser(self, length_column: str, n_docs: int, n_terms: int) -> Column:
        """Return the length normaliser `m`, which is 100 for a document of average length."""
        numerator = (
            f"cast({self.length_percent} * {length_column} AS decimal(19)) * {n_docs}BD"
        )
        return F.expr(
            f"{100 - self.length_percent} + ({numerator}) div {max(n_terms, 1)}BD"
        )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, scaled by 1000."""
        return F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency for normaliser `m`, in millionths of its maximum."""
        return 1_000_000_000 * tf // (1000 * tf + self.saturation_tenths * m)
