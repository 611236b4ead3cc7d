"""Tests for extracting the numeric input features of tree models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from lurescope.models.inputs import numeric_values
from tests.support import table


@pytest.mark.parametrize("places", [[0, 1, 2], [1, 2], [2, 0], [3]])
@pytest.mark.parametrize("kind", ["double", "float"])
def test_null_nan_and_missing_values_default_to_zero(spark, places, kind):
    arrays = [
        [1, 2, 3, np.inf],
        [1, None, 3],
        [np.nan, 2, 3],
        [1, 2, np.nan],
        [1, 2],
        [],
        None,
    ]
    scalars = [5, None, np.nan, 5, 5, 5, 5]
    schema = f"id int, size {kind}, svd array<{kind}>"
    df = table(spark, schema, list(zip(range(7), scalars, arrays)))
    features_col = numeric_values(df, ["size", *(f"svd_{index}" for index in places)])
    actual = [row[0] for row in df.orderBy("id").select(features_col).collect()]
    for values, scalar, array in zip(actual, scalars, arrays, strict=True):
        padded = [*(array or []), 0, 0, 0, 0]
        raw_values = np.array([scalar, *(padded[index] for index in places)], float)
        assert values == np.where(np.isnan(raw_values), 0, raw_values).tolist()


def test_arrays_without_missing_values_skip_elementwise_transform(spark, monkeypatch):
    df = table(
        spark, "id int, svd array<double>", [(0, [1.0, 2, 3]), (1, [1.0, None, 3])]
    )
    original_expr = F.expr
    monkeypatch.setattr(
        F, "expr", lambda sql: original_expr(sql.replace("_i -> ", "_i -> 100 + "))
    )
    result_df = df.orderBy("id").select(numeric_values(df, ["svd_0", "svd_1", "svd_2"]))
    assert [row[0] for row in result_df.collect()] == [[1, 2, 3], [101, 100, 103]]
