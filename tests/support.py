"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescope.sources import outputs
from lurescope.sources.schemas import SCHEMAS


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_tables(output_dir: Path, tables: dict) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_listed_urls(spark, path: str, subdir: str = "") -> list[str]:
    """Read a URL list from its part files in filename order, as a crawler would."""
    (version_dir,) = outputs.list_current_versions(spark, path)
    part_files = sorted(Path(version_dir.removeprefix("file:"), subdir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text().split("\n")[:-1]
    ]


@contextmanager
def setting(spark, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def _sort_key(row: dict):
    non_float_key = repr(
        [(name, row[name]) for name in sorted(row) if not isinstance(row[name], float)]
    )
    return non_float_key, [
        round(row[name], 7) for name in sorted(row) if isinstance(row[name], float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n got  {str(actual_row)[:900]}\n want {str(expected_row)[:900]}"
    assert len(actual) == len(expected)
