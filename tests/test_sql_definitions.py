"""Tests that relational queries match their SQL definitions executed in DuckDB."""

import duckdb
import pytest

from lurescope.plans import sql
from lurescope.plans.catalog import discover_queries
from lurescope.sources.schemas import SCHEMAS
from tests.support import assert_same_rows


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name in sql.names() if name in discover_queries()]
)
def test_query_matches_sql_definition(request, result_of, name, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.build_sql_query(name))
        assert_same_rows(
            result_of(name, data_dir),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )
