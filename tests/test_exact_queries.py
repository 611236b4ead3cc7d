"""Compare each query that has an exact result with its pure Python reference implementation."""

import pytest

from lurescope.plans.catalog import discover_queries
from tests.brute_force import Tables, crawl, lists, metrics, models, pages
from tests.support import assert_same_rows

QUERIES = discover_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for name in QUERIES
    for module in (lists, crawl, pages, models, metrics)
    if hasattr(module, name)
}


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference(request, result_of, name, data):
    data_dir = request.getfixturevalue(data)
    expected = REFERENCE_IMPLEMENTATIONS[name](Tables(data_dir))
    assert expected
    assert_same_rows(result_of(name, data_dir), expected)
