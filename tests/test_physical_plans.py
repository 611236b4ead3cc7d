"""Tests for physical plan properties that affect performance but are not visible in results."""

import re

import pytest
from lurescope.operators.joins import BROADCAST_LIMIT_SETTING
from lurescope.plans.catalog import discover_queries
from lurescope.sources import tables
from lurescope.streaming.samples import ingest_samples
from tests.support import setting


@pytest.fixture
def plan_of(spark, small_dir, monkeypatch):
    """Return a function that plans a query as if its input were large enough to use every core."""
    monkeypatch.setattr(tables, "SMALLEST_SPLIT_BYTES", 0)

    def get_physical_plan(query_name):
        df = discover_queries()[query_name](spark, small_dir)
        with setting(spark, "spark.sql.debug.maxToStringFields", "1000"):
            return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "feed_urls",
        "page_scalar_features",
        "main_text_extract",
        "bundle_design_matrix",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(
        r"\bExchange |BatchEvalPython|NestedLoop|Cartesian", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["visible_text", "page_scalar_features", "bundle_design_matrix"]
)
def test_html_outline_is_computed_once_per_page(plan_of, name):
    assert plan_of(name).count("<!$1$2$3>") == 1


@pytest.mark.parametrize("name", ["label_join", "log_corpus_reconcile"])
def test_id_queries_prune_html_column(plan_of, name):
    assert not re.search(r"\bhtml#", plan_of(name))


def test_sample_stream_has_no_python_operators(spark, small_dir, out_dir):
    stream = ingest_samples(
        tables.stream_table(spark, small_dir, "sample_files"), out_dir
    )
    stream.when_done()
    plan = stream.query._jsq.explainInternal(False)
    assert "StreamingDeduplicate" in plan and not re.search("Python|Pandas|Arrow", plan)
