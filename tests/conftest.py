import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from lurescope.plans.catalog import discover_queries
from lurescope.session import build_session
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import collect_records, write_tables

# Test runtime is dominated by query planning, compilation and file creation, not data processing.
TEST_SPARK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession that executes small inputs the same way as large ones.

    Arrow local relations and AQE partition coalescing are disabled, so work always runs in tasks.
    The session time zone has a daylight-saving gap on a day covered by the test data.
    """
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.localRelationThreshold": "0",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", settings | TEST_SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    static_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("suffix_rules", "model_bundles")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(EDGE_CASE_TABLES, []) | static_tables,
    )


@pytest.fixture(scope="session")
def result_of(spark, request):
    """Return a function that fetches the rows of a named query for a data directory.

    Queries on such small inputs are latency-bound, so the first call for a directory runs all
    selected queries concurrently and caches the results.
    """
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames
    }

    @cache
    def run_queries(data_dir):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(
                    lambda query: collect_records(query(spark, data_dir)),
                    discover_queries()[name],
                )
                for name in query_names
            }

    return lambda name, data_dir: run_queries(data_dir)[name].result()


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
