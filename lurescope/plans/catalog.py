"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lurescope.plans import (
    corpus,
    crawl,
    end_to_end,
    evaluation,
    explanation,
    features,
    labels,
    lists,
    scoring,
    streams,
    text,
    training,
    urls,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    lists,
    urls,
    crawl,
    corpus,
    labels,
    features,
    text,
    training,
    evaluation,
    scoring,
    explanation,
    streams,
    end_to_end,
)


def discover_queries() -> dict[str, Query]:
    """Collect the query modules' public functions that return a DataFrame, in pipeline order."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
