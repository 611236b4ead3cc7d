"""Job results and helpers for collecting and logging row counts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("lurescope.jobs")


class JobResult(NamedTuple):
    """A job's main output table and its named counts."""

    table: DataFrame
    counts: Mapping[str, int]


def report_job(job_name: str, table: DataFrame, **counts: int) -> JobResult:
    """Log a completed job's counts and return them with its table as a `JobResult`."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return JobResult(table, counts)


def count_by(
    table: DataFrame, column: str, values: Sequence[str], weight: str | None = None
) -> dict[str, int]:
    """Count rows, or sum the `weight` column, for each of the given values of `column`."""
    row_weight = F.col(weight) if weight else F.lit(1)
    totals = table.agg(
        *(F.sum(F.when(F.col(column) == value, row_weight)) for value in values)
    ).first()
    return {value: total or 0 for value, total in zip(values, totals)}


def observe_counts(
    table: DataFrame, **conditions: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach an observation that counts the rows matching each condition.

    Call the returned function after running an action on the returned DataFrame. Spark drops the
    observation from plans that produce no rows, in which case a separate aggregation is run.
    """
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]

    def get_counts() -> dict[str, int]:
        metrics = observation._jo.getAsJava()
        return dict(metrics) if metrics else table.agg(*count_exprs).first().asDict()

    return table.observe(observation, *count_exprs), get_counts
