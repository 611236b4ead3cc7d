"""Joins against lookup tables whose size is not known in advance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.sources.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.lurescope.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def broadcast_if_small(
    lookup: DataFrame, fallback_hint: str | None = None
) -> DataFrame:
    """Checkpoint a lookup table and mark it for broadcast if its estimated size fits the limit.

    A larger table uses a shuffle join, with `fallback_hint` as the join hint if given. Because it
    is checkpointed, it reaches the join through a plain exchange, which adaptive query execution
    needs in order to split skewed partitions on the other side.
    """
    limit_bytes = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
    )
    lookup = checkpoint(lookup)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    estimated_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if estimated_bytes <= int(limit_bytes):
        return F.broadcast(lookup)
    return lookup.hint(fallback_hint) if fallback_hint else lookup
