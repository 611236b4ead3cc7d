"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Both steps reconnect edges to the minimum node in a neighbourhood without increasing the edge count.
Even a long chain converges in a logarithmic number of iterations. Minima are computed by
aggregation and all join inputs are checkpointed, so Spark can split the skewed partition of a
high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.sources.scratch import checkpoint


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.groupBy("high").agg(
            F.min("low").alias("lowest"), (F.min("low") < F.max("low")).alias("forks")
        )
    )


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each `node` with its `component`, the smallest node id reachable from it.

    The smallest node of each component is omitted from the result.
    """
    edges = links.where(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    while True:
        min_neighbours = _find_min_neighbours(edges)
        parents = min_neighbours.select(F.col("high").alias("low"), "lowest")
        edges_with_parents = checkpoint(edges.join(parents, "low", "left"))
        multi_hop_nodes = edges_with_parents.where(F.col("lowest").isNotNull()).select(
            "high"
        )
        if not multi_hop_nodes.union(
            min_neighbours.where("forks").select("high")
        ).count():
            return min_neighbours.select(
                F.col("high").alias("node"), F.col("lowest").alias("component")
            )

        large_stars = edges_with_parents.select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        small_stars = large_stars.join(
            _find_min_neighbours(large_stars), "high"
        ).select(
            F.explode(F.array("high", "low")).alias("high"),
            F.col("lowest").alias("low"),
        )
        edges = checkpoint(small_stars.where(F.col("high") != F.col("low")).distinct())
