"""Connected components of a graph of any size, by alternating star contractions.

Every round points nodes at smaller neighbours until each component is a star
around its smallest node; the rounds grow with the logarithm of the graph. Each
round's edges are written to the shared folder, so no round depends on the
memory of an executor, and nothing but a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import stored_copy


def _point_down(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them (the node itself included).

    Takes and returns edges with a > b. ``larger_only`` moves the larger
    neighbours of each node, otherwise the smaller ones and the node itself.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionByName(least.withColumnRenamed("root", "b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of longs: each linked node as ``node`` with its smallest reachable node as ``root``.

    Direction, repeats and self-links do not matter; links with a null end are
    ignored. A component's root has no row of its own.
    """
    edges = stored_copy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "components")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.select(state).head()[0]
    while before[0]:
        edges = stored_copy(_point_down(_point_down(edges, True), False), "components")
        after = edges.select(state).head()[0]
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
