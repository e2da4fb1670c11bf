"""Connected components of large graphs with joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    larger = around.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    inner = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return inner.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of each linked node that isn't the smallest of its component.

    ``links`` holds pairs of longs in its first two columns; pairs with a NULL
    and links of a node to itself are ignored. Each round stores its links, of
    which there are never more than twice as many as at first, until all lead
    to the smallest node of their component.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        edges, before = stored(_small_star(_large_star(edges)), "links"), state
