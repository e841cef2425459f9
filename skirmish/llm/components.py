"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and itself:
    its larger neighbours, or else the smaller ones and the node itself."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    if larger:
        moved = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = (both.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return moved.where("a <> b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest reachable node for each node of ``edges`` (a, b: longs).

    Edges are redirected to ever smaller nodes until every component is a star
    around its smallest node; nodes that are their component's smallest are
    left out.  Each round is written to the shared folder, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    state = None
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        edges = stored(spark, edges, "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = _star(_star(edges, larger=True), larger=False)
