"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"),
                                                          F.col("m").alias("v"))
    return moved.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v), but the components' smallest nodes.

    Alternates large-star and small-star steps: each hangs a node's neighbours under the
    smallest of them, and the edges end as one star per component. No step brings the edges of
    a node together in one task except to take their minimum. Each pass is written out, so
    the plan stays short and a lost executor costs one pass at most.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"),
                                         F.least("u", "v").alias("v")).distinct()
    seen = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
