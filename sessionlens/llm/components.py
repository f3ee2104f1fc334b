"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)``: one root per component, for every node that has an edge ``(a, b)`` to another.

    In each round every node joins the neighbour that a hash of the round ranks
    lowest, and the edges are redrawn between what is left; that shrinks any
    component by a constant factor. A node's neighbours are only ever reduced to
    a minimum, so a hub may hold a third of all edges. The root is some node of
    the component, not its smallest.
    """
    left = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "edges")
    joined: list[DataFrame] = []
    while not left.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(joined))).alias("rank"), F.col(node).alias("node"))
        ends = F.array(F.struct(F.col("a").alias("node"), rank("b").alias("next")), F.struct(F.col("b").alias("node"), rank("a").alias("next")))
        lowest = left.select(F.inline(ends)).groupBy("node").agg(F.min("next").alias("next"))
        step = stored(lowest.select("node", F.least(rank("node"), "next")["node"].alias("root")), "components")
        joined.append(step)
        ends_of = lambda side: step.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
        left = stored(
            left.join(ends_of("a"), "a").join(ends_of("b"), "b").where("a_root != b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(),
            "edges",
        )
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    members = joined[0]
    for step in joined[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
        members = members.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return members
