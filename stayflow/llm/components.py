"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import saved


def _relink(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours, and the node, to the least of them."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return edges.join(least, F.col("a") == F.col("node")).select("a", "b", F.least("a", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component's name is its least node.

    Large and small stars take turns until every node hangs on its component's
    least node. Each turn aggregates before it joins, and its edges are written
    to the shared folder, so neither hubs nor lost executors need a rerun.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _relink(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _relink(large)
        edges = saved(
            small.select(F.explode(F.array(
                F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
            .select("edge.*").where("a <> b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
