"""Connected components of a link table, as joins and sums that Spark spreads over its tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.samples import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, below its smallest
    neighbour.  That keeps components whole and at least halves long chains, so the number of
    rounds grows with the logarithm of the longest chain.  Nodes are integers.  Links with a null
    end, and of a node to itself, are ignored; repeated links count once.
    """
    edges = stored(_downward(links.where("a <> b")), "links")
    while True:
        edges, before = stored(_star(_star(edges, both_ways=True), both_ways=False), "links"), edges
        if _same(edges, before):
            return _with_roots(edges)


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours below its smallest one: the larger neighbours, or the smaller ones."""
    around = edges.select("node", F.col("low").alias("near"))
    if both_ways:
        around = around.unionAll(edges.select(F.col("low"), F.col("node")))
    smallest = around.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
    if both_ways:
        moved = around.where("near > node")
    else:
        moved = around.unionAll(edges.select("node", F.col("node").alias("near")).distinct())
    hung = moved.join(smallest, "node").select(F.col("near").alias("node"), "low")
    return hung.where("node > low").distinct()


def _same(edges: DataFrame, before: DataFrame) -> bool:
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")))
    return edges.agg(mark).first() == before.agg(mark).first()


def _with_roots(edges: DataFrame) -> DataFrame:
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionAll(roots)
