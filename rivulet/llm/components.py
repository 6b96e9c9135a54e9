"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another node.

    ``edges`` has columns ``a`` and ``b``; their direction and repeats don't matter. Returns
    ``node`` and ``root``. Each turn links every node's larger neighbours to its smallest
    neighbour, then its smaller ones, which shortens all paths at once; the number of turns
    grows with the logarithm of the longest path. Minima are taken by partial aggregation and
    joined back, so a node with very many neighbours is split like any skewed join key.
    """
    links = _turned(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")))
    links, mark = _marked(links)
    while True:
        links, new = _marked(_towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False))
        if new == mark:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = new


def _turned(links: DataFrame) -> DataFrame:
    return links.filter("low < high").distinct()


def _marked(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, saved, with a fingerprint of the whole set."""
    links = saved(links, "links")
    mark = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
    return links, tuple(mark)


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.unionAll(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    smallest = near.groupBy("node").agg(F.min("other").alias("least_other"))
    smallest = smallest.select("node", F.least("node", "least_other").alias("smallest"))
    met = near.join(smallest, "node")
    if both_ways:
        moved = met.filter("other > node").select(F.col("smallest").alias("low"), F.col("other").alias("high"))
    else:
        moved = met.select(F.col("smallest").alias("low"), F.col("other").alias("high")).unionAll(
            smallest.select(F.col("smallest").alias("low"), F.col("node").alias("high"))
        )
    return _turned(moved)
