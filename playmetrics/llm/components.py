"""Connected components of a graph as repeated DataFrame joins.

Each step moves every edge towards the least node known on its ends: first the
greater neighbours of a node are tied to its least neighbour, then the smaller
ones.  The edges shrink to one star around the least node of each component in
a number of steps that grows with the logarithm of the longest chain.  No node
needs its neighbours in one place: a step only takes minima, which are combined
early, and joins them to the edges.  The minima are stored first, so that Spark
can split the edges of a node with very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.storage import settle, small_side


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: every node of ``edges`` (a, b) but the least of its component, which names it.

    Loops and repeated edges do no harm; null ends are ignored.
    """
    pairs = settle(edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    before = None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != before:
        before = state
        pairs = settle(_tie_smaller(_tie_greater(pairs)))
    return pairs


def _tie_greater(pairs: DataFrame) -> DataFrame:
    """Ties each node's greater neighbours to its least neighbour, or to itself if it is less."""
    both = pairs.select("node", F.col("component").alias("other")).union(pairs.select("component", "node"))
    least = small_side(settle(both.groupBy("node").agg(F.min("other").alias("least"))))
    greater = both.filter("other > node").join(least, "node")
    return greater.select(F.col("other").alias("node"), F.least("node", "least").alias("component"))


def _tie_smaller(pairs: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the least of them."""
    pairs = settle(pairs)
    least = small_side(settle(pairs.groupBy("node").agg(F.min("component").alias("least"))))
    smaller = pairs.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return smaller.filter("node != component").union(least).distinct()
