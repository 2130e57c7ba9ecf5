"""Groups of connected nodes, by joins that shrink every group to a star.

In each round, a node's greater neighbours are tied to its least neighbour, and
then the node and its smaller neighbours are tied to the least of them.  A chain
gets shorter by a factor each time, so the rounds grow with the logarithm of the
longest one.  Only minima are gathered for a node, never its neighbours, and
minima combine before they are shuffled; so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.hot_keys import join_facts
from playmetrics.sinks.checkpoints import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) except the least of each group.

    ``component`` is that least node.  Links of a node to itself, repeated links
    and links with a null end change nothing.
    """
    stars = settle(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    seen = None
    while (now := _fingerprint(stars)) != seen:
        seen = now
        both = settle(stars.union(stars.select("component", "node")).toDF("node", "other"))
        least = settle(both.groupBy("node").agg(F.min("other").alias("least")))
        greater = join_facts(both.where("other > node"), least, "node")
        tied = settle(greater.select(F.col("other").alias("node"), F.least("node", "least").alias("component")).distinct())
        least = settle(tied.groupBy("node").agg(F.min("component").alias("least")))
        smaller = join_facts(tied, least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        stars = settle(smaller.where("node != component").union(least).distinct())
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
