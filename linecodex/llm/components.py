"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _star_step(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on its smallest neighbour."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = both.where("v > u").join(_smallest(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.where("u != v").distinct()
    centres = _smallest(large)
    small = large.join(centres, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(centres.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node that ``links`` names; the component is its smallest node.

    Links are redrawn towards the smallest node around each node until every component is a
    star, which takes a number of steps that grows with the logarithm of its size. Links
    stay in distributed tables, stored in the shared folder between steps, so a lost
    executor costs one step at most. NULL ends and links of a node with itself are ignored.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
    links = materialize(links.toDF("u", "v", "whole").where("whole AND u != v").select("u", "v").distinct())
    known = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if found[0] == 0 or found == known:
            break
        known = found
        links = materialize(_star_step(links))
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select("v", "v")).distinct()
