"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshpulse.llm.frames import pin


def _towards_smallest(neighbours: DataFrame, keep: str) -> DataFrame:
    """Links from each neighbour ``v`` (where ``keep`` holds) to the smallest of ``u`` and its neighbours."""
    smallest = neighbours.groupBy(F.col("u").alias("centre")).agg(F.min("v").alias("m"))
    joined = pin(smallest).join(neighbours, F.col("centre") == F.col("u")).withColumn("m", F.least("m", "u"))
    return joined.where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one link, downwards to a centre, or is a centre: then no step changes anything."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select(F.col("b"), F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("least"))
    return nodes.where("links > 1 OR links = 1 AND least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a, b``).

    ``component`` is the smallest node that can be reached. Links may repeat,
    point either way or lead to their own node; a NULL end drops the link.
    """
    nodes = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = pin(nodes.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _stars(edges):
        both_ways = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b"), F.col("a")))
        large = pin(_towards_smallest(both_ways, "v > u").distinct())
        downwards = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        small = _towards_smallest(downwards, "v > m").union(downwards.groupBy("u").agg(F.min("v")))
        edges = pin(small.distinct())
    alone = nodes.where("a = b").select(F.col("a").alias("node")).distinct()
    own = edges.select(F.col("b").alias("node")).union(alone).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own).groupBy("node").agg(F.min("component").alias("component"))
