"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.session import pin


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root is a node itself."""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("up")).union(edges.select("root", F.lit(None)))
    twice = F.count("up") + F.max(F.when(F.col("up").isNull(), 1).otherwise(0)) > 1
    return ends.groupBy("end").agg(twice.alias("twice")).agg(F.count_if("twice")).first()[0] == 0


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For edges (a, b), every node but the smallest of its component, as ``node``, with that
    smallest node as ``root``.

    Each round ties the larger neighbours of every node to its smallest neighbour, then does the
    same for the smaller ones, until every node is tied to a root alone. The edges never outnumber the
    first ones, and the rounds grow with the logarithm of the longest path. Minimums are taken before
    the shuffle; in the joins with them, adaptive execution splits a node with very many neighbours.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    tied = pin(edges.where(F.col("a") != F.col("b")).select(larger, smaller).distinct())
    while not _settled(tied):
        both = tied.select(F.col("node").alias("u"), F.col("root").alias("v")).union(tied.select("root", "node"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = (both.where(F.col("v") > F.col("u")).join(least, "u")
                   .select(F.col("v").alias("node"), F.col("m").alias("root")).distinct())
        roots = outward.groupBy("node").agg(F.min("root").alias("m"))
        inward = outward.join(roots, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        tied = pin(inward.where(F.col("node") != F.col("root"))
                   .union(roots.select("node", "m")).distinct())
    return tied
