"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.joins import materialize


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest among the node and all its neighbours.

    No list of neighbours is ever gathered; one link comes out for each that goes in."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
    return edges.join(least, "b").select("a", F.col("m").alias("b"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least) \
        .filter("a > b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .agg(F.count(F.when(F.col("up") + F.col("down") > 1, 1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that isn't smallest itself.

    ``links``: columns ``a`` and ``b``; repeated links, links of a node to itself and links with a null
    change nothing. Alternates between linking larger and smaller neighbours to
    the smallest one until every component is a star; each turn is written to the shared folder."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    while True:
        edges = materialize(_smaller_to_smallest(_larger_to_smallest(edges)))
        if _all_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
