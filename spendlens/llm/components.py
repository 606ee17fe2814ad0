"""Connected components of a graph held in a DataFrame.

Alternating large-star and small-star steps: each step links a node's
neighbours to the smallest of them, until every component is a star around
its smallest node.  The number of rounds grows with the logarithm of the
graph's size.  Minima are grouped aggregates, so a node with very many links
is aggregated before the shuffle and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import materialize


def _star(pairs: DataFrame) -> DataFrame:
    """Pairs ``u, v`` with the smallest of ``u`` and all its ``v`` as ``m``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a, b``, no NULLs).

    ``component`` is the smallest node that links reach.  No links give an
    empty table; repeated links and links from a node to itself change nothing.
    """
    links = materialize(links.select("a", "b"))
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (_star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        small = _star(large)
        edges = materialize(
            small.select("u", F.col("m").alias("v"))
            .union(small.where("v <> m").select("v", "m")).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = links.select("a").union(links.select("b")).distinct()
    return alone.join(stars, alone["a"] == stars["node"], "left").select(
        F.col("a").alias("node"), F.coalesce("component", "a").alias("component"))
