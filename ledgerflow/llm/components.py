"""Connected components of a graph given as pairs of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node it is connected to) for
    every node of ``links`` (columns ``a``, ``b``) that is not itself a root.

    Alternates large-star and small-star steps: each hangs a node's neighbours
    on its smallest neighbour, so paths shorten geometrically and the number of
    links never grows.  Ends when a round changes nothing.
    """
    stars = stage(_downwards(links), "links")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        stars = stage(_small_star(_large_star(stars)), "links")


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node; no loops."""
    return links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).filter("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of a node move to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downwards(moved)


def _small_star(links: DataFrame) -> DataFrame:
    """Smaller neighbours of a node, and the node, move to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downwards(moved.unionByName(least.select("a", F.col("low").alias("b"))))
