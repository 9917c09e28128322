"""Connected components of a link table, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns id and component.

    `links` has columns a and b, in any order and repeated at will. Every round points each id at the
    smallest id among its neighbours and theirs in turn, alternating between larger and smaller
    neighbours, so that even long chains take few rounds. Each round is written before the next.
    """
    edges = stored(directed(links.select("a", "b")), "links")
    while True:
        starred = small_star(large_star(edges))
        after = stored(starred, "links")
        if not changed(edges, after):
            return members(after)
        edges = after


def directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of an id at the smallest id among the id and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Point an id's smaller neighbours, and the id itself, at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    near = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def changed(before: DataFrame, after: DataFrame) -> bool:
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return digest(before) != digest(after)


def members(stars: DataFrame) -> DataFrame:
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
