"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.llm.storage import written


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return written(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_least_neighbour(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Join every smaller neighbour of a node, and the node, to the smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = down.join(_least_neighbour(down), "a")
    return (near.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(near.select("a", F.col("m").alias("b"))).where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two bigint columns a, b).

    The component is named by its smallest node.  Alternating star
    contractions keep one row per edge, whatever the size of a component,
    and end when the edges form stars around the smallest nodes.
    """
    stars = written(edges.where("a != b").distinct(), "edges")
    mark = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or not found[0]:
            break
        mark = tuple(found)
        stars = written(_small_star(_large_star(stars)), "edges")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
