"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for all nodes in ``links``.

    ``links`` has ``a`` and ``b``, in any direction, repeats and self-links allowed;
    rows with a null end link nothing.  Alternates the large-star and small-star steps, which
    reach stars around the smallest nodes after few passes whatever the shape.  A node
    with very many links only ever meets its own minimum, so its join can be split.
    """
    edges = stored(_downwards(links), "links")
    while not _are_stars(edges):
        step = stored(_small_star(_large_star(edges)), "links")
        discard(edges)
        edges = step
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _downwards(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which itself has none."""
    highs = edges.groupBy("high").count()
    return (highs.where("count > 1").select("high")
            .union(edges.select("low").join(highs, F.col("low") == F.col("high"), "left_semi"))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    lowest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
    return (edges.join(lowest, "low", "left")
            .select("high", F.coalesce("lowest", "low").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "high").where("low <> lowest").select(
        F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.select("high", F.col("lowest").alias("low"))).distinct()
