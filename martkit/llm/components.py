"""Connected components of an undirected graph, held in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import storage_root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another node: columns id and root, where root is
    the component's smallest id.

    ``links`` has two long columns; order, repeats, self links and NULLs don't matter. Alternating
    star steps hang all neighbours of a node below the smallest one; the number of steps grows with
    the logarithm of a component's length, and a node with very many links is only ever summed and
    joined, never collected. Each step is checkpointed to the shared folder."""
    storage_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = (links.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("high", "low"))
        lowest = both.groupBy("low").agg(F.least(F.col("low"), F.min("high")).alias("root"))
        edges = (both.where("high > low").join(lowest, "low")
                 .select(F.col("root").alias("low"), "high").where("low < high").distinct())
        lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
        hung = edges.join(lowest, "high")
        edges = (hung.select(F.col("root").alias("low"), F.col("low").alias("high"))
                 .union(hung.select("root", "high")).where("low < high").distinct().checkpoint())
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    """A summary that changes when the links do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
