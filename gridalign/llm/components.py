"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates large-star and small-star steps, each of which hangs a node's neighbours below the
    smallest one. The number of rounds grows with the logarithm of the graph's size. Every round is
    a written table in the shared folder, so a lost executor costs one round at most. Links may
    repeat or point to themselves; a node linked only to itself is its own component.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    alone = pairs.filter("high = low").select(F.col("low").alias("node"), F.col("low").alias("component"))
    pairs = write_table(pairs.filter("high <> low").distinct(), f"{folder}/links")
    turn = 0
    while not _is_star_forest(pairs):
        pairs = write_table(_small_star(_large_star(pairs)), f"{folder}/round-{turn}")
        turn += 1
    ends = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    stars = ends.unionByName(roots)
    return stars.unionByName(alone.distinct().join(stars.select("node"), "node", "left_anti"))


def _is_star_forest(pairs: DataFrame) -> bool:
    """Whether every high node has one link, and no low node hangs below another."""
    sides = F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")), F.struct(F.col("low").alias("node"), F.lit(0).alias("up"))))
    nodes = pairs.select(sides.alias("side")).groupBy("side.node").agg(F.sum("side.up").alias("ups"), F.min("side.up").alias("least"))
    return nodes.filter("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest in its neighbourhood."""
    both = pairs.select("high", "low").unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    joined = both.join(least, "high").filter(F.col("low") > F.col("high"))
    return joined.select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").filter(F.col("low") > F.col("least"))
    moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
