"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; root is the smallest node
    that can be reached from it.

    Links are re-hung on ever smaller neighbours until nothing moves, which
    takes a number of passes that grows with the logarithm of a component's
    length. A pass is two joins on the node, so a node with very many links is
    a skewed join key that Spark splits, never a group held by one task. The
    joins are merge joins, so that no part of the graph is gathered in the driver
    to be broadcast. No links, or NULL ends: an empty result.
    """
    hung = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "component-links")
    state = _state(hung)
    while True:
        hung = stored(_to_smallest_below(_to_smallest_around(hung)), "component-links")
        before, state = state, _state(hung)
        if state == before:
            return hung.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                hung.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _to_smallest_around(hung: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = hung.union(hung.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smallest_below(hung: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = hung.groupBy("a").agg(F.min("b").alias("least"))
    below = hung.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return below.union(least.select("a", F.col("least").alias("b"))).distinct()


def _state(hung: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(hung.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
