"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang each node's smaller neighbours, and the node itself, on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node in its neighbourhood."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node but the smallest ones.

    ``links`` has two columns of comparable ids.  Rounds of two steps shorten all paths until
    each node hangs on its component's smallest; every round starts from a written table.
    """
    a, b = links.columns
    now = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "components")
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = state
        now = written(_to_smallest(_larger_to_smallest(now)), "components")
