"""Connected components of a stored table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.stored import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the least of its neighbours and itself instead."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _between_smaller(links: DataFrame) -> DataFrame:
    """Each node's smaller neighbours and itself, linked to the least of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node it is linked to, for every node with a link.

    ``links`` has two columns of one type; order, repeats and links to oneself
    don't matter, rows with a null are left out. Links move towards the least
    node of their component until none changes, which takes a number of steps
    that grows with the logarithm of its size; each step is written out, so a
    lost executor costs one step.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
    now = stored(ends.where("x is not null and y is not null and x <> y").select("a", "b").distinct(), "links")
    mark = None
    while True:
        moved = _between_smaller(_towards_least(now)).distinct()
        now = stored(moved, "links")
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
