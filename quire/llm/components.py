"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialise


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it can see."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("m").alias("a"), F.col("v").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), F.col("u").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node reached.

    Alternates the large-star and small-star steps until the links no longer change, which takes
    about log-many passes for any shape of component. Links stay distributed; each pass ends in a
    reliable checkpoint, so lineage stays short and a lost executor costs one pass at most.
    """
    links = materialise(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    state = None
    while True:
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        seen = tuple(links.agg(F.count("*"), digest).first())
        if seen == state or not seen[0]:
            break
        state = seen
        links = materialise(_small_star(_large_star(links).distinct()).distinct())
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select("a", "a").distinct()
    ).toDF("node", "root")
