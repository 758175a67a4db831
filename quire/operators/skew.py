"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: Sequence[str], fraction: float = 0.01) -> DataFrame:
    """Keys holding at least ``fraction`` of the rows; there are at most ``1 / fraction``.

    Counting aggregates map-side, so only one partial count per key and task moves.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    total = df.agg(F.count("*").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("_n") >= F.col("_total") * F.lit(fraction)).select(*keys)


def skew_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", fraction: float = 0.01, tasks: int | None = None
) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` kept off the shuffle.

    Rows of ``big`` whose key holds at least ``fraction`` of its rows join a broadcast of
    the rows of ``small`` matching those at most ``1 / fraction`` keys (one row each for a
    lookup table, one per label for model weights); all other rows take an ordinary
    shuffle join, which no hot key can unbalance. ``how`` is ``inner`` or ``left_semi``.

    ``tasks`` fixes the number of tasks of that shuffle join. Without it Spark merges partitions by their
    compressed size, so a task may hold many times as much once it sorts them.
    """
    keys = list(keys)
    if how not in ("inner", "left_semi"):
        raise ValueError(f"how must be 'inner' or 'left_semi', got {how!r}")
    hot = F.broadcast(hot_keys(big, keys, fraction))
    big_hot = big.join(hot, keys, "left_semi")
    big_cold = big.join(hot, keys, "left_anti")
    small_hot = F.broadcast(small.join(hot, keys, "left_semi"))
    if tasks:
        big_cold, small = big_cold.repartition(tasks, *keys), small.repartition(tasks, *keys)
    return big_hot.join(small_hot, keys, how).unionByName(big_cold.join(small, keys, how))
