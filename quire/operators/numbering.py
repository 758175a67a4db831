"""Row numbering in a total order without funnelling rows through one task.

``row_number()`` over a window with no partition key runs in a single task, and a
window partitioned by a hot key puts that key's rows in one task too. Here rows are
range-partitioned on the ordering, so a large group spreads over many partitions; each
partition is sorted locally and materialised (range bounds are sampled, so they must be
fixed before positions are derived), and a row's position is its local offset plus the
number of earlier rows of its group in earlier partitions. Only per-(partition, group)
counts move between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialise

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row in partition


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "i",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group in ``order_by``.

    ``order_by`` must make the order unique within a group; positions then do not depend
    on how the input was partitioned.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(partition_by)
    keys = [F.col(c) if isinstance(c, str) else c for c in list(group) + list(order_by)]
    ordered = materialise(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    mono = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", mono.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # one row per (partition, group): where the group starts in the partition and its size
    firsts = tagged.groupBy("_pid", *group).agg(F.min("_local").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    of = [f"_of{k}" for k in range(len(group))]
    offsets = firsts.select(
        F.col("_pid").alias("_in"),
        *(F.col(c).alias(o) for c, o in zip(group, of, strict=True)),
        "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
    )
    # null keys are a group too
    same = F.col("_pid") == F.col("_in")
    for c, o in zip(group, of, strict=True):
        same &= F.col(c).eqNullSafe(F.col(o))
    out = tagged.join(offsets, same, "inner")
    return out.withColumn(name, (F.col("_local") - F.col("_first") + F.col("_before")).cast("bigint")).drop(
        "_pid", "_local", "_in", *of, "_first", "_before"
    )


def dense_ids(values: DataFrame, column: str, name: str = "id", start: int = 0) -> DataFrame:
    """Number the distinct values of ``column`` in code point order from ``start``.

    Spark orders strings by their UTF-8 bytes, which is code point order.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    out = number_rows(distinct, [column], name=name)
    return out.select(column, (F.col(name) + F.lit(start)).cast("int").alias(name))


def check_ratio(ratio: int) -> None:
    """Train rows per test row must be an integer from 1 to 99."""
    if not isinstance(ratio, int) or isinstance(ratio, bool) or not 1 <= ratio <= 99:
        raise ValueError(f"ratio must be an integer from 1 to 99, got {ratio!r}")


def systematic_split(df: DataFrame, position: str = "i", ratio: int = 9, name: str = "split") -> DataFrame:
    """Row ``i`` goes to test when ``i mod (ratio + 1) = 0``, otherwise to train."""
    check_ratio(ratio)
    return df.withColumn(
        name, F.when(F.pmod(F.col(position), F.lit(ratio + 1)) == 0, F.lit("test")).otherwise(F.lit("train"))
    )
