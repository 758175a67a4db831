"""Dropping rows that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import tasks_for


def drop_copies(df: DataFrame, keys: Sequence[str], size: Column) -> DataFrame:
    """Keep one row per key for a table whose rows equal in ``keys`` are copies.

    Rows are dealt by key into tasks of bounded ``size`` (bytes of a row) and compared there.
    Joining wide rows with a list of repeated keys would sort them in partitions merged by their
    compressed size, which hold many times as much. Rows with a null key are not copies; all stay.
    """
    keys = list(keys)
    own = F.when(reduce(or_, [F.col(k).isNull() for k in keys]), F.monotonically_increasing_id())
    dealt = df.repartition(tasks_for(df, size), *keys)
    return dealt.withColumn("_own", own).dropDuplicates([*keys, "_own"]).drop("_own")
