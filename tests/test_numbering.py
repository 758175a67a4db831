"""Distributed numbering and the systematic split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators.numbering import dense_ids, number_rows, systematic_split


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("k"))
    a = {r.k: r.i for r in number_rows(df.repartition(1), ["k"]).collect()}
    b = {r.k: r.i for r in number_rows(df.repartition(13), ["k"], num_partitions=5).collect()}
    assert a == b == {k: k for k in range(1000)}


def test_positions_within_groups(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.v): r.i for r in number_rows(df, ["v"], partition_by=["g"], num_partitions=7).collect()}
    assert all(got[(g, v)] == v for g, v in got)


@pytest.mark.parametrize("ratio,tests", [(1, 43), (3, 22), (9, 9), (99, 1)])
def test_split_counts(spark, ratio, tests):
    df = spark.range(86).withColumnRenamed("id", "i")
    out = systematic_split(df, "i", ratio)
    assert out.where("split = 'test'").count() == tests
    assert out.where("split = 'train'").count() == 86 - tests


@pytest.mark.parametrize("ratio", [0, 100, -1])
def test_split_rejects_ratios_outside_range(spark, ratio):
    with pytest.raises(ValueError):
        systematic_split(spark.range(3).withColumnRenamed("id", "i"), "i", ratio)


def test_dense_ids_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("é",), ("a",), (None,)], "v string")
    assert {r.v: r.id for r in dense_ids(df, "v").collect()} == {"B": 0, "a": 1, "b": 2, "é": 3}
