"""File readers: numbered lines, label files, rating files, index files, vector export."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.operators import features as ft
from quire.operators import index as ix
from quire.sources import reviews as rv
from quire.sources.lists import read_numbered_lines, read_word_list


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_numbered_lines_follow_file_order_across_splits(spark, scratch):
    _write(scratch + "/n", "a.txt", "".join(f"line {i}\n" for i in range(500)))
    _write(scratch + "/n", "b.txt", "".join(f"more {i}\n" for i in range(10)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_numbered_lines(spark, scratch + "/n").orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in rows] == [f"line {i}" for i in range(500)] + [f"more {i}" for i in range(10)]
    assert [r.line_no for r in rows] == list(range(1, 511))


def test_label_file_last_line_wins(spark, scratch):
    # Label lines invented for the test.
    _write(scratch + "/l", "p.txt", "A : poet,actor\nB:cook\n# comment\n\nA : Judge\n")
    people = spark.createDataFrame([("A",), ("B",)], "value string")
    primary = {r.name: r.label for r in ft.primary_labels(ft.read_label_file(spark, scratch + "/l"), people).collect()}
    assert primary == {"A": "Judge"}


def test_rating_file_reader(spark, scratch):
    _write(scratch + "/r", "r.txt", "product,user,rating\nP1,U1,5.0\n(P2,(U2,4.5))\n\nP3,U3\n")
    rows = [(r.line_id, r.product, r.rating, r.reason) for r in rv.read_rating_lines(spark, scratch + "/r").orderBy("line_id").collect()]
    assert rows == [(1, "product", None, "bad_rating"), (2, "P1", 5.0, None), (3, "P2", 4.5, None), (4, "", None, "fields"), (5, "P3", None, "fields")]


def test_word_list_keeps_exact_lines(spark, scratch):
    _write(scratch + "/w", "w.txt", "The\nand \nthe\n\nthe\n\tx\n")
    assert sorted(r.value for r in read_word_list(spark, scratch + "/w").collect()) == ["", "\tx", "The", "and ", "the"]


def test_count_index_file_round_trip(spark, scratch):
    bags = spark.createDataFrame([(" T ", [("a", 2), ("b", 1)]), ("E", [])], "title string, terms array<struct<term:string,count:bigint>>")
    bags.select(ix.format_index_line(F.col("title"), F.col("terms")).alias("value")).write.text(scratch + "/idx")
    got = {r.key: [(e.value, e["count"]) for e in r.entries] for r in ix.read_count_index(spark, scratch + "/idx", "tab").collect()}
    assert got == {" T ": [("a", 2), ("b", 1)], "E": []}
    brk = {r.key for r in ix.read_count_index(spark, scratch + "/idx", "bracket").collect()}
    assert brk == {"T"}


def test_vectors_export_to_mllib(spark):
    df = spark.createDataFrame([("d", 5, [1, 3], [2.0, 1.0])], "doc string, size int, indices array<int>, values array<double>")
    v = ft.to_ml_vectors(df).first().features
    assert v.size == 5 and list(v.indices) == [1, 3] and list(v.values) == [2.0, 1.0]
