"""Naive Bayes weights, sparse scoring, ranking and accuracy."""

from __future__ import annotations

import math

from quire.operators import bayes as nb

DOC = ["doc"]


def _model(spark):
    entries = spark.createDataFrame([("p", "x", 4), ("p", "y", 1), ("q", "y", 2)], "label string, term string, count long")
    vocab = spark.createDataFrame([("x", 1), ("y", 2)], "term string, term_id int")
    return nb.train(entries, entries.select("label"), vocab, alpha=1.0)


def test_weights(spark):
    w = {(r.label, r.term): r.weight for r in _model(spark).weights.collect()}
    assert math.isclose(w[("p", "x")], math.log(5 / 7))
    assert math.isclose(w[("q", "y")], math.log(3 / 4))
    assert ("q", "x") not in w


def test_scores_include_labels_sharing_no_term(spark):
    docs = spark.createDataFrame([("d",), ("empty",)], "doc string")
    entries = spark.createDataFrame([("d", "x", 1), ("d", "unseen", 9)], "doc string, term string, count long")
    s = {(r.doc, r.label): r.score for r in nb.score(_model(spark), entries, docs, DOC).collect()}
    assert math.isclose(s[("d", "p")], math.log(5 / 7))
    assert math.isclose(s[("d", "q")], math.log(1 / 4))
    assert s[("empty", "p")] == 0.0 and s[("empty", "q")] == 0.0


def test_scores_equal_dense_formula(spark):
    docs = spark.createDataFrame([("d",)], "doc string")
    entries = spark.createDataFrame([("d", "x", 2), ("d", "y", 3)], "doc string, term string, count long")
    s = {r.label: r.score for r in nb.score(_model(spark), entries, docs, DOC).collect()}
    assert math.isclose(s["p"], 2 * math.log(5 / 7) + 3 * math.log(2 / 7))
    assert math.isclose(s["q"], 2 * math.log(1 / 4) + 3 * math.log(3 / 4))


def test_top_k_hits_and_accuracy(spark):
    scores = spark.createDataFrame(
        [("d", "a", -1.0), ("d", "b", -2.0), ("d", "c", -3.0), ("d", "d", -4.0)], "doc string, label string, score double"
    )
    truth = spark.createDataFrame([("d", "c")], "doc string, label string")
    top3 = nb.rank_labels(scores, DOC, 3)
    assert [r.label for r in top3.orderBy("rank").collect()] == ["a", "b", "c"]
    assert nb.top_k_hits(top3, truth, DOC).first().hit is True
    assert nb.top_k_hits(nb.rank_labels(scores, DOC, 1), truth, DOC).first().hit is False
    acc = nb.accuracy(nb.top_k_hits(top3, truth, DOC)).first()
    assert (acc.total, acc.hits, acc.misses, acc.accuracy) == (1, 1, 0, 1.0)


def test_ties_break_by_label_after_rounding(spark):
    scores = spark.createDataFrame([("d", "b", -1.0), ("d", "a", -1.0 - 1e-12)], "doc string, label string, score double")
    assert nb.rank_labels(scores, DOC, 1).first().label == "a"


def test_accuracy_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "doc string, label string, hit boolean")
    row = nb.accuracy(empty).first()
    assert (row.total, row.hits, row.accuracy) == (0, 0, None)


def test_label_confusion_counts_every_test_row_once(spark, data_root):
    import os

    from quire.plans import classification as cl

    tables = os.path.join(data_root, "sf0.1")
    confusion = cl.label_confusion(spark, tables).collect()
    split = cl._split(spark, tables)
    assert sum(r.rows for r in confusion) == split.test_rows().count()
    top1 = {(r.dump_file, r.byte_offset): r.label for r in cl.top_label_ranking(spark, tables, k=1).collect()}
    truth = {(r.dump_file, r.byte_offset): r.label for r in split.test_rows().collect()}
    from collections import Counter

    expected = Counter((truth[k], top1[k]) for k in truth)
    assert {(r.label, r.predicted): r.rows for r in confusion} == dict(expected)
