"""Round trips, agreement with MLlib, and plan shape."""

from __future__ import annotations

import math
import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.operators import bayes as nb
from quire.operators import index as ix
from quire.operators import recommend as rc

words = st.text(alphabet="abcxyzé", min_size=1, max_size=6)
bags = st.dictionaries(words, st.integers(min_value=1, max_value=4), max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(bags, min_size=1, max_size=5))
def test_expanding_then_recounting_restores_bags(spark, docs):
    rows = [(i, sorted(b.items())) for i, b in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc int, terms array<struct<term:string,count:bigint>>")
    for r in df.select("doc", ix.expand_bag(F.col("terms")).alias("s")).collect():
        assert Counter(r.s.split(" ")) == Counter(docs[r.doc]) if docs[r.doc] else r.s == ""


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(words, st.sampled_from(["d1", "d2", "d3"]), st.integers(1, 5)), min_size=1, max_size=30))
def test_inverting_twice_restores_postings(spark, postings):
    long = spark.createDataFrame(postings, "term string, doc string, count long")
    once = ix.inverted_index(long)
    twice = ix.inverted_index(ix.flatten_postings(once))
    def norm(df):
        return sorted((r.term, [(p.doc, p["count"]) for p in r.postings]) for r in df.collect())

    assert norm(once) == norm(twice)
    assert sorted(ix.flatten_postings(once).collect()) == sorted(long.collect())


def test_weights_equal_mllib_theta(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    entries = [("p", "x", 4), ("p", "y", 1), ("q", "y", 2), ("q", "z", 5), ("r", "x", 1)]
    terms = {"x": 0, "y": 1, "z": 2}
    labels = {"p": 0.0, "q": 1.0, "r": 2.0}
    df = spark.createDataFrame(entries, "label string, term string, count long")
    vocab = spark.createDataFrame([(t, i + 1) for t, i in terms.items()], "term string, term_id int")
    ours = {(r.label, r.term): r.weight for r in nb.train(df, df.select("label"), vocab).weights.collect()}
    per_label = {}
    for label, term, count in entries:
        per_label.setdefault(label, {})[terms[term]] = float(count)
    train = spark.createDataFrame(
        [(labels[lab], Vectors.sparse(3, sorted(v.items()))) for lab, v in per_label.items()], ["label", "features"]
    )
    theta = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train).theta.toArray()
    for (label, term), w in ours.items():
        assert math.isclose(w, theta[int(labels[label])][terms[term]], rel_tol=1e-9)


def test_predictions_are_dot_products(spark):
    rows = [(str(u), str(p), float(1 + (u + 2 * p) % 5)) for u in range(12) for p in range(9) if (u * p) % 4 != 1]
    df = spark.createDataFrame(rows, "user string, product string, rating double")
    ids = rc.id_maps(df)
    enc = rc.encode(df, ids, keep=())
    model = rc.train_als(enc, ids)
    factors = {(r.kind, r.id): r.features for r in model.factors().collect()}
    for r in model.predict_pairs(rc.distinct_pairs(enc)).collect():
        dot = sum(a * b for a, b in zip(factors[("user", r.user_id)], factors[("product", r.product_id)]))
        assert math.isclose(r.prediction, dot, rel_tol=1e-4, abs_tol=1e-4)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indexing_and_scoring_plans_stay_in_the_jvm(spark, data_root):
    from quire.plans import classification, indexing

    tables = os.path.join(data_root, "sf0.01")
    for df in (indexing.page_term_counts(spark, tables), classification.nb_document_scores(spark, tables)):
        plan = _plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
            assert python_node not in plan
        # A single-partition exchange may only gather partial aggregates of global totals
        # or the numbering's per-partition counts (one row per task), never data rows.
        lines = plan.split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                nxt = lines[i + 1]
                assert "Aggregate(keys=[]" in nxt or "Aggregate(keys=[_pid" in nxt, nxt
