"""Misra-Gries heavy hitters against exact totals."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quire.plans.sketches import heavy_hitters, misra_gries


def test_estimates_within_bound_and_heavy_terms_found(spark):
    rng = random.Random(11)
    rows = [("hot", 1)] * 3000 + [("warm", 2)] * 400 + [(f"t{rng.randint(0, 5000)}", rng.randint(1, 3)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "term string, count long").repartition(6)
    exact = {r.term: r.n for r in df.groupBy("term").agg(F.sum("count").alias("n")).collect()}
    total = sum(exact.values())
    k = 100
    est = {r.term: r.estimate for r in misra_gries(df, "term", "count", k).collect() if r.term is not None}
    for term, e in est.items():
        assert exact[term] - total / (k + 1) - 1e-9 <= e <= exact[term]
    assert est["hot"] >= exact["hot"] - total / (k + 1)
    assert "warm" in est


def test_heavy_hitters_report_exactly_the_heavy_band(spark):
    rows = [("a", 100)] * 10 + [("b", 1)] * 5 + [(f"r{i}", 1) for i in range(600)]
    df = spark.createDataFrame(rows, "term string, count long").repartition(4)
    got = {r.term: r.total for r in heavy_hitters(df, "term", "count", support=0.05, error=0.01).collect()}
    assert set(got) == {"a"} and got["a"] <= 1000
