"""Recommendations against all predictions, and the choice of a setting on held-out ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import recommend as rc


@pytest.fixture(scope="module")
def ratings(spark):
    """Invented ratings: 40 users, 30 products, each user likes odd or even products."""
    rng = random.Random(2)
    rows = [(f"u{u:02}", f"p{p:02}", 5.0 if (u + p) % 2 else 1.0) for u in range(40) for p in range(30) if rng.random() < 0.5]
    rows += [("everything", f"p{p:02}", 3.0) for p in range(30)] + rows[:20]
    return spark.createDataFrame(rows, "user string, product string, rating double").checkpoint()


@pytest.mark.parametrize(("k", "block"), [(5, 7), (5, 100), (40, 7)])
def test_recommends_the_best_unrated_products(ratings, k, block):
    ids = rc.id_maps(ratings)
    encoded = rc.encode(ratings, ids, keep=()).checkpoint()
    model = rc.train_als(encoded, ids, max_iter=3)
    factors = {(r.kind, r.id): np.array(r.features, float) for r in model.factors().collect()}
    rated = {(r.user_id, r.product_id) for r in encoded.collect()}
    want = []
    for user in sorted(i for kind, i in factors if kind == "user"):
        scores = [(-float(factors["user", user] @ f), i) for (kind, i), f in factors.items() if kind == "product" and (user, i) not in rated]
        want += [(user, rank, product) for rank, (_, product) in enumerate(sorted(scores)[:k], 1)]
    got = model.recommend(encoded, k, block).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.rank, r.product_id) for r in got] == want


def test_equal_predictions_are_ranked_by_product():
    import pyarrow as pa

    rows = [(0, None, [1.0])] + [(None, p, [2.0 if p == 6 else 1.0]) for p in (5, 3, 6, 1, 4)] + [(0, 1, None)]
    columns = zip(("user_id", "product_id", "features"), zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.list_(pa.float32())), strict=True)
    best = rc._best_of_block(3)(pa.table({name: pa.array(values, kind) for name, values, kind in columns}))
    assert sorted(best.column("product_id").to_pylist()) == [3, 4, 6]


def test_search_in_small_steps_finds_the_best_of_all_products():
    import pyarrow as pa

    # invented factors: 9 users, 60 products of very different lengths, every third pair rated
    rng = np.random.default_rng(3)
    users = rng.normal(size=(9, 4)).astype(np.float32)
    products = (rng.normal(size=(60, 4)) * rng.exponential(size=(60, 1))).astype(np.float32)
    rated = [(u, p) for u in range(9) for p in range(60) if (u + p) % 3 == 0]
    rows = [(u, None, f.tolist()) for u, f in enumerate(users)] + [(None, p, f.tolist()) for p, f in enumerate(products)]
    columns = zip(("user_id", "product_id", "features"), zip(*rows, *((*pair, None) for pair in rated), strict=True), (pa.int32(), pa.int32(), pa.list_(pa.float32())), strict=True)
    got = rc._best_of_block(5, users_at_once=4, products_at_once=7)(pa.table({name: pa.array(values, kind) for name, values, kind in columns}))
    scores = users.astype(float) @ products.astype(float).T
    scores[tuple(np.transpose(rated))] = -np.inf
    want = {(u, int(p)) for u in range(9) for p in np.argsort(-scores[u])[:5]}
    assert got.num_rows == len(want)
    assert set(zip(got["user_id"].to_pylist(), got["product_id"].to_pylist(), strict=True)) == want
    np.testing.assert_allclose(got["prediction"], scores[got["user_id"], got["product_id"]])


def test_every_tenth_pair_is_held_out_with_all_its_rows(ratings):
    split = rc.hold_out_pairs(ratings)
    assert split.count() == ratings.count()
    pairs = sorted({(r.user, r.product) for r in ratings.collect()})
    assert {(r.user, r.product) for r in split.where("test").collect()} == set(pairs[::10])


def test_settings_are_compared_on_the_same_rows(spark, ratings):
    cold = spark.createDataFrame([("new", "p01", 5.0, True), ("u01", "new", 5.0, True)], "user string, product string, rating double, test boolean")
    split = rc.hold_out_pairs(ratings).select("user", "product", "rating", "test").union(cold)
    ids = rc.id_maps(split)
    encoded = rc.encode(split, ids, keep=("test",)).checkpoint()
    got = rc.compare_regularisations(encoded, ids, (10.0, 0.1)).collect()
    assert [r.regularisation for r in got] == [0.1, 10.0] and [r.chosen for r in got] == [True, False]
    assert {(r.train, r.scored, r.cold) for r in got} == {(split.where("not test").count(), split.where("test").count() - 2, 2)}
    assert got[0].mse < got[0].baseline_mse < 5


def test_without_held_out_ratings_the_smallest_setting_is_chosen(ratings):
    ids = rc.id_maps(ratings)
    encoded = rc.encode(ratings.withColumn("test", F.lit(False)), ids, keep=("test",))
    got = rc.compare_regularisations(encoded, ids, (1.0, 0.1)).collect()
    assert [(r.regularisation, r.mse, r.baseline_mse, r.chosen) for r in got] == [(0.1, None, None, True), (1.0, None, None, False)]
