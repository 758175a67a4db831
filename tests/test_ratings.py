"""Review and rating parsing, frequent-product filter and pair error."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import recommend as rc
from quire.sources import reviews as rv

# Review blocks invented for the test.
GOOD = "product/productId\tP1\nproduct/title\tT\nproduct/price\t1.00\nreview/userId\tU1\nreview/profileName\tN\nreview/helpfulness\t1/2\nreview/score\t4.0\nreview/time\t1388549252"
SHIFTED = "product/productId\tP2\nproduct/title\tT\nreview/userId\tU2\nreview/profileName\tN\nreview/helpfulness\t1/2\nreview/score\t4.0\nreview/time\t1388549252"
CRLF = GOOD.replace("\n", "\r\n").replace("P1", "P3")


def test_review_blocks_reasons(spark):
    rows = [(1, GOOD), (2, SHIFTED), (3, CRLF), (4, None), (5, "a\tb\nc"), (6, GOOD.replace("4.0", "n/a")),
            (7, GOOD.replace("U1", "")), (8, GOOD.replace("review/userId\t", "review/userId: "))]
    df = spark.createDataFrame(rows, "block_id long, block string")
    got = {r.block_id: (r.reason, r.product, r.user, r.rating) for r in rv.parse_review_blocks(df).collect()}
    assert got[1] == (None, "P1", "U1", 4.0)
    assert got[2][0] == "shifted" and got[2][3] == 1388549252.0 and got[2][2] == "N"
    assert got[3] == (None, "P3", "U1", 4.0)
    assert got[4][0] == "null" and got[5][0] == "short" and got[6][0] == "bad_rating"
    assert got[7][0] == "empty_value" and got[8][0] == "no_tab"


def test_rating_lines(spark):
    lines = [(1, "P1,U1,5.0"), (2, "(P2,(U2,4.5))"), (3, "product,user,rating"), (4, ""), (5, None), (6, "P,U"),
             (7, "P, U ,-1.0,1388549252"), (8, ",U,1.0"), (9, "P,U,NaN"), (10, "P,U, 3 ")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = {r.line_id: (r.reason, r.product, r.user, r.rating) for r in rv.parse_rating_lines(df).collect()}
    assert got[1] == (None, "P1", "U1", 5.0) and got[2] == (None, "P2", "U2", 4.5)
    assert got[3][0] == "bad_rating" and got[4][0] == "fields" and got[5][0] == "null" and got[6][0] == "fields"
    assert got[7] == (None, "P", " U ", -1.0)
    assert got[8][0] == "empty_key" and got[9][0] == "bad_rating" and got[10][3] == 3.0


def test_rating_line_round_trip(spark):
    df = spark.createDataFrame([(1, "P", "U", 5.0), (2, "Q", "V", 4.5), (3, "R", "W", -1.0)], "line_id long, product string, user string, rating double")
    for style in ("nested", "flat"):
        lines = df.select("line_id", rv.rating_line(F.col("product"), F.col("user"), F.col("rating"), style).alias("line"))
        back = rv.parse_rating_lines(lines).select("line_id", "product", "user", "rating")
        assert sorted(back.collect()) == sorted(df.collect())
    assert df.select(rv.rating_line(F.col("product"), F.col("user"), F.col("rating")).alias("l")).first().l == "(P,(U,5.0))"


def test_keep_frequent_products_counts_rows(spark):
    df = spark.createDataFrame([("P1", "U", 1.0), ("P1", "U", 2.0), ("P2", "U", 3.0)], "product string, user string, rating double")
    kept = rc.keep_frequent_keys(df, "product", 2).collect()
    assert sorted(r.rating for r in kept) == [1.0, 2.0]


def test_pair_error_uses_one_prediction_per_pair(spark):
    enc = spark.createDataFrame([(0, 0, 5.0), (0, 0, 3.0), (1, 1, 2.0)], "user_id int, product_id int, rating double")
    preds = spark.createDataFrame([(0, 0, 4.0), (1, 1, 2.0)], "user_id int, product_id int, prediction double")
    row = rc.pair_error(enc, preds).first()
    assert (row.ratings, row.pairs, row.users, row.products) == (3, 2, 2, 2)
    assert abs(row.mse - 2 / 3) < 1e-12


def test_als_model_fits_and_reloads(spark, scratch):
    rows = [(u, p, float(1 + (u * 3 + p) % 5)) for u in range(30) for p in range(20) if (u + p) % 3]
    df = spark.createDataFrame(rows, "user string, product string, rating double").select(
        F.col("user").cast("string").alias("user"), F.col("product").cast("string").alias("product"), "rating"
    )
    ids = rc.id_maps(df)
    enc = rc.encode(df, ids, keep=())
    model = rc.train_als(enc, ids)
    model.save(scratch + "/m")
    loaded = rc.FactorModel.load(spark, scratch + "/m")
    pairs = rc.distinct_pairs(enc)
    a = {(r.user_id, r.product_id): r.prediction for r in model.predict_pairs(pairs).collect()}
    b = {(r.user_id, r.product_id): r.prediction for r in loaded.predict_pairs(pairs).collect()}
    assert a == b
    var = df.agg(F.var_pop("rating")).first()[0]
    assert rc.pair_error(enc, loaded.predict_pairs(pairs)).first().mse < var
    factors = model.factors()
    assert factors.count() == 50 and all(len(r.features) == 10 for r in factors.collect())


def test_skew_join_equals_plain_join(spark):
    from quire.operators.skew import skew_join

    big = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(50)] + [("none", 1)], "k string, v long")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(50)], "k string, w string")
    for how in ("inner", "left_semi"):
        a = sorted(skew_join(big, small, ["k"], how, fraction=0.1).collect())
        b = sorted(big.join(small, ["k"], how).collect())
        assert a == b
        dealt = skew_join(big, small, ["k"], how, fraction=0.1, tasks=7)
        assert sorted(dealt.collect()) == b
        assert dealt.rdd.getNumPartitions() >= 7  # not merged by size


def test_only_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("a\tU\r\r", "(P,(U,1.0))\r")], "block string, line string")
    assert df.select(rv._strip_cr(F.col("block")).alias("s")).first().s == "a\tU\r"
    assert rv.parse_rating_lines(df).first().reason is not None


def test_ratings_are_written_without_exponent(spark):
    cases = {1388534400.0: "1388534400.0", 0.0005: "0.0005", 4.5: "4.5", -12345678.9: "-12345678.9", 1e10: "10000000000.0"}
    df = spark.createDataFrame([(c,) for c in cases], "r double")
    assert {r.r: r.s for r in df.select("r", rv.format_rating(F.col("r")).alias("s")).collect()} == cases


def test_extreme_values_of_one_user_leave_other_predictions_alone(spark):
    # Ratings invented for the test: users like odd or even products, and one user has Unix times.
    rows = [(u, p, 5.0 if (u + p) % 2 else 1.0) for u in range(20) for p in range(12)]
    rows += [(99, p, 1388534400.0 + p) for p in range(12)]
    encoded = spark.createDataFrame(rows, "user_id int, product_id int, rating double")
    model = rc.train_als(encoded, encoded.select(F.lit("user").alias("kind")))
    assert [r.user_id for r in model.scales.collect()] == [99]
    ordinary = encoded.where("user_id < 99")
    error = rc.pair_error(ordinary, model.predict_pairs(rc.distinct_pairs(ordinary))).first().mse
    assert error < 0.4  # their variance is 4


def test_distinct_reviewers_are_close_for_small_products(spark):
    from quire.plans.sketches import distinct_reviewers

    reviews = spark.range(45_000).select(
        (F.col("id") % 3000).cast("string").alias("product"), F.sha1(F.col("id").cast("string").cast("binary")).alias("user")
    )
    assert distinct_reviewers(reviews).where("abs(reviewers - 15) > 0.75").count() == 0


def test_keyed_values_start_after_line_feeds_only(spark):
    df = spark.createDataFrame([("review/text\ta\rreview/time\t1\u2028review/time\t2\nreview/time\t3\r",)], "block string")
    assert df.select(rv.keyed_value(F.col("block"), "review/time").alias("t")).first().t == "3"
