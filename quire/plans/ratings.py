"""Rating jobs: review blocks and rating lines to ids, ALS factors and training error.

Each public function takes a session and the folder holding ``review_blocks`` and
``rating_lines`` and returns a DataFrame; jobs that store output also write it under a
fresh folder in the shared checkpoint location (or ``out_dir``), replacing earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import recommend as rc
from quire.session import materialise, run_dir, shared_dir, spread, table
from quire.sinks.text import write_lines
from quire.sources import reviews as rv


# -- parsed inputs ----------------------------------------------------------------------


def parsed_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review block row with its parsed fields and drop reason (null when kept)."""
    blocks = spread(table(spark, tables_dir, "review_blocks").select("block_id", "loaded_at", "block"))
    return rv.parse_review_blocks(blocks)


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review blocks parsed by line position into product, user and rating.

    Repeated block rows count each time; malformed blocks are dropped.
    """
    return rv.kept_reviews(parsed_blocks(spark, tables_dir)).select("block_id", "product", "user", "rating")


def review_time_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, how many seconds after their review time blocks arrive.

    Each percentile is the smallest lag that at least that share of the day's blocks does
    not exceed. Repeated blocks count once; blocks without a readable review time do not count.
    """
    time = F.regexp_replace(rv.keyed_value(F.col("block"), "review/time"), r"^\s+|\s+\z", "")
    seconds = F.when(time.rlike(r"^[0-9]{1,12}\z"), time.try_cast("bigint"))
    blocks = rv.kept_reviews(parsed_blocks(spark, tables_dir)).select(
        "block_id", F.to_date("loaded_at").alias("day"), (F.unix_seconds("loaded_at") - seconds).alias("lag")
    )
    once = blocks.where(F.col("lag").isNotNull()).dropDuplicates(["block_id"])
    percentiles = [
        F.expr(f"percentile_disc({p / 100}) within group (order by lag)").cast("bigint").alias(f"p{p}")
        for p in (50, 90, 95, 99)
    ]
    return once.groupBy("day").agg(
        F.count("*").alias("blocks"), F.min("lag").alias("min_lag"), *percentiles, F.max("lag").alias("max_lag")
    )


def review_block_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blocks that do not parse, or parse with keys at unexpected positions, with a reason.

    Quarantined blocks are also written apart from the parsed reviews.
    """
    bad = parsed_blocks(spark, tables_dir).where(F.col("reason").isNotNull())
    out = bad.select("block_id", "reason").distinct()
    bad.select("block_id", "loaded_at", "block", "reason").write.mode("overwrite").parquet(
        out_dir or run_dir(spark, "review_block_quarantine")
    )
    return out


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating line with its parsed fields and drop reason (null when kept)."""
    return rv.parse_rating_lines(table(spark, tables_dir, "rating_lines").select("line_id", "line"))


def rating_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines in flat or nested style parsed into product, user and rating."""
    return parsed_lines(spark, tables_dir).where(F.col("reason").isNull()).select(
        "line_id", "product", "user", "rating"
    )


def rating_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating lines the reader drops, with the reason; also written apart."""
    bad = parsed_lines(spark, tables_dir).where(F.col("reason").isNotNull())
    bad.select("line_id", "line", "reason").write.mode("overwrite").parquet(
        out_dir or run_dir(spark, "rating_line_quarantine")
    )
    return bad.select("line_id", "reason")


def rating_line_write(spark: SparkSession, tables_dir: str, style: str = "nested", out_dir: str | None = None) -> DataFrame:
    """Ratings rendered as nested or flat text lines, written replacing earlier output."""
    recs = rating_records(spark, tables_dir)
    out = materialise(recs.select("line_id", rv.rating_line(F.col("product"), F.col("user"), F.col("rating"), style).alias("line")))
    write_lines(out, "line", out_dir or run_dir(spark, "rating_line_write"))
    return out


# -- counts ---------------------------------------------------------------------------


def product_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per product."""
    return rc.count_by_key(review_records(spark, tables_dir), "product")


def reviewer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows and distinct products per reviewer."""
    return review_records(spark, tables_dir).groupBy("user").agg(
        F.count("*").alias("n"), F.count_distinct("product").alias("products")
    )


def repeated_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, product) pairs rated more than once, with their rating range."""
    return (
        rating_records(spark, tables_dir)
        .groupBy("user", "product")
        .agg(F.count("*").alias("n"), F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
        .where(F.col("n") >= 2)
    )


def product_mean_baseline_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of a per-product mean predictor, one prediction per distinct pair."""
    recs = rating_records(spark, tables_dir)
    preds = rc.product_mean_predictions(recs)
    joined = recs.join(preds, ["user", "product"], "inner")
    err = joined.agg(F.count("*").alias("ratings"), F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))
    pairs = recs.agg(F.count_distinct("user", "product").alias("pairs"))
    return err.crossJoin(pairs).select("ratings", "pairs", "mse")


# -- ids and factors -------------------------------------------------------------------


def rating_id_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based ids of every distinct user and product, in code point order."""
    return rc.id_maps(rating_records(spark, tables_dir))


def encoded_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with user and product replaced by their dense ids."""
    recs = materialise(rating_records(spark, tables_dir))
    return rc.encode(recs, rc.id_maps(recs))


def _fit(ratings: DataFrame, keep=("line_id",)):
    """Ids, encoded ratings and an ALS model.

    The parsed ratings feed the id numbering and both encoding joins, and the encoded
    ratings feed training, prediction and the error; each is written once as a reliable
    checkpoint so none of them re-parses the feed.
    """
    ratings = materialise(ratings)
    ids = rc.id_maps(ratings)
    encoded = materialise(rc.encode(ratings, ids, keep))
    model = rc.train_als(encoded, ids)
    return encoded, model


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-10 user and product factors learned by ALS from the rating lines."""
    _, model = _fit(rating_records(spark, tables_dir))
    return model.factors()


def als_pair_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prediction per distinct rated (user, product) pair."""
    encoded, model = _fit(rating_records(spark, tables_dir))
    return model.predict_pairs(rc.distinct_pairs(encoded))


def _saved_and_reloaded(spark: SparkSession, ratings: DataFrame, name: str, keep=("line_id",)):
    encoded, model = _fit(ratings, keep)
    path = run_dir(spark, name)
    model.save(path)
    loaded = rc.FactorModel.load(spark, path)
    return encoded, model, loaded


def rating_factor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode, factorise with ALS, save and reload, and report training error."""
    encoded, _, loaded = _saved_and_reloaded(spark, rating_records(spark, tables_dir), "rating_factor_model")
    preds = loaded.predict_pairs(rc.distinct_pairs(encoded))
    return rc.pair_error(encoded, preds)


def als_model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the model before saving and after reloading, by original names."""
    encoded, model, loaded = _saved_and_reloaded(spark, rating_records(spark, tables_dir), "als_model_store")
    pairs = rc.distinct_pairs(encoded)
    saved = model.predict_pairs(pairs).withColumnRenamed("prediction", "saved")
    again = loaded.predict_pairs(pairs).withColumnRenamed("prediction", "loaded")
    ids = loaded.ids
    users = ids.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("value").alias("user"))
    products = ids.where(F.col("kind") == "product").select(F.col("id").alias("product_id"), F.col("value").alias("product"))
    return (
        saved.join(again, ["user_id", "product_id"], "inner")
        .join(users, "user_id", "inner")
        .join(products, "product_id", "inner")
        .select("user", "product", "saved", "loaded")
    )


def user_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products that the saved factor model rates highest for each user, beside those they rated."""
    encoded, _, loaded = _saved_and_reloaded(spark, rating_records(spark, tables_dir), "user_recommendations")
    best = loaded.recommend(encoded, k)
    names = {
        kind: loaded.ids.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("value").alias(kind))
        for kind in ("user", "product")
    }
    named = best.join(names["user"], "user_id").join(names["product"], "product_id")
    return named.select("user", "rank", "product", "prediction")


def rating_model_selection(
    spark: SparkSession, tables_dir: str, regularisations: Sequence[float] = (0.01, 0.1, 1.0), model_dir: str | None = None
) -> DataFrame:
    """Errors of each regularisation on held-out ratings; the best one is fitted on all ratings and saved.

    The model replaces an earlier one in ``model_dir``.
    """
    ratings = materialise(rating_records(spark, tables_dir))
    ids = rc.id_maps(ratings)
    encoded = materialise(rc.encode(rc.hold_out_pairs(ratings), ids, keep=("test",)))
    compared = rc.compare_regularisations(encoded, ids, regularisations)
    chosen = compared.where("chosen").first()["regularisation"]
    if ratings.take(1):
        rc.train_als(encoded, ids, reg=chosen).save(model_dir or f"{shared_dir(spark)}/quire/rating_model")
    return compared


def review_product_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews of products with at least two reviews, written as nested rating lines."""
    kept = rc.keep_frequent_keys(materialise(review_records(spark, tables_dir)), "product", 2)
    out = materialise(kept.select("block_id", "product", "user", "rating"))
    write_lines(out, rv.rating_line(F.col("product"), F.col("user"), F.col("rating")), out_dir or run_dir(spark, "review_product_filter"))
    return out


def review_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw review blocks to kept ratings, ids, saved ALS model and training error."""
    kept = rc.keep_frequent_keys(materialise(review_records(spark, tables_dir)), "product", 2)
    base = run_dir(spark, "review_rating_model")
    write_lines(kept, rv.rating_line(F.col("product"), F.col("user"), F.col("rating")), f"{base}/ratings")
    encoded, model = _fit(kept, keep=("block_id",))
    model.save(f"{base}/model")
    loaded = rc.FactorModel.load(spark, f"{base}/model")
    return rc.pair_error(encoded, loaded.predict_pairs(rc.distinct_pairs(encoded)))


# -- reference SQL (DuckDB, over the input tables registered as views) -------------------

_DECIMAL_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Parsed review blocks: product, user and rating from lines 0, 3 and 6 by position.
REVIEW_RECORDS_SQL = f"""
WITH b AS (
  SELECT block_id, list_transform(string_split(block, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS ls
  FROM review_blocks WHERE block IS NOT NULL
), p AS (
  SELECT block_id, ls[1] AS l0, ls[4] AS l3, ls[7] AS l6 FROM b
  WHERE len(ls) >= 7 AND strpos(ls[1], chr(9)) > 0 AND strpos(ls[4], chr(9)) > 0 AND strpos(ls[7], chr(9)) > 0
), v AS (
  SELECT block_id, split_part(l0, chr(9), 2) AS product, split_part(l3, chr(9), 2) AS "user",
         split_part(l6, chr(9), 2) AS score FROM p
)
SELECT block_id, product, "user", TRY_CAST(trim(score, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS rating
FROM v
WHERE product <> '' AND "user" <> '' AND score <> '' AND regexp_matches(score, '{_DECIMAL_RE}')
  AND isfinite(TRY_CAST(trim(score, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
"""

# Reviews per product over the parsed review blocks.
PRODUCT_REVIEW_COUNTS_SQL = f"SELECT product, count(*) AS n FROM ({REVIEW_RECORDS_SQL}) GROUP BY product"

# Reviews and distinct products per reviewer.
REVIEWER_COUNTS_SQL = (
    f'SELECT "user", count(*) AS n, count(DISTINCT product) AS products FROM ({REVIEW_RECORDS_SQL}) GROUP BY "user"'
)

_NESTED_RE = r"^\(([^,()]*),\(([^,()]*),(.*)\)\)$"

# Rating lines parsed in nested or flat style, with the reason a dropped line is dropped.
RATING_LINES_PARSED_SQL = f"""
WITH l AS (
  SELECT line_id, line, coalesce(regexp_matches(line, '{_NESTED_RE}'), false) AS nested,
         string_split(line, ',') AS parts
  FROM rating_lines
), f AS (
  SELECT line_id, line, nested, len(parts) AS nf,
    CASE WHEN nested THEN regexp_extract(line, '{_NESTED_RE}', 1) ELSE parts[1] END AS product,
    CASE WHEN nested THEN regexp_extract(line, '{_NESTED_RE}', 2) ELSE parts[2] END AS "user",
    CASE WHEN nested THEN regexp_extract(line, '{_NESTED_RE}', 3) ELSE parts[3] END AS r
  FROM l
), g AS (
  SELECT *, CASE WHEN regexp_matches(r, '{_DECIMAL_RE}') THEN TRY_CAST(trim(r) AS DOUBLE) END AS rating FROM f
)
SELECT line_id, product, "user", rating,
  CASE WHEN line IS NULL THEN 'null'
       WHEN NOT nested AND nf < 3 THEN 'fields'
       WHEN product = '' OR "user" = '' THEN 'empty_key'
       WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating' END AS reason
FROM g
"""

# Rating lines the reader keeps.
RATING_RECORDS_SQL = f'SELECT line_id, product, "user", rating FROM ({RATING_LINES_PARSED_SQL}) WHERE reason IS NULL'

# Rating lines the reader drops, with the reason.
RATING_LINE_QUARANTINE_SQL = f"SELECT line_id, reason FROM ({RATING_LINES_PARSED_SQL}) WHERE reason IS NOT NULL"

# (user, product) pairs rated more than once.
REPEATED_RATING_PAIRS_SQL = f"""
SELECT "user", product, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating
FROM ({RATING_RECORDS_SQL}) GROUP BY "user", product HAVING count(*) >= 2
"""

# Error of the per-product mean predictor, one prediction per distinct pair.
PRODUCT_MEAN_BASELINE_MSE_SQL = f"""
WITH r AS ({RATING_RECORDS_SQL}),
m AS (SELECT product, avg(rating) AS prediction FROM r GROUP BY product)
SELECT count(*) AS ratings,
       (SELECT count(*) FROM (SELECT DISTINCT "user", product FROM r)) AS pairs,
       avg((r.rating - m.prediction) * (r.rating - m.prediction)) AS mse
FROM r JOIN m USING (product)
"""

# Dense ids of users and products in code point order.
RATING_ID_MAPS_SQL = f"""
WITH r AS ({RATING_RECORDS_SQL})
SELECT 'user' AS kind, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS id
FROM (SELECT DISTINCT "user" AS value FROM r)
UNION ALL
SELECT 'product' AS kind, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS id
FROM (SELECT DISTINCT product AS value FROM r)
"""

# Ratings with user and product replaced by their ids.
ENCODED_RATINGS_SQL = f"""
WITH r AS ({RATING_RECORDS_SQL}), ids AS ({RATING_ID_MAPS_SQL})
SELECT r.line_id, u.id AS user_id, p.id AS product_id, r.rating
FROM r JOIN ids u ON u.kind = 'user' AND u.value = r."user"
       JOIN ids p ON p.kind = 'product' AND p.value = r.product
"""

# Every review of products with at least two review rows.
REVIEW_PRODUCT_FILTER_SQL = f"""
WITH r AS ({REVIEW_RECORDS_SQL})
SELECT block_id, product, "user", rating FROM r
WHERE product IN (SELECT product FROM r GROUP BY product HAVING count(*) >= 2)
"""
