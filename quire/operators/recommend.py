"""Rating preparation, ALS factorisation and its error, as DataFrame jobs.

Keys are skewed (one product can hold a large share of the reviews). Counting aggregates
map-side before the shuffle, and joins against per-key tables are left to AQE, which
broadcasts small sides and splits skewed partitions from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.numbering import dense_ids, number_rows
from quire.operators.skew import skew_join
from quire.session import materialise


def count_by_key(ratings: DataFrame, key: str = "product", name: str = "n") -> DataFrame:
    """Rows per key (rows, not distinct users)."""
    return ratings.groupBy(key).agg(F.count("*").alias(name))


def keep_frequent_keys(ratings: DataFrame, key: str = "product", min_count: int = 2) -> DataFrame:
    """Every row whose key has at least ``min_count`` rows; nothing is collected.

    The semi join keeps a hot key's rows off the shuffle (see :func:`skew_join`).
    """
    frequent = count_by_key(ratings, key).where(F.col("n") >= min_count).select(key)
    return skew_join(ratings, frequent, [key], "left_semi")


def id_maps(ratings: DataFrame) -> DataFrame:
    """``kind, value, id``: dense 0-based ids of users and of products, in code point order."""
    users = dense_ids(ratings.select(F.col("user").alias("value")), "value").select(F.lit("user").alias("kind"), "value", "id")
    products = dense_ids(ratings.select(F.col("product").alias("value")), "value").select(
        F.lit("product").alias("kind"), "value", "id"
    )
    return users.unionByName(products)


def encode(ratings: DataFrame, ids: DataFrame, keep=("line_id",)) -> DataFrame:
    """Replace user and product strings by their ids (two skew-aware inner joins)."""
    users = ids.where(F.col("kind") == "user").select(F.col("value").alias("user"), F.col("id").alias("user_id"))
    products = ids.where(F.col("kind") == "product").select(
        F.col("value").alias("product"), F.col("id").alias("product_id")
    )
    joined = skew_join(skew_join(ratings, users, ["user"]), products, ["product"])
    return joined.select(*keep, "user_id", "product_id", "rating")


@dataclass
class FactorModel:
    """An ALS model with the id tables that name its rows.

    ``scales`` has ``user_id, scale`` for users whose ratings were divided to train (see
    :func:`train_als`); predictions and factors are always in the original rating units.
    """

    model: ALSModel
    ids: DataFrame
    scales: DataFrame

    def save(self, path: str) -> None:
        """Store factors, id tables and scales, replacing an earlier model at ``path``."""
        self.model.write().overwrite().save(f"{path}/als")
        self.ids.write.mode("overwrite").parquet(f"{path}/ids")
        self.scales.write.mode("overwrite").parquet(f"{path}/scales")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FactorModel":
        return FactorModel(
            ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/ids"), spark.read.parquet(f"{path}/scales")
        )

    def factors(self) -> DataFrame:
        """``kind, id, features``: one row per user id and per product id."""
        users = self.model.userFactors.withColumnRenamed("id", "user_id").join(self.scales, "user_id", "left")
        scaled = F.transform("features", lambda v: (v * F.coalesce("scale", F.lit(1.0))).cast("float"))
        u = users.select(F.lit("user").alias("kind"), F.col("user_id").cast("int").alias("id"), scaled.alias("features"))
        p = self.model.itemFactors.select(F.lit("product").alias("kind"), F.col("id").cast("int").alias("id"), "features")
        return u.unionByName(p)

    def recommend(self, rated: DataFrame, k: int = 10, block: int = 1 << 16) -> DataFrame:
        """``user_id, rank, product_id, prediction``: each user's ``k`` best products beside those ``rated``.

        ``rated`` has ``user_id, product_id``. Users are dealt into blocks of at most ``block`` ids, products
        into blocks of four times as many. One task at a time searches a block of products for a block of
        users and returns the best ``k`` of each user there, so predictions for all pairs are never stored or
        shuffled. Equal predictions are ranked by product id. Users who have rated every product have no row.
        """
        factors = materialise(self.factors())
        sizes = {r["kind"]: r["n"] for r in factors.groupBy("kind").agg((F.max("id") + 1).alias("n")).collect()}
        spark = self.ids.sparkSession
        if len(sizes) < 2:
            return spark.createDataFrame([], "user_id int, rank int, product_id int, prediction double")
        # few users still keep all cores busy
        per_block = {"user": min(block, -(-sizes["user"] // (4 * spark.sparkContext.defaultParallelism))), "product": 4 * block}
        blocks = {kind: -(-sizes[kind] // per_block[kind]) for kind in sizes}

        def dealt(kind: str, other: str) -> DataFrame:
            """Factors of one kind, once for every block of the other."""
            theirs = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
            own = (F.col("id") / per_block[kind]).cast("int")
            users, products = (own, theirs) if kind == "user" else (theirs, own)
            user_id, product_id = (F.col("id") if k == kind else F.lit(None).cast("int") for k in ("user", "product"))
            return factors.where(F.col("kind") == kind).select(
                users.alias("users"), products.alias("products"), user_id.alias("user_id"), product_id.alias("product_id"), "features"
            )

        known = rated.select("user_id", "product_id").distinct().select(
            (F.col("user_id") / per_block["user"]).cast("int").alias("users"),
            (F.col("product_id") / per_block["product"]).cast("int").alias("products"),
            "user_id",
            "product_id",
            F.lit(None).cast("array<float>").alias("features"),
        )
        rows = dealt("user", "product").union(dealt("product", "user")).union(known)
        rows = rows.repartition(2 * blocks["user"] * blocks["product"], "users", "products")
        best = rows.groupBy("users", "products").applyInArrow(_best_of_block(k), "user_id int, product_id int, prediction double")
        order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), "product_id")
        ranked = best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
        return ranked.select("user_id", "rank", "product_id", "prediction")

    def predict_pairs(self, pairs: DataFrame) -> DataFrame:
        """``user_id, product_id, prediction`` (unclipped dot product) for each given pair."""
        out = self.model.transform(pairs.select("user_id", "product_id")).join(self.scales, "user_id", "left")
        pred = F.col("prediction").cast("double") * F.coalesce("scale", F.lit(1.0))
        return out.select("user_id", "product_id", pred.alias("prediction"))


def _best_of_block(k: int, users_at_once: int = 256, products_at_once: int = 1024):
    """Function that picks each user's ``k`` best products among the users and products of one group.

    A prediction is at most the product of both factors' lengths. Products are therefore searched from the
    longest factor to the shortest, and a user is done when no later product can reach the ``k`` found.
    """

    def best(rows: pa.Table) -> pa.Table:
        user, product = (rows.column(c).to_numpy() for c in ("user_id", "product_id"))
        is_user, is_product = np.isnan(product), np.isnan(user)

        def side(mask: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            chosen = np.flatnonzero(mask)[np.argsort(ids[mask])]
            features = rows.column("features").take(pa.array(chosen)).combine_chunks().flatten().to_numpy()
            features = features.astype(np.float64).reshape(len(chosen), -1)
            return ids[chosen].astype(np.int32), features, np.sqrt((features**2).sum(axis=1))

        (users, user_factors, user_norms), (products, product_factors, norms) = side(is_user, user), side(is_product, product)
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
        if len(users) and len(products):
            longest = np.argsort(-norms, kind="stable")
            place = np.argsort(longest)
            rated = ~is_user & ~is_product
            known = np.searchsorted(users, user[rated]), place[np.searchsorted(products, product[rated])]
            by_user = np.argsort(known[0], kind="stable")
            known = known[0][by_user], known[1][by_user]
            products, product_factors, norms = products[longest], product_factors[longest], norms[longest]
            for start in range(0, len(users), users_at_once):
                part = slice(start, start + users_at_once)
                a, b = np.searchsorted(known[0], (start, start + users_at_once))
                of, product_at, score = search(
                    user_factors[part], user_norms[part], products, product_factors, norms, known[0][a:b] - start, known[1][a:b]
                )
                found.append((users[part][of], products[product_at], score))
        columns = map(np.concatenate, zip(*found, strict=True))
        return pa.table(dict(zip(("user_id", "product_id", "prediction"), columns, strict=True)))

    def search(user_factors, user_norms, products, product_factors, norms, rated_by, rated_at):
        """``(user, product, prediction)`` of the best products, by their places in the arrays given."""
        of, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(user_norms), -np.inf)  # of each user's k best so far
        for start in range(0, len(products), products_at_once):
            room = user_norms * norms[start] * 1e-12
            active = np.flatnonzero(user_norms * norms[start] + room >= least)
            if not len(active):
                break
            scores = user_factors[active] @ product_factors[start : start + products_at_once].T
            row = np.full(len(user_norms), -1)
            row[active] = np.arange(len(active))
            here = (rated_at >= start) & (rated_at < start + products_at_once) & (row[rated_by] >= 0)
            scores[row[rated_by[here]], rated_at[here] - start] = -np.inf
            bar = least[active]
            if start == 0 and k < scores.shape[1]:
                bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
            i, j = np.nonzero((scores >= (bar - room[active])[:, None]) & (scores > -np.inf))
            i, j = active[i], j + start
            of, at = np.append(of, i), np.append(at, j)
            score = np.append(score, np.einsum("ij,ij->i", user_factors[i], product_factors[j]))
            order = np.lexsort((products[at], -score, of))
            of, at, score = of[order], at[order], score[order]
            rank = np.arange(len(of)) - np.searchsorted(of, of)
            of, at, score, rank = (x[rank < k] for x in (of, at, score, rank))
            least[of[rank == k - 1]] = score[rank == k - 1]
        return of, at, score

    return best


def user_scales(encoded: DataFrame, usual: float = 5.0) -> DataFrame:
    """``user_id, scale`` of users with ratings above ``usual``: the power of two that brings them below."""
    top = encoded.groupBy("user_id").agg(F.max(F.abs("rating")).alias("top")).where(F.col("top") > usual)
    return top.select("user_id", F.pow(F.lit(2.0), F.ceil(F.log2(F.col("top") / usual))).alias("scale"))


def train_als(
    encoded: DataFrame, ids: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = 42
) -> FactorModel:
    """Explicit-rating ALS; every rating row is one observation.

    Some feeds hold values far outside the rating range (for example Unix times read from
    shifted review blocks), with which the normal equations exceed double precision. Each
    user's ratings are therefore divided by that user's own power of two, which is 1 for
    ordinary ratings, and predictions are multiplied back. Other users are not affected.
    Checkpoints in the shared folder keep the iteration lineage short.
    """
    scales = materialise(user_scales(encoded))
    ratings = encoded.join(scales, "user_id", "left").select(
        "user_id", "product_id", (F.col("rating") / F.coalesce("scale", F.lit(1.0))).alias("rating")
    )
    return FactorModel(_fit_als(ratings, rank, max_iter, reg, seed), ids, scales)


def _fit_als(ratings: DataFrame, rank: int, max_iter: int, reg: float, seed: int) -> ALSModel:
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_id",
        itemCol="product_id",
        ratingCol="rating",
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=5,
    )
    return als.fit(ratings.select("user_id", "product_id", F.col("rating").cast("float").alias("rating")))


def distinct_pairs(encoded: DataFrame) -> DataFrame:
    return encoded.select("user_id", "product_id").distinct()


def pair_error(encoded: DataFrame, predictions: DataFrame) -> DataFrame:
    """``ratings, pairs, users, products, mse`` with one prediction per distinct pair.

    Each rating row is joined to its pair's single prediction, so a pair rated n times
    contributes n errors, not n squared.
    """
    joined = encoded.join(predictions, ["user_id", "product_id"], "inner")
    err = joined.agg(
        F.count("*").alias("ratings"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
    )
    counts = encoded.agg(
        F.count_distinct("user_id", "product_id").alias("pairs"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
    )
    return err.crossJoin(counts).select("ratings", "pairs", "users", "products", "mse")


def product_mean_predictions(ratings: DataFrame) -> DataFrame:
    """``user, product, prediction``: each distinct pair predicted by its product's mean."""
    means = ratings.groupBy("product").agg(F.avg("rating").alias("prediction"))
    pairs = ratings.select("user", "product").distinct()
    return pairs.join(means, "product", "inner")


def hold_out_pairs(ratings: DataFrame, every: int = 10) -> DataFrame:
    """``ratings`` with ``test``: whether the row's (user, product) pair is held out.

    Distinct pairs are numbered from 0 in the order of user, then product, and every ``every``-th is held
    out, with all its rows.
    """
    pairs = number_rows(ratings.select("user", "product").distinct(), ["user", "product"])
    held_out = pairs.where(F.col("i") % every == 0).select("user", "product", F.lit(True).alias("test"))
    return ratings.join(held_out, ["user", "product"], "left").withColumn("test", F.coalesce("test", F.lit(False)))


def compare_regularisations(encoded: DataFrame, ids: DataFrame, regularisations: Sequence[float]) -> DataFrame:
    """``regularisation, train, scored, cold, mse, baseline_mse, chosen``: one row per setting.

    ``encoded`` has ``user_id, product_id, rating, test``. All settings are fitted on the same train rows.
    Test rows whose user or product has no train row are cold and not scored. The baseline predicts a
    product's mean train rating. The smallest error is chosen, then the smallest setting.
    """
    train, test = (encoded.where(F.col("test") == held_out) for held_out in (False, True))
    users = train.select("user_id").distinct().withColumn("known_user", F.lit(True))
    means = train.groupBy("product_id").agg(F.avg("rating").alias("mean"))
    judged = materialise(test.join(users, "user_id", "left").join(means, "product_id", "left"))
    warm = judged.where("known_user and mean is not null")
    baseline, scored = warm.agg(F.avg(F.pow(F.col("rating") - F.col("mean"), 2)), F.count("*")).first()
    counts = train.count(), scored, judged.count() - scored
    rows = []
    for reg in sorted(regularisations):
        mse = None
        if scored:
            predictions = train_als(train, ids, reg=reg).predict_pairs(distinct_pairs(warm))
            mse = pair_error(warm, predictions).first()["mse"]
        rows.append((float(reg), *counts, mse, baseline))
    best = min(range(len(rows)), key=lambda i: (rows[i][4] is None, rows[i][4] or 0.0, i))
    schema = "regularisation double, train bigint, scored bigint, cold bigint, mse double, baseline_mse double, chosen boolean"
    return encoded.sparkSession.createDataFrame([(*row, i == best) for i, row in enumerate(rows)], schema)
