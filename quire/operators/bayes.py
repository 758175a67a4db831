"""Multinomial naive Bayes on long-form term counts.

With ``N(l,t)`` the training count of term t under label l, ``N(l)`` its sum over
terms, ``V`` the vocabulary size and smoothing ``alpha``, a document's score is

    score(d, l) = sum_t count(d,t) * ln((N(l,t) + alpha) / (N(l) + alpha * V))

with no class prior (Rennie et al., 2003, *Tackling the poor assumptions of naive Bayes
text classifiers*). Scoring never builds labels x vocabulary: the score equals

    sum over stored (l, t) of count * ln(1 + N(l,t) / alpha) + len(d) * ln(alpha / (N(l) + alpha * V))

where ``len(d)`` counts the document's in-vocabulary tokens, so only terms a label has
seen take part in the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.skew import skew_join
from quire.session import checked_broadcast

# Upper bound on labels for broadcasting the label table to every scoring task.
MAX_BROADCAST_LABELS = 100_000


@dataclass
class NaiveBayesModel:
    """Model tables: ``weights(label, term, n, label_total, weight)``,
    ``labels(label, label_total)`` and ``vocabulary(term, term_id)``."""

    weights: DataFrame
    labels: DataFrame
    vocabulary: DataFrame
    alpha: float = 1.0

    def save(self, path: str) -> None:
        """Store the model tables as Parquet, replacing an earlier model at ``path``."""
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")
        self.labels.withColumn("alpha", F.lit(self.alpha)).write.mode("overwrite").parquet(f"{path}/labels")
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        labels = spark.read.parquet(f"{path}/labels")
        alpha = labels.select("alpha").first()
        return NaiveBayesModel(
            weights=spark.read.parquet(f"{path}/weights"),
            labels=labels.select("label", "label_total"),
            vocabulary=spark.read.parquet(f"{path}/vocabulary"),
            alpha=float(alpha[0]) if alpha is not None else 1.0,
        )

    def dimensions(self) -> DataFrame:
        """One row: ``num_features`` (vocabulary size) and ``num_labels``."""
        v = self.vocabulary.agg(F.count("*").alias("num_features"))
        n = self.labels.agg(F.count("*").alias("num_labels"))
        return v.crossJoin(n)


def train(train_entries: DataFrame, train_rows: DataFrame, vocabulary: DataFrame, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit from long-form ``(label, term, count)`` entries of the training rows.

    ``train_rows`` (column ``label``) supplies the label set, so a label whose rows all
    have empty bags still exists with total 0.
    """
    n_lt = train_entries.groupBy("label", "term").agg(F.sum("count").cast("bigint").alias("n"))
    totals = n_lt.groupBy("label").agg(F.sum("n").cast("bigint").alias("label_total"))
    labels = (
        train_rows.select("label").distinct().join(totals, "label", "left")
        .select("label", F.coalesce("label_total", F.lit(0)).cast("bigint").alias("label_total"))
    )
    v = vocabulary.agg(F.count("*").cast("double").alias("_V"))
    weights = (
        n_lt.join(totals, "label", "inner")
        .crossJoin(F.broadcast(v))
        .select(
            "label",
            "term",
            "n",
            "label_total",
            F.log((F.col("n") + F.lit(alpha)) / (F.col("label_total") + F.lit(alpha) * F.col("_V"))).alias("weight"),
        )
    )
    return NaiveBayesModel(weights=weights, labels=labels, vocabulary=vocabulary, alpha=alpha)


def score(model: NaiveBayesModel, doc_entries: DataFrame, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., label, score`` for every document of ``docs`` and every model label.

    ``doc_entries`` holds ``keys..., term, count``; terms outside the vocabulary are
    ignored. A label sharing no term with a document still gets its row, and a document
    with no vocabulary term scores 0.
    """
    keys = list(keys)
    alpha = float(model.alpha)
    known = doc_entries.join(model.vocabulary.select("term"), "term", "left_semi")
    lengths = known.groupBy(*keys).agg(F.sum("count").alias("_len"))
    # A stop-like term appears in nearly every document: its rows join a broadcast of its
    # (few) weights instead of one shuffle partition.
    stored = (
        skew_join(known, model.weights.select("label", "term", "n"), ["term"])
        .groupBy(*keys, "label")
        .agg(F.sum(F.col("count") * F.log1p(F.col("n") / F.lit(alpha))).alias("_sum"))
    )
    v = model.vocabulary.agg(F.count("*").cast("double").alias("_V"))
    labels = model.labels.crossJoin(F.broadcast(v)).select(
        "label", F.log(F.lit(alpha) / (F.col("label_total") + F.lit(alpha) * F.col("_V"))).alias("_unseen")
    )
    # Every (document, label) pair is part of the result; the label table is small and
    # its size is checked before it is broadcast.
    grid = docs.select(*keys).crossJoin(checked_broadcast(labels, MAX_BROADCAST_LABELS))
    out = grid.join(lengths, keys, "left").join(stored, [*keys, "label"], "left")
    value = F.coalesce(F.col("_sum"), F.lit(0.0)) + F.coalesce(F.col("_len"), F.lit(0)) * F.col("_unseen")
    return out.select(*keys, "label", value.alias("score"))


def rank_labels(scores: DataFrame, keys: Sequence[str], k: int | None = 3, digits: int = 9) -> DataFrame:
    """``keys..., rank, label, score``: each document's labels by rounded score.

    Scores are rounded to ``digits`` decimals before ranking so near-ties break by label
    the same way everywhere; the reported score is unrounded. A document's group holds
    one row per label, so the window is bounded by the label count.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.round("score", digits).desc(), F.col("label").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*keys, "rank", "label", "score")


def top_k_hits(ranked: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., label, hit``: whether each document's true label is among its ranked labels."""
    keys = list(keys)
    found = ranked.select(*keys, F.col("label").alias("_ranked"))
    joined = truth.select(*keys, "label").join(found, keys, "left")
    return joined.groupBy(*keys, "label").agg(
        F.coalesce(F.bool_or(F.col("_ranked") == F.col("label")), F.lit(False)).alias("hit")
    )


def accuracy(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., total, hits, misses, accuracy`` (accuracy null when total is 0)."""
    agg = [
        F.count("*").alias("total"),
        F.count_if(F.col("hit")).alias("hits"),
    ]
    out = hits.groupBy(*by).agg(*agg) if by else hits.agg(*agg)
    return out.select(
        *by,
        "total",
        "hits",
        (F.col("total") - F.col("hits")).alias("misses"),
        F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double")).alias("accuracy"),
    )
