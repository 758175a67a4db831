"""Toxicity of documents from class-conditional Kneser-Ney language models.

One model is learned from toxic and one from ordinary texts. A document's score compares its
log-likelihood under the two, divided by its number of words. Each model interpolates word pairs
with word frequencies, and both back off to the *same* word distribution. Expressions that are rare,
or about as widespread in toxic as in ordinary texts, have only that shared probability, so they
don't move the score; without this, small differences in common words add up over a long text.

The shared distribution has Kneser-Ney continuation counts: the number of different words that a word
follows. They are counted over both classes together. In the larger class common words meet new
neighbours less often, so counts for each class would make common words look typical of the smaller one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quire.llm.rows import fold, per_batch, set_aside
from quire.session import checked_broadcast, materialise, run_dir, spread

_DISCOUNT = 0.75
_SPREADS = (3.0, 4.0, 5.0)  # standard errors by which an expression's share of texts may have to differ between classes
_BATCH = 1 << 16  # expressions handed to Spark at a time
_WORD = re.compile(r"\w+")


def _pairs(text: str | None) -> list[str]:
    """The text's word pairs ``"previous word"`` in lower case; the first word follows nothing."""
    words = _WORD.findall((text or "").lower())
    return [f"{a} {b}" for a, b in zip(["", *words], words, strict=False)]


def pair_counts(labelled: DataFrame) -> DataFrame:
    """``(previous, word, toxic, plain)``: texts of each class that hold a word pair.

    Rows with ``*`` as the previous word count the texts that hold the word at all. Counts are added
    up per Arrow batch before they are shuffled.
    """

    def make():
        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                pairs = set(_pairs(text.as_py()))
                counts[toxic.as_py()].update(pairs | {"*" + p[p.index(" ") :] for p in pairs})
            pairs = list(counts[0].keys() | counts[1].keys())
            columns = [pairs, [counts[1][p] for p in pairs], [counts[0][p] for p in pairs]]
            types = [pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["pair", "toxic", "plain"]
            )

        return convert

    rows = per_batch(labelled.select("text", "toxic"), make, "pair string, toxic long, plain long")
    summed = rows.groupBy("pair").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))
    return summed.select(
        F.substring_index("pair", " ", 1).alias("previous"),
        F.substring_index("pair", " ", -1).alias("word"),
        "toxic",
        "plain",
    )


def _spread(texts: dict[int, int]) -> Column:
    """Standard errors by which an expression's share of texts differs between the classes."""
    share = {c: (F.col(c) + 0.5) / F.lit(n + 1.0) for c, n in zip(("toxic", "plain"), texts.values(), strict=True)}
    return F.abs(F.log(share["toxic"] / share["plain"])) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("plain") + 0.5))


def log_ratios(pairs: DataFrame, texts: dict[int, int]) -> DataFrame:
    """``(expression, spread, ratio, word_spread, word_ratio)``: log-likelihood ratios of words and word pairs.

    ``texts`` has the number of toxic (1) and ordinary (0) texts that were counted. ``spread`` says how
    many standard errors the shares of texts with the expression differ by; expressions below the least
    of ``_SPREADS`` are left out. Pairs come with the values of their second word.
    """
    texts = {1: texts.get(1, 0), 0: texts.get(0, 0)}
    held = pairs.where("previous = '*'")
    followed = pairs.where("previous != '*'")
    after = followed.groupBy("word").agg(F.count("*").alias("after"))
    words = held.select("word", "toxic", "plain").join(after, "word")
    totals = words.agg(
        F.sum("after").alias("after"),
        *(F.sum(c).alias(c) for c in ("toxic", "plain")),
        *(F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_types") for c in ("toxic", "plain")),
    ).first()
    if not totals["toxic"] or not totals["plain"]:
        schema = "expression string, spread double, ratio double, word_spread double, word_ratio double"
        return pairs.sparkSession.createDataFrame([], schema)
    share = F.col("after") / totals["after"]

    def log_ratio(total: dict[str, Column], backoff: dict[str, Column]) -> Column:
        p = {c: F.greatest(F.col(c) - _DISCOUNT, F.lit(0.0)) / total[c] + backoff[c] for c in total}
        return F.log(p["toxic"] / p["plain"])

    total = {c: F.lit(float(totals[c])) for c in ("toxic", "plain")}
    backoff = {c: _DISCOUNT * totals[f"{c}_types"] / total[c] * share for c in total}
    judged = words.select("word", "after", _spread(texts).alias("word_spread"), log_ratio(total, backoff).alias("word_ratio"))

    # a pair is judged in the context of its first word, with one backoff weight for both classes
    contexts = followed.groupBy("previous").agg(
        F.sum("toxic").alias("toxic_n"), F.sum("plain").alias("plain_n"), F.count("*").alias("types")
    )
    clear = followed.withColumn("spread", _spread(texts)).where(F.col("spread") > _SPREADS[0])
    found = clear.join(contexts, "previous").join(judged, "word")
    shared = _DISCOUNT * F.col("types") / (F.col("toxic_n") + F.col("plain_n")) * share
    total = {c: F.greatest(F.col(f"{c}_n"), F.lit(1)) for c in ("toxic", "plain")}
    ratio = log_ratio(total, dict.fromkeys(total, shared))
    alone = judged.where(F.col("word_spread") > _SPREADS[0]).select("word", "word_spread", "word_ratio", F.lit(0.0), F.lit(0.0))
    return found.select(
        F.concat("previous", F.lit(" "), "word").alias("expression"), "spread", ratio.alias("ratio"), "word_spread", "word_ratio"
    ).union(alone)


def clear_ratios(ratios: DataFrame, spread: float) -> DataFrame:
    """``(expression, ratio)`` of the expressions that differ by more than ``spread`` standard errors.

    A pair has what it adds to the ratio of its second word. All other expressions have only the shared
    backoff probability in both models.
    """
    word = F.when(F.col("word_spread") > spread, F.col("word_ratio")).otherwise(0.0)
    return ratios.where(F.col("spread") > spread).select("expression", (F.col("ratio") - word).alias("ratio"))


def mean_log_ratio(text: str | None, ratios: dict[str, float]) -> float:
    """Log-likelihood ratio of the text per word; 0 for a text without words."""
    pairs = _pairs(text)
    if not pairs:
        return 0.0
    get = ratios.get
    return sum([get(p, 0.0) + get(p[p.index(" ") + 1 :], 0.0) for p in pairs]) / len(pairs)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly regularised logistic curve, by Newton's method.

    A point counts ``weight`` times.
    """
    scale = x.std() or 1.0
    design, beta = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.01 * beta
        step = np.linalg.solve(design.T @ (design * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
        beta += step / max(1.0, np.abs(step).max())
    return float(beta[0] / scale), float(beta[1])


class ToxicityModel:
    """Expression log ratios with the curve that turns a text's mean ratio into a probability."""

    def __init__(self, ratios: DataFrame, slope: float, intercept: float):
        self.ratios, self.slope, self.intercept = ratios, slope, intercept

    def add_score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """``docs`` with the score of every row; null and empty texts get that of a neutral text."""
        curve = F.lit(self.slope) * F.col("_ratio") + F.lit(self.intercept)
        return with_ratio(spread(docs), self.ratios).withColumn(name, 1 / (1 + F.exp(-curve))).drop("_ratio")


def with_ratio(docs: DataFrame, ratios: DataFrame, max_shared: int = 1 << 18) -> DataFrame:
    """``docs`` with the mean log ratio ``_ratio`` of every text.

    Up to ``max_shared`` expressions are sent to every task. More are joined to the expressions of the
    documents, with the same result.
    """
    if ratios.count() > max_shared:
        return _with_joined_ratio(docs, ratios)
    found = ratios.toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(found["expression"], found["ratio"], strict=True)))

    def make():
        known = shared.value

        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [mean_log_ratio(t.as_py(), known) for t in batch.column("text")]
            return batch.append_column("_ratio", pa.array(found, pa.float64()))

        return convert

    return per_batch(docs, make, StructType([*docs.schema.fields, StructField("_ratio", DoubleType())]))


def _with_joined_ratio(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """The same as ``with_ratio`` for any number of expressions."""

    def expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            types = [pa.int64(), pa.string(), pa.float64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["_text", "expression", "share"]
            )

        columns: tuple[list, ...] = ([], [], [])
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                pairs = _pairs(text.as_py())
                times = Counter(pairs)
                times.update(p[p.index(" ") + 1 :] for p in pairs)
                columns[0].extend([key.as_py()] * len(times))
                columns[1].extend(times)
                columns[2].extend(n / len(pairs) for n in times.values())
                if len(columns[0]) >= _BATCH:
                    yield found()
                    columns = ([], [], [])
        yield found()

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("_text"), "text")
    held = texts.mapInArrow(expressions, "_text long, expression string, share double")
    sums = held.join(ratios, "expression").groupBy("_text").agg(F.sum(F.col("share") * F.col("ratio")).alias("_sum"))
    # equal texts were added up together
    copies = texts.groupBy("_text").agg(F.count("*").alias("_copies"))
    means = sums.join(copies, "_text").select("_text", (F.col("_sum") / F.col("_copies")).alias("_mean"))
    joined = docs.join(means, F.xxhash64("text") == F.col("_text"), "left")
    return joined.withColumn("_ratio", F.coalesce("_mean", F.lit(0.0))).drop("_text", "_mean")


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> ToxicityModel:
    """Learn from the documents that ``labels (doc_id, toxic)`` marks.

    A fifth of the different texts, but at most ``max_rows`` of each class, chosen by a hash of their
    id, sets the curve from ratio to probability; each class has the weight of all its labelled texts
    there, so the curve doesn't depend on ``max_rows``. The same texts choose how clearly an expression must
    differ between the classes: the more texts are counted, the more differ by chance. All others are counted. Rows with a null
    id or label are ignored. Without both classes every text scores the toxic share.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"))
    once = hashed.join(known.distinct(), "doc_id").groupBy("h", "toxic").agg(F.min("doc_id").alias("doc_id"))
    once = materialise(once.select("doc_id", "toxic"))
    labelled = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    by_hash = F.xxhash64("doc_id", F.lit(7))
    fifth = once.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(5)) == 0)
    chosen = [fifth.where(F.col("toxic") == c).orderBy(by_hash, "doc_id").limit(max_rows) for c in (0, 1)]
    for_curve = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * max_rows ids
    rows = docs.select("doc_id", "text")
    # the texts need no shuffle unless there are very many labels
    counted = rows.join(checked_broadcast(once.join(for_curve, ["doc_id", "toxic"], "left_anti")), "doc_id")
    texts = {r["toxic"]: r["count"] for r in counted.groupBy("toxic").count().collect()}

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = stored(pair_counts(counted), "word-pairs")  # read several times, a few columns each
    ratios = stored(log_ratios(pairs, texts), "expressions")
    labelled_texts = materialise(rows.join(for_curve, "doc_id").select("text", "toxic"))
    best = None
    for spread in _SPREADS:
        clear = clear_ratios(ratios, spread)
        judged = with_ratio(labelled_texts, clear).select("toxic", "_ratio").toPandas()
        if judged["toxic"].nunique() < 2:
            share = judged["toxic"].mean() if len(judged) else 0.0
            return ToxicityModel(clear, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
        weight = judged["toxic"].map(labelled) / judged.groupby("toxic")["toxic"].transform("size")
        x, y, weight = (c.to_numpy() for c in (judged["_ratio"], judged["toxic"], weight))
        slope, intercept = _fit_logistic(x, y, weight)
        loss = (weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (slope * x + intercept))).sum()
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(clear, slope, intercept)
    return best[1]


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Labels of the documents in fold 0 of ``folds`` are never used, so results there measure the
    model. Repeated rows each get their result; an empty table gives an empty result.
    """
    model = train(docs, labels.where(fold(F.col("doc_id"), folds) != 0))
    return model.add_score(docs.select("doc_id", "text")).select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The documents whose score is below one half, with their columns."""
    model = train(docs, labels.where(fold(F.col("doc_id"), folds) != 0))
    return model.add_score(set_aside(docs, "text")).where("score < 0.5").drop("score").toDF(*docs.columns)
