"""Approximate aggregates: document frequencies, distinct reviewers and heavy-hitter terms.

Distinct reviewers use a HyperLogLog sketch per product, which stays small for products
with few reviews and takes at most some kilobytes however hot the key. Heavy
hitters use a weighted Misra-Gries summary per partition: each task keeps at most ``k``
counters, summaries are merged by term, and every estimate undercounts by at most
``N / (k + 1)`` where ``N`` is the total weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import indexing as pi
from quire.plans import ratings as pr

DOC = ["dump_file", "byte_offset"]


def approx_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pages holding each term.

    The term counts have one row per page and term, so counting rows is cheaper than any
    sketch and has no error.
    """
    return pi.page_term_counts(spark, tables_dir).groupBy("term").agg(F.count("*").cast("double").alias("df"))


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """``product, reviewers``: estimates within a few percent, nearly exact for small products."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user", 14))
    return reviews.groupBy("product").agg(sketch.cast("double").alias("reviewers"))


def approx_product_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers of every product."""
    return distinct_reviewers(pr.review_records(spark, tables_dir))


def misra_gries(weighted: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """Merged per-partition Misra-Gries summaries: ``key, estimate`` for candidate keys.

    Each task pre-aggregates every Arrow batch, adds it to at most ``k`` counters and,
    whenever more than ``k`` remain, subtracts the (k+1)-th largest count from all and
    drops those that reach zero. A key's summed estimate is at most its true weight and
    at least its true weight minus ``N / (k + 1)``.
    """

    def summarise(batches):
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            total += float(pdf[weight].sum())
            counters = counters.add(pdf.groupby(key, sort=False)[weight].sum(), fill_value=0.0)
            if len(counters) > k:
                cut = np.partition(counters.to_numpy(), len(counters) - k - 1)[len(counters) - k - 1]
                counters = counters - cut
                counters = counters[counters > 0]
        # The task's total weight travels as a row with a null key.
        keys = list(counters.index) + [None]
        yield pd.DataFrame({key: keys, "estimate": list(counters.to_numpy()) + [total]})

    summaries = weighted.select(key, F.col(weight).cast("double").alias(weight)).mapInPandas(
        summarise, f"{key} string, estimate double"
    )
    return summaries.groupBy(key).agg(F.sum("estimate").alias("estimate"))


def heavy_hitters(weighted: DataFrame, key: str, weight: str, support: float, error: float) -> DataFrame:
    """Keys whose estimated weight reaches ``(support - error) * N``, from one pass over the input."""
    k = int(np.ceil(1.0 / error))
    merged = misra_gries(weighted, key, weight, k)
    total = merged.where(F.col(key).isNull()).select(F.col("estimate").alias("_n"))
    return (
        merged.where(F.col(key).isNotNull())
        .crossJoin(F.broadcast(total))
        .where(F.col("estimate") >= F.lit(support - error) * F.col("_n"))
        .select(key, F.col("estimate").alias("total"))
    )


def approx_frequent_terms(
    spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Heavy-hitter terms of the whole dump with approximate total counts.

    With ``k = ceil(1 / error)`` counters per task, estimates lie within ``error * N`` of
    the true totals. A term is reported when its estimate reaches ``(support - error) * N``,
    so every term with total at least ``support * N`` is reported and, as estimates never
    exceed the true totals, none below ``(support - error) * N`` is.
    """
    return heavy_hitters(pi.page_term_counts(spark, tables_dir), "term", "count", support, error)
