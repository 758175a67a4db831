"""Mix sources to target weights with exact word budgets.

Every document gets a pseudo-random key from its id. Within each source, documents are taken in
key order until the source's budget is reached: whole passes over the source while the budget
holds them, then a last pass that ends inside the document where the budget runs out. The running
totals come from a range-partitioned sort, so a source with most of the rows spreads over many
tasks and only one total per partition and source is added up centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import set_aside, word_count
from quire.session import materialise

_SEED = 20_011


def running_totals(df: DataFrame, group: str, order: Sequence[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    # the checkpoint fixes the sampled range bounds: a recomputed task sees the same rows
    ranged = materialise(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("part", group).agg(F.sum(value).alias("in_part"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", group, F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("parts_before"))
    own = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("here", F.coalesce(F.sum(value).over(own), F.lit(0)))
    same = (local["part"] == parts["part"]) & local[group].eqNullSafe(parts[group])
    return (
        local.join(parts, same)
        .select(*(local[c] for c in df.columns), (F.col("parts_before") + F.col("here")).alias("before"))
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all
    words. A source gives at most ``max_epochs`` times its size; what it can't give goes to the
    others by weight, until none is above its limit. There is one row per source here, so plain
    windows over all sources are small.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    per = per.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    per = per.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    # sources reach their limits in the order of limit / weight; `level` is the words per unit of
    # weight when exactly the sources before this one are at their limits
    full = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    before, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("w").over(onward)
    per = per.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") <= F.col("limit") / F.col("w"), F.col("level"))).over(everything)
    # where all sources together can't give the share, each gives its limit
    target = F.least(F.col("limit"), F.coalesce(F.col("w") * open_level, F.col("limit")))
    return per.select("source", "source_size", target.alias("target"))


def take_words(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``size`` is the document's words (0 for a null text) and ``taken`` the words the mix takes from
    it, repeats counted. The taken words of a source add up to its target, rounded. The order within
    a source depends only on ids (then sizes and texts), so reruns agree. Rows with a null source
    are a source of their own; repeated rows count as often as they occur.
    """
    rows = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie")
    ).withColumn("key", F.xxhash64("doc_id", F.lit(_SEED)))
    ordered = running_totals(rows, "source", ["key", "doc_id", "size", "tie"], "size")
    targets = source_targets(ordered, weights, share)
    out = ordered.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return out.select("doc_id", "d.source", "tie", "size", "source_size", "target", _taken().alias("taken"))


def _taken() -> Column:
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("long")
    left = budget - passes * F.col("source_size") - F.col("before")
    return passes * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: a row for every pass that takes a document.

    The last pass over a source may end inside a document, which then holds its first words only.
    Documents without words, or beyond their source's budget, are left out. Rows equal in id,
    source and text share what the mix takes from them evenly.
    """
    keys = ["doc_id", "source", "tie"]
    taken = take_words(docs, weights, share).groupBy(*keys).agg(
        F.floor(F.avg("taken")).cast("long").alias("taken"), F.first("size").alias("size")
    )
    taken = taken.where("taken > 0")
    kept = set_aside(docs, "doc_id", "source", "text", "n_chars")
    d, t = kept.withColumn("tie", F.xxhash64("text")).alias("d"), taken.alias("t")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    rest = F.expr("cast(taken % size as int)")
    words = F.filter(F.split("d.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array(F.array_join(F.slice(words, F.lit(1), rest), " "))
    copies = F.array_repeat("d.text", F.expr("cast(taken div size as int)"))
    texts = F.when(rest > 0, F.concat(copies, cut)).otherwise(copies)
    mixed = d.join(t, same & (F.col("d.tie") == F.col("t.tie"))).select("d.*", F.explode(texts).alias("_mixed"))
    own = {"text": F.col("_mixed"), "n_chars": F.length("_mixed").cast("long")}
    return mixed.select(*(own.get(c, F.col(c)) for c in kept.columns)).toDF(*docs.columns)
