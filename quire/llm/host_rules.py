"""Quality rules per document, carried over to whole hosts.

Each document is measured by simple text rules. The rates at which a host's documents fail them are
shrunk towards the rate of all hosts with a beta prior fitted to the hosts themselves, so a host
with three documents is not condemned by two failures, while one with thousands is judged by its
own record. Documents of a host whose shrunk rate is too high are dropped with it.

Everything is a built-in expression. Texts are read once; only a few numbers per document are kept
for the aggregation by host and the join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import materialise, spread

_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5


def _length_without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def measure(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """``(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spread(docs.select("doc_id", F.col(host_col).alias("host"), text.alias("text")))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, _SPACE, "")) > 0)
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    # a generator keeps the optimiser from copying the split into each use of its result
    first = rows.select(
        "doc_id",
        "host",
        _length_without(F.col("text"), _SPACE).alias("word_chars"),
        (F.length("text") - _length_without(F.col("text"), _SYMBOLS)).alias("n_symbols"),
        F.inline(
            F.array(F.struct(F.transform(words, lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines")))
        ),
    )
    starts = F.when(F.size("words") >= _WINDOW, F.sequence(F.lit(0), F.size("words") - _WINDOW)).otherwise(F.array())
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(_WINDOW)]))
    second = first.select(
        "doc_id", "host", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.inline(F.array(F.struct(windows.alias("windows")))),
    )
    # few texts repeat a window, and only those are sorted
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    third = second.select(
        *(c for c in second.columns if c != "windows"), F.inline(F.array(F.struct(placed.alias("placed"))))
    )
    last = F.size("placed") - 1
    twice = F.filter(
        F.sequence(F.lit(0), last),
        lambda k: ((k > 0) & (F.get("placed", k - 1)["h"] == F.get("placed", k)["h"]))
        | ((k < last) & (F.get("placed", k + 1)["h"] == F.get("placed", k)["h"])),
    )
    at = F.when(F.col("placed").isNotNull(), F.array_sort(F.transform(twice, lambda k: F.get("placed", k)["i"])))
    fourth = third.select(*(c for c in third.columns if c != "placed"), F.inline(F.array(F.struct(at.alias("at")))))
    steps = F.transform(
        "at", lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(_WINDOW)))
    )
    covered = F.aggregate(steps, F.lit(0), lambda a, b: a + b)
    return fourth.select(
        "doc_id", "host", "n_words",
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(failures: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """``(host, host_rate, host_kept)`` from rows ``(host, failed)``.

    The prior's mean is the failure rate of all documents and its weight comes from the spread of
    the hosts' rates (method of moments). A host is dropped when its shrunk rate exceeds
    ``max_rate``. Documents without a host are not judged together: their rate is null.
    """
    hosts = failures.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k")
    )
    mean = F.sum("k") / F.sum("n")
    spread_of = hosts.agg(
        mean.alias("m"), F.var_samp(F.col("k") / F.col("n")).alias("v"), F.avg(1 / F.col("n")).alias("r")
    )
    # Var(k/n) = m(1-m) (1/n + (1-1/n) / (weight+1)), solved for the weight
    noise = F.col("m") * (1 - F.col("m"))
    between = F.greatest(F.coalesce("v", F.lit(0.0)) - noise * F.col("r"), F.lit(1e-6))
    weight = F.greatest(noise * (1 - F.col("r")) / between - 1, F.lit(1.0))
    prior = spread_of.select("m", weight.alias("weight"))
    rate = (F.col("k") + F.col("m") * F.col("weight")) / (F.col("n") + F.col("weight"))
    judged = hosts.crossJoin(F.broadcast(prior)).select("host", rate.alias("host_rate"))
    return judged.withColumn("host_kept", F.col("host_rate") <= F.lit(max_rate))


def judge(docs: DataFrame, host_col: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measures, ``base_failed``, ``host_rate`` and ``kept`` for every document.

    A document fails by itself when it has fewer than 10 words, or when over a fifth of its words
    lie in five-word windows that it repeats. It is kept unless it or its host fails. Null texts
    count as empty and fail; rows without a host are judged by themselves; repeated rows each count.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = materialise(measure(docs, host_col).withColumn("base_failed", failed))
    hosts = host_verdicts(measured.select("host", F.col("base_failed").alias("failed")), max_rate)
    return measured.join(hosts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    ).drop("host_kept")
