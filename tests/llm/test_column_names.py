"""Filtering operators keep columns that are named like their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.llm import mixing, repeats, simhash_dedup, toxicity

_NAMES = ["tie", "size", "taken", "_mixed", "target", "_ratio", "score", "_score", "_text", "_mean", "fp", "_kept", "removed", "version", "data"]


@pytest.mark.parametrize("operator", ["toxicity", "near-duplicates", "repeats", "mix"])
def test_clashing_names(spark, documents, operator):
    docs = documents("a b c d e f", "some other words", "a third text", "and a fourth one")
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in _NAMES))
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    run = {
        "toxicity": lambda: toxicity.without_toxic(docs, labels),
        "near-duplicates": lambda: simhash_dedup.keep_first(docs),
        "repeats": lambda: repeats.without_repeats(docs),
        "mix": lambda: mixing.mix(docs),
    }[operator]()
    rows = run.collect()
    assert run.columns == docs.columns and rows
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in _NAMES)
