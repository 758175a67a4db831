"""Corpus operators: plain text, tokens, stems and per-page term counts.

Documents are keyed by ``(dump_file, byte_offset)`` throughout. The long table
``(doc..., term, count)`` is the working form; nested bags are built only at the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import stem as st
from quire.functions import text as tx
from quire.operators.skew import skew_join
from quire.session import materialise

DOC = ["dump_file", "byte_offset"]


def plain_text(pages: DataFrame) -> DataFrame:
    """``dump_file, byte_offset, title, text``: each page's wiki markup as plain text."""
    return pages.select(*DOC, "title", tx.wiki_to_text(F.col("wikitext")).alias("text"))


def corpus_tokens(texts: DataFrame, keys: Sequence[str] = DOC, text_col: str = "text") -> DataFrame:
    """One row per kept token: ``keys..., pos, token`` with ``pos`` 0-based among kept tokens.

    Text is split on the delimiter set, pieces holding anything but Unicode letters are
    dropped whole, and kept pieces are lower-cased.
    """
    keys = list(keys)
    # The outer form keeps Catalyst from inferring a size() > 0 filter holding the whole
    # text expression and pushing it below the page table, which multiplies plan size.
    exploded = texts.select(*keys, F.posexplode_outer(tx.token_pieces(F.col(text_col))).alias("pos", "piece"))
    return exploded.where(F.col("pos").isNotNull()).select(
        *keys, F.col("pos").cast("int").alias("pos"), F.lower("piece").alias("token")
    )


def stem_table(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``word, stem`` for every distinct token.

    Stemming the distinct words once and joining back is far cheaper than stemming every
    occurrence; the distinct step aggregates map-side before its shuffle.
    """
    words = tokens.select(F.col(token_col).alias("word")).distinct()
    stems = st.with_stems(words, "word", "stem")
    # Closing aggregate on the same key as the distinct (no new shuffle). Predicates and
    # semi/anti joins on ``stem`` cannot be pushed through it, so Catalyst never inlines
    # the staged stemmer projections into one exponentially large expression.
    return stems.groupBy("word").agg(F.first("stem").alias("stem"))


def token_counts(tokens: DataFrame, keys: Sequence[str] = DOC) -> DataFrame:
    """Occurrences of each token per document, aggregated map-side before the shuffle."""
    return tokens.groupBy(*keys, "token").agg(F.count("*").alias("count"))


def stemmed_counts(
    tokens: DataFrame,
    keys: Sequence[str] = DOC,
    stop_words: DataFrame | None = None,
    stop_before_stem: bool = False,
    reuse_pairs: bool = True,
) -> DataFrame:
    """``keys..., term, count``: occurrences of each stem per document.

    With ``stop_words`` (one column ``word``, compared exactly), stems equal to a listed
    word are removed; with ``stop_before_stem`` the list removes tokens before stemming
    instead and stems are not tested against it.

    With ``reuse_pairs`` (for large inputs) the (document, token) counts are written once,
    so the text pass is not repeated for the vocabulary, and the join back to the stems
    keeps hot tokens off the shuffle. Small inputs such as stream micro-batches are
    cheaper with a plain join and no extra jobs (AQE still splits a skewed shuffle).
    """
    keys = list(keys)
    # The pairs feed both the vocabulary and the join; materialising them once keeps the
    # markup and tokenising pass (the costliest per-character work) from running twice.
    pairs = token_counts(tokens, keys)
    if reuse_pairs:
        pairs = materialise(pairs)
    stems = stem_table(pairs.select("token"))
    if stop_words is not None:
        # Filter the (small) word-to-stem table instead of the large pair table.
        stop = stop_words.select(F.col("word").alias("_stop")).distinct()
        tested = stems["word"] if stop_before_stem else stems["stem"]
        stems = stems.join(stop, tested == stop["_stop"], "left_anti")
    stems = stems.withColumnRenamed("word", "token")
    if reuse_pairs:
        # As many tasks as counted the tokens: partitions merged by compressed size would hold far more.
        # A stop-like token occurs in nearly every page; skew_join keeps its pairs off the
        # shuffle by joining them with a broadcast of the few hot words' stems.
        tasks = pairs.rdd.getNumPartitions()
        joined = skew_join(pairs, stems, ["token"], fraction=min(0.01, 1 / tasks), tasks=tasks).repartition(tasks, *keys)
    else:
        joined = pairs.join(stems, "token", "inner")
    return joined.groupBy(*keys, F.col("stem").alias("term")).agg(F.sum("count").cast("bigint").alias("count"))


def stop_word_list(stop_terms: DataFrame) -> DataFrame:
    """The stop list as distinct exact values (``word``), not trimmed."""
    return stop_terms.select("word").where(F.col("word").isNotNull()).distinct()
