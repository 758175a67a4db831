"""Forward and inverted indexes, their line format and their conversions.

Long form ``(doc..., term, count)`` is the storage form at scale. Bags (one array per
page) are bounded by a page's vocabulary; posting lists are not bounded for frequent
terms, so :func:`chunked_postings` stores them in fixed-size pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import strip_controls
from quire.operators.numbering import number_rows

BAG_TYPE = T.ArrayType(
    T.StructType([T.StructField("term", T.StringType()), T.StructField("count", T.LongType())])
)
POSTINGS_TYPE = T.ArrayType(
    T.StructType([T.StructField("doc", T.StringType()), T.StructField("count", T.LongType())])
)
ENTRIES_TYPE = T.ArrayType(
    T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
)

# Pattern of one counted-string entry in an index line: ``<string,count>``.
ENTRY_PATTERN = r"<([^>]+),(\d+)>"


def forward_index(counts: DataFrame, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One bag per document of ``docs`` (all its columns kept), sorted by term.

    Documents without terms get ``[]``. A bag holds one page's distinct terms, so its
    size is bounded by the page, not by the corpus.
    """
    keys = list(keys)
    bags = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("term"), F.col("count").cast("bigint").alias("count")))).alias(
            "terms"
        )
    )
    out = docs.join(bags, keys, "left")
    return out.withColumn("terms", F.coalesce(F.col("terms"), F.array().cast(BAG_TYPE)))


def explode_bags(bags: DataFrame, keep: Sequence[str], bag_col: str = "terms") -> DataFrame:
    """One row per bag entry: ``keep..., term, count``; empty bags give nothing."""
    return bags.select(*keep, F.inline(F.col(bag_col)))


def inverted_index(long_postings: DataFrame) -> DataFrame:
    """``term, postings``: every ``(doc, count)`` of a term, sorted by doc then count.

    Postings are neither summed nor de-duplicated. A very frequent term makes one very
    large row; use :func:`chunked_postings` to store such terms in bounded pieces.
    """
    return long_postings.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("count").cast("bigint").alias("count")))).alias(
            "postings"
        )
    )


def chunked_postings(long_postings: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """``term, chunk, postings`` with at most ``chunk_size`` postings per row.

    Positions within a term come from distributed numbering, so a term as frequent as a
    stop word is spread over many tasks and every collected group is bounded by
    ``chunk_size``.
    """
    numbered = number_rows(long_postings.select("term", "doc", "count"), ["doc", "count"], partition_by=["term"])
    return numbered.groupBy("term", (F.col("i") / F.lit(chunk_size)).cast("int").alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("count").cast("bigint").alias("count")))).alias(
            "postings"
        )
    )


def flatten_postings(index: DataFrame) -> DataFrame:
    """``term, doc, count``: one row per posting of an inverted index."""
    return index.select("term", F.inline("postings"))


def document_frequency(counts: DataFrame, keys: Sequence[str], unique: bool = True) -> DataFrame:
    """``term, df, total``: documents holding each term and the term's total count.

    Long-form counts hold one row per (document, term), so ``df`` is a plain row count and
    aggregates map-side in one shuffle; pass ``unique=False`` for input that may repeat a
    (document, term) pair.
    """
    df = F.count("*") if unique else F.count_distinct(*keys)
    return counts.groupBy("term").agg(df.alias("df"), F.sum("count").cast("bigint").alias("total"))


def entry_frequency(long_entries: DataFrame) -> DataFrame:
    """``term, df``: number of bag entries per term, whatever their counts."""
    return long_entries.groupBy("term").agg(F.count("*").alias("df"))


def prune_rare_terms(bags: DataFrame, keys: Sequence[str], threshold: int = 200) -> DataFrame:
    """Keep bag entries whose term sits in more than ``threshold`` bags.

    Counts are unchanged; a bag left with no entries stays, as ``[]``. Row order is not
    changed by the caller's later ordering.
    """
    keys = list(keys)
    entries = explode_bags(bags, keys)
    frequent = entry_frequency(entries).where(F.col("df") > threshold).select("term")
    kept = entries.join(frequent, "term", "left_semi")
    pruned = kept.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("term"), F.col("count")))).alias("terms")
    )
    others = [c for c in bags.columns if c != "terms"]
    out = bags.select(*others).join(pruned, keys, "left")
    return out.withColumn("terms", F.coalesce(F.col("terms"), F.array().cast(BAG_TYPE)))


def bags_to_maps(bag: Column) -> Column:
    """Bag to ``map<term, count>``; a term repeated in a bag keeps its last count."""
    unique = F.size(F.array_distinct(F.transform(bag, lambda e: e["term"]))) == F.size(bag)
    last_only = F.filter(
        bag,
        lambda e, i: ~F.array_contains(
            F.transform(F.slice(bag, i + 2, F.greatest(F.size(bag) - i - 1, F.lit(0))), lambda y: y["term"]),
            e["term"],
        ),
    )
    return F.when(unique, F.map_from_entries(bag)).otherwise(F.map_from_entries(last_only))


def maps_to_bags(m: Column) -> Column:
    """``map<term, count>`` to a bag sorted by term."""
    return F.transform(
        F.sort_array(F.map_entries(m)), lambda e: F.struct(e["key"].alias("term"), e["value"].alias("count"))
    )


def expand_bag(bag: Column) -> Column:
    """Pseudo-document: each term repeated ``count`` times, in bag order, space-joined."""
    return F.array_join(F.flatten(F.transform(bag, lambda e: F.array_repeat(e["term"], e["count"].cast("int")))), " ")


def format_index_line(key: Column, entries: Column, value_field: str = "term") -> Column:
    """``key<TAB><s,n>,<s,n>``, leaving out entries whose string holds ``<`` or ``>``."""
    kept = F.filter(entries, lambda e: ~(e[value_field].contains("<") | e[value_field].contains(">")))
    rendered = F.transform(kept, lambda e: F.concat(F.lit("<"), e[value_field], F.lit(","), e["count"].cast("string"), F.lit(">")))
    return F.concat(key, F.lit("\t"), F.array_join(rendered, ","))


def parse_index_line(line: Column, key_mode: str = "tab") -> tuple[Column, Column]:
    """``(key, entries)`` of an index line.

    Entries are every match of ``<string,count>`` in order; the string may hold commas
    and spaces, the count is digits only. ``bracket`` keys are the text before the first
    ``<`` stripped of U+0000-U+0020; ``tab`` keys are the text before the first tab, and
    entries are only sought after it.
    """
    listed = F.regexp_replace(line, r"^[^\t]*\t", "") if key_mode == "tab" else line
    values = F.regexp_extract_all(listed, F.lit(ENTRY_PATTERN), 1)
    counts = F.regexp_extract_all(listed, F.lit(ENTRY_PATTERN), 2)
    entries = F.zip_with(
        values, counts, lambda v, c: F.struct(v.alias("value"), c.try_cast("bigint").alias("count"))
    )
    if key_mode == "bracket":
        key = strip_controls(F.substring_index(line, "<", 1))
    elif key_mode == "tab":
        key = F.substring_index(line, "\t", 1)
    else:
        raise ValueError(f"key_mode must be 'bracket' or 'tab', got {key_mode!r}")
    return key, entries


def read_index_lines(lines: DataFrame, key_mode: str = "tab", line_col: str = "value") -> DataFrame:
    """``key, entries`` of index lines; bracket mode drops lines without ``<``."""
    key, entries = parse_index_line(F.col(line_col), key_mode)
    src = lines.where(F.instr(F.col(line_col), "<") > 0) if key_mode == "bracket" else lines
    return src.select(key.alias("key"), entries.alias("entries"))


def read_count_index(spark, path: str, key_mode: str = "tab") -> DataFrame:
    """``key, entries`` of the index line files at ``path``."""
    return read_index_lines(spark.read.text(path, lineSep="\n"), key_mode)
