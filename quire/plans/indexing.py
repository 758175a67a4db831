"""Page indexing jobs: wiki dump and title list to forward and inverted indexes.

Each public function takes a session and the folder holding the input tables
(``dump_pages``, ``people_titles``, ``stop_terms``) and returns a DataFrame. Jobs whose
product is a file also write it, replacing earlier output, under ``out_dir`` (a fresh
folder in the shared checkpoint location when not given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_controls
from quire.operators import corpus as cp
from quire.operators import index as ix
from quire.session import materialise, run_dir, spread, table, tasks_for
from quire.sinks.text import write_count_index, write_lines, write_pages
from quire.sources import dump as dp

DOC = cp.DOC


# -- building blocks over DataFrames -----------------------------------------------------


def title_values(titles: DataFrame) -> DataFrame:
    """The title list as a set of exact lines (``value``): nothing trimmed, '' kept."""
    return titles.select(F.col("title").alias("value")).where(F.col("value").isNotNull()).distinct()


def select_pages(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Pages whose decoded title equals a title list value exactly (a semi join)."""
    values = title_values(titles)
    return pages.join(values, pages["title"] == values["value"], "left_semi")


def dealt(pages: DataFrame) -> DataFrame:
    """``pages`` in tasks of bounded text, each page whole.

    Tokens are then counted where they are split, and a task's memory does not grow with the dump.
    """
    return pages.select(*DOC, "title", "wikitext").repartition(tasks_for(pages, F.octet_length("raw_xml")), *DOC)


def page_counts(
    pages: DataFrame, stop_terms: DataFrame | None, stop_before_stem: bool = False, reuse_pairs: bool = True
) -> DataFrame:
    """Long form ``dump_file, byte_offset, term, count`` of stemmed, stop-filtered terms."""
    return _counts(dealt(pages) if reuse_pairs else pages, stop_terms, stop_before_stem, reuse_pairs)


def _counts(pages: DataFrame, stop_terms: DataFrame | None, stop_before_stem: bool, reuse_pairs: bool) -> DataFrame:
    tokens = cp.corpus_tokens(cp.plain_text(pages))
    stop = cp.stop_word_list(stop_terms) if stop_terms is not None else None
    return cp.stemmed_counts(tokens, DOC, stop, stop_before_stem, reuse_pairs)


def page_bags(
    pages: DataFrame, stop_terms: DataFrame | None, stop_before_stem: bool = False, reuse_pairs: bool = True
) -> DataFrame:
    """``dump_file, byte_offset, title, terms``: one bag per page, ``[]`` when empty."""
    pages = dealt(pages) if reuse_pairs else pages
    counts = _counts(pages, stop_terms, stop_before_stem, reuse_pairs)
    return ix.forward_index(counts, pages.select(*DOC, "title"), DOC)


def bags_as_lines(bags: DataFrame) -> DataFrame:
    """Forward index lines ``title<TAB><term,count>,...`` (``value``)."""
    return bags.select(*DOC, ix.format_index_line(F.col("title"), F.col("terms")).alias("value"))


def postings_from_lines(lines: DataFrame) -> DataFrame:
    """Inverted index from forward index lines read in bracket mode.

    Each (line, entry) is one posting ``(doc = key, count)`` of the entry's term.
    """
    parsed = ix.read_index_lines(lines, "bracket")
    long = parsed.select(F.col("key").alias("doc"), F.inline("entries")).select(
        F.col("value").alias("term"), "doc", "count"
    )
    return long


# -- loading --------------------------------------------------------------------------


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "dump_pages").select("dump_file", "byte_offset", "raw_xml")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.page_table(_records(spark, tables_dir))


def selected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pages whose title is on the title list."""
    return select_pages(_pages(spark, tables_dir), table(spark, tables_dir, "people_titles"))


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stop_terms")


# -- queries --------------------------------------------------------------------------


def wiki_page_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete dump records as pages: key, page id, decoded title, raw XML, wiki text."""
    return _pages(spark, tables_dir)


def dump_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records cut off before ``</page>`` or delivered more than once."""
    return dp.record_quarantine(spread(_records(spark, tables_dir)))


def page_plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's wiki markup rewritten as plain text for tokenising."""
    return cp.plain_text(_pages(spark, tables_dir))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased all-letter tokens of every page, with 0-based positions."""
    return cp.corpus_tokens(cp.plain_text(_pages(spark, tables_dir)))


def corpus_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct corpus token with its stem."""
    return cp.stem_table(corpus_tokens(spark, tables_dir))


def title_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title list as a set of exact lines."""
    return title_values(table(spark, tables_dir, "people_titles"))


def title_list_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title list values that equal no page title in the dump."""
    values = title_list(spark, tables_dir)
    titles = _pages(spark, tables_dir).select("title")
    return values.join(titles, values["value"] == titles["title"], "left_anti")


def page_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stemmed, stop-filtered term counts of every page of the dump, in long form."""
    return page_counts(_pages(spark, tables_dir), _stop(spark, tables_dir))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each term, the pages holding it (df) and its total count."""
    return ix.document_frequency(page_term_counts(spark, tables_dir), DOC)


def people_page_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages whose title is on the title list, also written as ``byte_offset<TAB>raw_xml``."""
    selected = materialise(selected_pages(spark, tables_dir).select(*DOC, "title", "raw_xml"))
    write_pages(selected, out_dir or run_dir(spark, "people_page_extract"))
    return selected


def selected_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward index bags of the pages on the title list (nothing written)."""
    return page_bags(selected_pages(spark, tables_dir), _stop(spark, tables_dir))


def page_term_bags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forward index of the selected pages; also written as index lines."""
    bags = materialise(selected_bags(spark, tables_dir))
    write_lines(bags_as_lines(bags), "value", out_dir or run_dir(spark, "page_term_bags"))
    return bags


def stop_before_stem_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward index with stop words removed from tokens before stemming."""
    return page_bags(selected_pages(spark, tables_dir), _stop(spark, tables_dir), stop_before_stem=True)


def term_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inverted index built from the forward index lines; also written as index lines."""
    bags = selected_bags(spark, tables_dir)
    index = materialise(ix.inverted_index(postings_from_lines(bags_as_lines(bags))))
    write_count_index(index, "term", "postings", out_dir or run_dir(spark, "term_postings"), value_field="doc")
    return index


def postings_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index flattened back to one row per posting."""
    bags = selected_bags(spark, tables_dir)
    return ix.flatten_postings(ix.inverted_index(postings_from_lines(bags_as_lines(bags))))


def chunked_postings(spark: SparkSession, tables_dir: str, chunk_size: int = 10_000) -> DataFrame:
    """The inverted index stored in chunks of at most ``chunk_size`` postings."""
    bags = selected_bags(spark, tables_dir)
    return ix.chunked_postings(postings_from_lines(bags_as_lines(bags)), chunk_size)


def bag_map_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward index bags in map form (term to count)."""
    bags = selected_bags(spark, tables_dir)
    return bags.select(*DOC, "title", ix.bags_to_maps(F.col("terms")).alias("terms_map"))


def count_index_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forward index bags rendered as index text lines, and written as UTF-8 text."""
    bags = selected_bags(spark, tables_dir)
    lines = materialise(bags.select(ix.format_index_line(F.col("title"), F.col("terms")).alias("line")))
    write_lines(lines, "line", out_dir or run_dir(spark, "count_index_write"))
    return lines


def bag_sequences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each bag as a pseudo-document repeating each term by its count; written as lines."""
    bags = selected_bags(spark, tables_dir)
    out = materialise(
        bags.select(*DOC, strip_controls(F.col("title")).alias("title"), ix.expand_bag(F.col("terms")).alias("sequence"))
    )
    write_lines(
        out, F.concat(F.col("title"), F.lit("\t"), F.col("sequence")), out_dir or run_dir(spark, "bag_sequences")
    )
    return out


def people_index_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump and title list to forward and inverted index in one run.

    Returns the long form both indexes come from (one row per selected page and term)
    and writes the forward index (with empty bags) and the inverted index.
    """
    base = out_dir or run_dir(spark, "people_index_build")
    selected = selected_pages(spark, tables_dir)
    counts = page_counts(selected, _stop(spark, tables_dir))
    long = materialise(counts.join(selected.select(*DOC, "title"), DOC, "inner").select(*DOC, "title", "term", "count"))
    bags = ix.forward_index(counts, selected.select(*DOC, "title"), DOC)
    write_lines(bags_as_lines(bags), "value", f"{base}/forward")
    postings = long.select("term", strip_controls(F.col("title")).alias("doc"), "count")
    write_count_index(ix.inverted_index(postings), "term", "postings", f"{base}/inverted", value_field="doc")
    return long


def count_index_rows(spark: SparkSession, tables_dir: str, key_mode: str = "tab") -> DataFrame:
    """Index lines of the forward, inverted and labelled indexes parsed back into entries."""
    from quire.plans import classification as cl

    bags = selected_bags(spark, tables_dir)
    forward = bags_as_lines(bags).select("value")
    inverted = ix.inverted_index(postings_from_lines(bags_as_lines(bags))).select(
        ix.format_index_line(F.col("term"), F.col("postings"), "doc").alias("value")
    )
    labelled = cl.labelled_lines(cl.profession_bag_rows(spark, tables_dir)).select("value")
    return ix.read_index_lines(forward.unionByName(inverted).unionByName(labelled), key_mode)


# -- reference SQL (DuckDB, over the input tables registered as views) -------------------

# The title list as a set of exact lines.
TITLE_LIST_SQL = "SELECT DISTINCT title AS value FROM people_titles"

# Dump records cut off or delivered more than once.
DUMP_RECORD_QUARANTINE_SQL = """
SELECT dump_file, byte_offset, count(*) AS copies, bool_and(suffix(raw_xml, '</page>')) AS terminated
FROM dump_pages GROUP BY dump_file, byte_offset
HAVING count(*) > 1 OR NOT bool_and(suffix(raw_xml, '</page>'))
"""


def _decoded_sql(expr: str) -> str:
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''")):
        expr = f"replace({expr}, '{ent}', '{ch}')"
    return f"replace({expr}, '&amp;', '&')"


# Complete dump records as pages (named entities decoded; the tables hold no numeric ones).
WIKI_PAGE_TABLE_SQL = f"""
WITH r AS (SELECT DISTINCT dump_file, byte_offset, raw_xml FROM dump_pages WHERE suffix(raw_xml, '</page>'))
SELECT dump_file, byte_offset,
  TRY_CAST(regexp_extract(split_part(raw_xml, '<revision', 1), '<id>\\s*([0-9]+)\\s*</id>', 1) AS BIGINT) AS page_id,
  {_decoded_sql("regexp_extract(raw_xml, '<title>([\\s\\S]*?)</title>', 1)")} AS title,
  raw_xml,
  {_decoded_sql("regexp_extract(raw_xml, '<text(?:\\s[^>]*[^/>])?>([\\s\\S]*?)</text>', 1)")} AS wikitext
FROM r
"""

# Title list values that equal no page title.
TITLE_LIST_MISSES_SQL = f"""
SELECT DISTINCT title AS value FROM people_titles
WHERE title NOT IN (SELECT title FROM ({WIKI_PAGE_TABLE_SQL}))
"""

# Pages whose title is on the title list.
PEOPLE_PAGE_EXTRACT_SQL = f"""
SELECT dump_file, byte_offset, title, raw_xml FROM ({WIKI_PAGE_TABLE_SQL})
WHERE title IN (SELECT title FROM people_titles)
"""


def stem_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems shared by two or more distinct corpus words, with how many words share each.

    Audits what the modified stemmer conflates (for example ``-ly`` stripping merging
    adverbs with unrelated stems).
    """
    stems = corpus_stems(spark, tables_dir)
    return (
        stems.groupBy("stem").agg(F.count("*").alias("words"))
        .where(F.col("words") >= 2)
    )
