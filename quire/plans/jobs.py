"""File-to-file jobs: the indexing and rating pipelines as a data team runs them.

Each job reads its inputs from paths, writes its outputs (replacing earlier output) and
returns the main result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_controls
from quire.operators import index as ix
from quire.operators import recommend as rc
from quire.plans import indexing as pi
from quire.sinks.text import write_count_index, write_lines, write_pages
from quire.sources import dump as dp
from quire.sources import reviews as rv
from quire.session import materialise
from quire.sources.lists import read_word_list

DOC = ["dump_file", "byte_offset"]
Reader = Callable[[SparkSession, str], DataFrame]


def _titles(spark: SparkSession, path: str) -> DataFrame:
    return read_word_list(spark, path).select(F.col("value").alias("title"))


def _stop(spark: SparkSession, path: str) -> DataFrame:
    return read_word_list(spark, path).select(F.col("value").alias("word"))


def extract_people_pages(
    spark: SparkSession, dump_path: str, titles_path: str, out_path: str, read: Reader = dp.records_from_files
) -> DataFrame:
    """Dump files and a title list file to the selected pages, written as offset-tab-XML.

    ``read`` gives the records of a dump that is stored in another form.
    """
    pages = dp.page_table(read(spark, dump_path))
    selected = materialise(pi.select_pages(pages, _titles(spark, titles_path)).select(*DOC, "title", "raw_xml"))
    write_pages(selected, out_path)
    return selected


def forward_index_job(spark: SparkSession, pages_path: str, stop_path: str, out_path: str) -> DataFrame:
    """Selected pages file to the forward index (one bag per page), written as index lines."""
    pages = dp.page_table(dp.read_selected_pages(spark, pages_path))
    bags = materialise(pi.page_bags(pages, _stop(spark, stop_path)))
    write_lines(pi.bags_as_lines(bags), "value", out_path)
    return bags


def inverted_index_job(spark: SparkSession, forward_path: str, out_path: str) -> DataFrame:
    """Forward index lines (bracket mode) to the inverted index, written as index lines."""
    lines = spark.read.text(forward_path, lineSep="\n")
    index = materialise(ix.inverted_index(pi.postings_from_lines(lines)))
    write_count_index(index, "term", "postings", out_path, value_field="doc")
    return index


def index_people(
    spark: SparkSession,
    dump_path: str,
    titles_path: str,
    stop_path: str,
    out_dir: str,
    read: Reader = dp.records_from_files,
) -> DataFrame:
    """Dump, title list and stop list to forward and inverted index in one run.

    Returns the long form both indexes come from; writes ``forward`` and ``inverted``
    under ``out_dir`` without intermediate files. ``read`` gives the records of a dump that
    is stored in another form.
    """
    pages = dp.page_table(read(spark, dump_path))
    selected = pi.select_pages(pages, _titles(spark, titles_path))
    counts = pi.page_counts(selected, _stop(spark, stop_path))
    docs = selected.select(*DOC, "title")
    long = materialise(counts.join(docs, DOC, "inner").select(*DOC, "title", "term", "count"))
    write_lines(pi.bags_as_lines(ix.forward_index(counts, docs, DOC)), "value", f"{out_dir}/forward")
    postings = long.select("term", strip_controls(F.col("title")).alias("doc"), "count")
    write_count_index(ix.inverted_index(postings), "term", "postings", f"{out_dir}/inverted", value_field="doc")
    return long


def review_rating_job(spark: SparkSession, review_path: str, out_dir: str, min_reviews: int = 2) -> DataFrame:
    """Review feed files to kept ratings, ids, a saved ALS model and its training error."""
    blocks = rv.read_review_blocks(spark, review_path)
    reviews = rv.kept_reviews(rv.parse_review_blocks(blocks)).select("product", "user", "rating")
    kept = rc.keep_frequent_keys(materialise(reviews), "product", min_reviews)
    write_lines(kept, rv.rating_line(F.col("product"), F.col("user"), F.col("rating")), f"{out_dir}/ratings")
    kept = materialise(kept)
    ids = rc.id_maps(kept)
    encoded = materialise(rc.encode(kept, ids, keep=()))
    rc.train_als(encoded, ids).save(f"{out_dir}/model")
    model = rc.FactorModel.load(spark, f"{out_dir}/model")
    return rc.pair_error(encoded, model.predict_pairs(rc.distinct_pairs(encoded)))
