"""Spark queries against their reference SQL in DuckDB, on the sample and dirty tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from quire.plans import classification, indexing, ratings
from quire.plans.oracles import ORACLE_SQL

TABLES = ["dump_pages", "people_titles", "professions", "review_blocks", "rating_lines", "stop_terms"]
QUERIES = {
    "title_list": indexing.title_list,
    "dump_record_quarantine": indexing.dump_record_quarantine,
    "wiki_page_table": indexing.wiki_page_table,
    "title_list_misses": indexing.title_list_misses,
    "people_page_extract": indexing.people_page_extract,
    "label_file_rows": classification.label_file_rows,
    "primary_professions": classification.primary_professions,
    "review_records": ratings.review_records,
    "product_review_counts": ratings.product_review_counts,
    "reviewer_counts": ratings.reviewer_counts,
    "rating_records": ratings.rating_records,
    "rating_line_quarantine": ratings.rating_line_quarantine,
    "repeated_rating_pairs": ratings.repeated_rating_pairs,
    "product_mean_baseline_mse": ratings.product_mean_baseline_mse,
    "rating_id_maps": ratings.rating_id_maps,
    "encoded_ratings": ratings.encoded_ratings,
    "review_product_filter": ratings.review_product_filter,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    expected = sorted(tuple(_norm(x) for x in r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(_norm(x) for x in r) for r in QUERIES[name](spark, tables_dir).collect())
    assert got == expected
