"""Reference SQL by query name, for checking the Spark jobs with DuckDB."""

from __future__ import annotations

from quire.plans import classification as cl
from quire.plans import indexing as ix
from quire.plans import ratings as rt

ORACLE_SQL = {
    "title_list": ix.TITLE_LIST_SQL,
    "dump_record_quarantine": ix.DUMP_RECORD_QUARANTINE_SQL,
    "wiki_page_table": ix.WIKI_PAGE_TABLE_SQL,
    "title_list_misses": ix.TITLE_LIST_MISSES_SQL,
    "people_page_extract": ix.PEOPLE_PAGE_EXTRACT_SQL,
    "label_file_rows": cl.LABEL_FILE_ROWS_SQL,
    "primary_professions": cl.PRIMARY_PROFESSIONS_SQL,
    "review_records": rt.REVIEW_RECORDS_SQL,
    "product_review_counts": rt.PRODUCT_REVIEW_COUNTS_SQL,
    "reviewer_counts": rt.REVIEWER_COUNTS_SQL,
    "rating_records": rt.RATING_RECORDS_SQL,
    "rating_line_quarantine": rt.RATING_LINE_QUARANTINE_SQL,
    "repeated_rating_pairs": rt.REPEATED_RATING_PAIRS_SQL,
    "product_mean_baseline_mse": rt.PRODUCT_MEAN_BASELINE_MSE_SQL,
    "rating_id_maps": rt.RATING_ID_MAPS_SQL,
    "encoded_ratings": rt.ENCODED_RATINGS_SQL,
    "review_product_filter": rt.REVIEW_PRODUCT_FILTER_SQL,
}
