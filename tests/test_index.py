"""Index line format, bags, postings, pruning and the vocabulary."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import features as ft
from quire.operators import index as ix

DOC = ["dump_file", "byte_offset"]


def test_parse_bracket_line(spark):
    lines = spark.createDataFrame([("T <a,3>,<Doe, J,2>,<w, 3>,<n,-1>",), ("no entries",)], "value string")
    rows = ix.read_index_lines(lines, "bracket").collect()
    assert len(rows) == 1
    assert rows[0].key == "T"
    assert [(e.value, e["count"]) for e in rows[0].entries] == [("a", 3), ("Doe, J", 2)]


def test_parse_tab_line_keeps_key_untrimmed(spark):
    lines = spark.createDataFrame([(" k \t<a,1>",), ("e\t",), ("A < B\t<w,3>",)], "value string")
    rows = {r.key: [(e.value, e["count"]) for e in r.entries] for r in ix.read_index_lines(lines, "tab").collect()}
    assert rows == {" k ": [("a", 1)], "e": [], "A < B": [("w", 3)]}


def test_format_omits_bracketed_strings_without_trailing_comma(spark):
    df = spark.createDataFrame([("k", [("a", 1), ("b>c", 2)]), ("z", [("<x", 1)])], "key string, terms array<struct<term:string,count:bigint>>")
    got = {r.line for r in df.select(ix.format_index_line(F.col("key"), F.col("terms")).alias("line")).collect()}
    assert got == {"k\t<a,1>", "z\t"}


def test_forward_index_keeps_empty_bags(spark):
    docs = spark.createDataFrame([("f", 1, "A"), ("f", 2, "B")], "dump_file string, byte_offset long, title string")
    counts = spark.createDataFrame([("f", 1, "y", 1), ("f", 1, "x", 3)], "dump_file string, byte_offset long, term string, count long")
    bags = {r.byte_offset: [(e.term, e["count"]) for e in r.terms] for r in ix.forward_index(counts, docs, DOC).collect()}
    assert bags == {1: [("x", 3), ("y", 1)], 2: []}


def test_inverted_index_keeps_repeated_postings(spark):
    long = spark.createDataFrame([("x", "d1", 3), ("y", "d1", 1), ("x", "d2", 1), ("x", "d1", 3)], "term string, doc string, count long")
    inv = {r.term: [(p.doc, p["count"]) for p in r.postings] for r in ix.inverted_index(long).collect()}
    assert inv == {"x": [("d1", 3), ("d1", 3), ("d2", 1)], "y": [("d1", 1)]}


def test_chunks_concatenate_to_the_full_list(spark):
    rows = [("the", f"d{i:03d}", i % 3 + 1) for i in range(25)] + [("rare", "d001", 1)]
    long = spark.createDataFrame(rows, "term string, doc string, count long")
    chunks = ix.chunked_postings(long, chunk_size=4).collect()
    by_term = {}
    for r in sorted(chunks, key=lambda r: (r.term, r.chunk)):
        by_term.setdefault(r.term, []).append([(p.doc, p["count"]) for p in r.postings])
    full = {r.term: [(p.doc, p["count"]) for p in r.postings] for r in ix.inverted_index(long).collect()}
    assert {t: [p for c in cs for p in c] for t, cs in by_term.items()} == full
    assert [len(c) for c in by_term["the"]] == [4, 4, 4, 4, 4, 4, 1]


def test_prune_keeps_terms_in_more_than_threshold_bags(spark):
    rows = [("f", i, [("common", 2), ("edge", 1)] if i < 200 else [("common", 1)]) for i in range(201)]
    bags = spark.createDataFrame(rows, "dump_file string, byte_offset long, terms array<struct<term:string,count:bigint>>")
    pruned = {r.byte_offset: [(e.term, e["count"]) for e in r.terms] for r in ix.prune_rare_terms(bags, DOC, 200).collect()}
    assert pruned[0] == [("common", 2)] and pruned[200] == [("common", 1)]
    assert all(t != "edge" for bag in pruned.values() for t, _ in bag)


def test_bag_map_round_trip_and_last_value_wins(spark):
    df = spark.createDataFrame([([("a", 1), ("b", 2)],), ([("a", 1), ("a", 5)],), ([],)], "terms array<struct<term:string,count:bigint>>")
    maps = [r.m for r in df.select(ix.bags_to_maps(F.col("terms")).alias("m")).collect()]
    assert maps == [{"a": 1, "b": 2}, {"a": 5}, {}]
    back = df.limit(1).select(ix.maps_to_bags(ix.bags_to_maps(F.col("terms"))).alias("b")).first().b
    assert [(e.term, e["count"]) for e in back] == [("a", 1), ("b", 2)]


def test_expand_bag_repeats_terms_by_their_counts(spark):
    bags = [(1, [("b", 1), ("a", 2)]), (2, [])]
    df = spark.createDataFrame(bags, "i int, terms array<struct<term:string,count:bigint>>")
    got = {r.i: r.s for r in df.select("i", ix.expand_bag(F.col("terms")).alias("s")).collect()}
    assert got == {1: "b a a", 2: ""}


def test_vocabulary_by_first_appearance(spark):
    rows = [(0, 0, "b"), (0, 1, "x"), (1, 0, "a"), (1, 1, "b")]
    entries = spark.createDataFrame(rows, "i long, pos int, term string")
    vocab = {r.term: r.term_id for r in ft.first_appearance_vocabulary(entries).collect()}
    assert vocab == {"b": 1, "x": 2, "a": 3}


def test_label_lines_and_primary_labels(spark):
    lines = spark.createDataFrame(
        [(1, "A : poet,actor"), (2, "A : Judge"), (3, "B:cook"), (4, "C : cook"), (5, "D : "), (6, "E : ,,"), (7, "F : a,,b,")],
        "line_no long, line string",
    )
    parsed = {r.name: r.labels for r in ft.parse_label_lines(lines).collect() if r.line_no != 1}
    assert parsed == {"A": ["Judge"], "C": ["cook"], "D": [""], "E": [], "F": ["a", "", "b"]}
    people = spark.createDataFrame([("A",), ("B",), ("E",)], "value string")
    primary = {r.name: r.label for r in ft.primary_labels(ft.parse_label_lines(lines), people).collect()}
    assert primary == {"A": "Judge"}


def test_document_frequency_counts_pages(spark):
    counts = spark.createDataFrame(
        [("f", 1, "x", 3), ("f", 2, "x", 1), ("g", 1, "x", 2), ("f", 1, "y", 1)], "dump_file string, byte_offset long, term string, count long"
    )
    got = {r.term: (r.df, r.total) for r in ix.document_frequency(counts, DOC).collect()}
    assert got == {"x": (3, 6), "y": (1, 1)}
    repeated = counts.unionByName(counts)
    assert {r.term: r.df for r in ix.document_frequency(repeated, DOC, unique=False).collect()} == {"x": 3, "y": 1}


def test_pages_are_dealt_by_the_size_of_their_text(spark):
    from quire.plans.indexing import dealt

    # 20 pages of 4 MB that compress to almost nothing, made up for the test
    pages = spark.range(20).selectExpr("'f' dump_file", "id byte_offset", "'t' title", "repeat('word ', 800000) raw_xml", "'' wikitext")
    assert dealt(pages).rdd.getNumPartitions() == 10


def test_copies_are_dropped_in_tasks_of_bounded_text(spark):
    from quire.operators.dedupe import drop_copies

    # 20 records of 4 MB that compress to almost nothing, one of them twice, and two without a key; made up for the test
    made = "if(id < 20, id, if(id < 21, 0, null)) byte_offset"
    records = spark.range(23).selectExpr("concat('f', id % 2) dump_file", made, "repeat('word ', if(id < 21, 800000, 1)) raw_xml")
    once = drop_copies(records, DOC, F.octet_length("raw_xml"))
    assert once.rdd.getNumPartitions() == 11
    assert sorted(r[0] for r in once.select(F.coalesce("byte_offset", F.lit(-1))).collect()) == [-1, -1, *range(20)]
