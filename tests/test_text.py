"""Tokens, wiki markup rewriting and the page table."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.functions import text as tx
from quire.operators import corpus as cp
from quire.sources import dump as dp


def _tokens(spark, text):
    df = spark.createDataFrame([("f", 0, text)], "dump_file string, byte_offset long, text string")
    return [r.token for r in cp.corpus_tokens(df).orderBy("pos").collect()]


def test_tokens_drop_pieces_with_non_letters_whole(spark):
    assert _tokens(spark, "Don't re-use \"this\" a/b r2d2 Café_x.") == ["don", "t", "re", "use", "café", "x"]


def test_tokens_lower_case_per_token(spark):
    assert _tokens(spark, "İSTANBUL ΟΔΟΣ") == ["i̇stanbul", "οδος"]
    assert _tokens(spark, "50% x y ok ") == []


def test_positions_count_only_kept_tokens(spark):
    df = spark.createDataFrame([("f", 0, "a 1 b")], "dump_file string, byte_offset long, text string")
    assert [(r.pos, r.token) for r in cp.corpus_tokens(df).orderBy("pos").collect()] == [(0, "a"), (1, "b")]


def _plain(spark, markup):
    df = spark.createDataFrame([(markup,)], "w string")
    return df.select(tx.wiki_to_text(F.col("w")).alias("t")).first().t



def test_markup_to_text(spark):
    src = (
        "{{Infobox person| name = X | birth = {{birth date|1925|7|4}} }}"
        "'''Ada''' <!-- hidden --> was a [[writer]] and [[Poetry|poet]].<ref name=\"a\">cite</ref>"
        "<ref name=\"b\"/> == Life == See [http://example.org the site] or https://x.y/z ok."
        "[[Category:Writers]] [[xx:Ada]] a&nbsp;b &amp;lt; <span>in</span>"
    )
    assert _plain(spark, src) == "Ada  was a writer and poet.  Life  See the site or  ok.  a b &lt; in"


def test_deep_templates_are_removed_to_the_fixed_point(spark):
    deep = "x" + "{{a" * 9 + "}}" * 9 + "y"
    assert _plain(spark, deep) == "xy"


def test_entities_decode_in_one_pass(spark):
    df = spark.createDataFrame([("&amp;lt; &#233; &#x1F600; &quot;q&quot; &apos;",)], "s string")
    assert df.select(tx.decode_xml_entities(F.col("s"))).first()[0] == "&lt; é \U0001F600 \"q\" '"


# Invented export records for the test.
_PAGE = (
    "<page>\n  <title> A &amp; B </title>\n  <ns>0</ns>\n  <id>7</id>\n  <revision>\n    <id>70</id>\n"
    "    <text xml:space=\"preserve\">Hi &lt;b&gt;</text>\n  </revision>\n</page>"
)
_EMPTY = "<page>\n  <title>E</title>\n  <id>8</id>\n  <revision>\n    <id>80</id>\n    <text xml:space=\"preserve\" />\n  </revision>\n</page>"


def test_page_table_fields_and_dirty_records(spark):
    rows = [("f", 0, _PAGE), ("f", 0, _PAGE), ("f", 500, _EMPTY), ("f", 900, "<page>\n  <title>cut")]
    recs = spark.createDataFrame(rows, "dump_file string, byte_offset long, raw_xml string")
    pages = {r.byte_offset: r for r in dp.page_table(recs).collect()}
    assert sorted(pages) == [0, 500]
    assert pages[0].title == " A & B " and pages[0].page_id == 7 and pages[0].wikitext == "Hi <b>"
    assert pages[500].wikitext == "" and pages[500].page_id == 8
    quarantine = {(r.byte_offset, r.copies, r.terminated) for r in dp.record_quarantine(recs).collect()}
    assert quarantine == {(0, 2, True), (900, 1, False)}


def test_tokens_match_a_plain_python_split_on_every_page(spark, data_root):
    import os
    import re

    from quire.plans import indexing

    tables = os.path.join(data_root, "sf0.01")
    texts = {(r.dump_file, r.byte_offset): r.text for r in indexing.page_plain_text(spark, tables).collect()}
    got = {}
    for r in indexing.corpus_tokens(spark, tables).collect():
        got.setdefault((r.dump_file, r.byte_offset), []).append((r.pos, r.token))
    delimiters = re.compile(r"[ \t\n\r\f,.:;?<>{}!\[\]|\-_()']")
    for key, text in texts.items():
        expected = [p.lower() for p in delimiters.split(text) if p and p.isalpha()]
        assert [t for _, t in sorted(got.get(key, []))] == expected, key


def test_references_decode_once_and_never_fail(spark):
    cases = {
        "&#38;lt;": "&lt;", "&amp;lt;": "&lt;", "&#65;&#x42;&lt;": "AB<", "&#x110000;": "&#x110000;",
        "&#99999999999999999999;": "&#99999999999999999999;", "&#xD800; &#0;": "&#xD800; &#0;", "&#x1F600;&other;": "😀&other;",
    }
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    assert {r.t: r.d for r in df.select("t", tx.decode_xml_entities(F.col("t")).alias("d")).collect()} == cases
