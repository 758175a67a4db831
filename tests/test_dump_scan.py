"""Tagged record scanning against a brute-force scan, for any split size and gzip."""

from __future__ import annotations

import gzip
import os
import random

import pytest

from quire.sources.dump import read_tagged_records


def _brute(data: bytes, start: bytes, end: bytes):
    out, pos = [], 0
    while True:
        s = data.find(start, pos)
        if s < 0:
            return out
        e = data.find(end, s + len(start))
        if e < 0:
            return out
        pos = e + len(end)
        out.append((s, data[s:pos].decode("utf-8")))


def _files(folder: str, n_files: int = 3):
    # Page records invented for the test, with accented text, start tags inside records, stray end tags and a cut-off last record.
    rng = random.Random(3)
    os.makedirs(folder, exist_ok=True)
    expected = {}
    for f in range(n_files):
        parts = [b"<mediawiki>\n  <siteinfo>x</siteinfo>\n"]
        for i in range(40):
            body = " ".join(rng.choice(["caf\xe9", "αβ", "word", "<pag>", "x"] + ["<page>"] * (i % 9 == 0)) for _ in range(rng.randint(0, 60)))
            parts.append(f"  <page>\n    <title>T{f}-{i}</title>\n    <text>{body}</text>\n  </page>\n".encode())
            if i % 7 == 0:
                parts.append(b"</page> between records </page>")
        parts.append(b"  <page><title>cut")
        data = b"".join(parts)
        name = f"dump-{f}.xml"
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
        expected.update({(name, off): rec for off, rec in _brute(data, b"<page>", b"</page>")})
    return expected


@pytest.mark.parametrize("split_bytes", [256, 1000, 128 * 1024 * 1024])
def test_plain_files_any_split_size(spark, scratch, split_bytes):
    expected = _files(scratch + "/plain")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = {(r.file, r.offset): r.record for r in read_tagged_records(spark, scratch + "/plain").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_gzip_files(spark, scratch):
    expected = _files(scratch + "/plain")
    os.makedirs(scratch + "/gz")
    for name in os.listdir(scratch + "/plain"):
        with open(os.path.join(scratch, "plain", name), "rb") as src, gzip.open(os.path.join(scratch, "gz", name + ".gz"), "wb") as dst:
            dst.write(src.read())
    got = {(r.file, r.offset): r.record for r in read_tagged_records(spark, scratch + "/gz").collect()}
    assert got == expected


def test_tags_match_literally(spark, scratch):
    os.makedirs(scratch + "/lit")
    data = b'<page id="1">x</page> <PAGE>y</PAGE> <<page>z</page>'
    with open(scratch + "/lit/a.xml", "wb") as fh:
        fh.write(data)
    got = [(r.offset, r.record) for r in read_tagged_records(spark, scratch + "/lit").collect()]
    assert got == [(data.find(b"<page>"), "<page>z</page>")]
