"""Fingerprints, near-duplicate components and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.llm import fingerprints, repeats, simhash_dedup
from quire.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(30)]
    links = spark.createDataFrame(chain + [(100, 105), (105, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(31)}, 100: 100, 101: 100, 105: 100}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_exactly_what_lies_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):  # walk away from each value, one to four bits at a time
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                v ^= 1 << bit
            values.add(v)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")

    def classes(pairs):
        root = {v: v for v in signed}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            low, high = sorted((find(a), find(b)))
            root[high] = low
        return {v: find(v) for v in signed}

    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
    links = [(r.a, r.b) for r in simhash_dedup.near_links(fps, radius).collect()]
    assert set(links) <= set(near)
    assert classes(links) == classes(near)
    found = fingerprints.within_radius(fps, fps, radius, blocks=radius + 2).collect()
    assert {(r.query, r.fp) for r in found} == set(near)


def test_near_duplicates_on_odd_rows(odd, documents):
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(odd).collect()}
    assert got[3] == got[4] == 3 and got[1] == got[2] == got[5] == 1 and got[None] is None
    kept = simhash_dedup.keep_first(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 6, None}
    assert simhash_dedup.near_duplicates(documents("a").limit(0)).count() == 0


def test_edited_fingerprints(documents):
    texts = ["alpha beta gamma delta epsilon", None, "ünïcode wörds hére", "last text of all"]
    rows = fingerprints.fingerprint_edits(documents(*texts)).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        own, after = texts[i] or "", texts[(i + 1) % 4] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1].near_edited == 1.0 and rows[0].near_docs == 1 and rows[1].near_docs is None


def test_fingerprints_of_odd_rows(odd):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(odd).collect()}
    assert len(rows) == 7 and rows[3].fingerprint == rows[4].fingerprint
    assert fingerprints.fingerprint_edits(odd.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most", [4096, 1])
def test_repeats_equal_brute_force(documents, monkeypatch, keep_first, most):
    monkeypatch.setattr(repeats, "_HOT_RUNS", most)
    length, rng = 130, random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))
    passage = words(60)
    texts = [words(40) + passage + words(20), passage, words(9) + passage[10:200] + words(9), "a" * 500, passage, "ab" * 200, None]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + length] for d in data for p in range(len(d) - length + 1))
    rows = repeats.remove_repeats(documents(*texts), length, keep_first).orderBy("doc_id").collect()
    done = set()
    for row, d in zip(rows, data, strict=True):
        gone = set()
        for p in range(len(d) - length + 1):
            window = d[p : p + length]
            if window in done if keep_first else seen[window] > 1:
                gone.update(range(p, p + length))
            done.add(window)
        assert bytes(row.kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert sum(s.length for s in row.removed) == len(gone)


def test_texts_without_repeats(odd):
    got = {r.doc_id: r for r in repeats.without_repeats(odd).collect()}
    assert len(got) == 7 and got[3].text == got[4].text == "same words here" and got[1].text is None
    assert got[6].n_chars == len(got[6].text) < 15000
    assert repeats.without_repeats(odd.limit(0)).columns == odd.columns
    assert repeats.remove_repeats(odd.select("doc_id", F.lit("").alias("text"))).where("size(removed) > 0").count() == 0


def test_a_passage_of_55_words_stays_only_where_it_is_first(documents):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(n))
    passage = words(55)
    texts = [f"{words(30)} {passage} {words(30)}" for _ in range(3)] + [words(80)]
    got = [r.text for r in repeats.without_repeats(documents(*texts), length=250).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[3] == texts[3]
    for text, cut in zip(texts[1:3], got[1:3], strict=True):
        before, after = text.split(passage)
        assert cut.startswith(before.rstrip()) and cut.endswith(after.lstrip()) and len(cut) < len(before) + len(after) + 4
