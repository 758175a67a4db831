"""Tokenizer alignment against tokenising whole texts."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quire.llm.alignment import Aligner, _count_pairs, _Words, align, word_lists, words_of


@pytest.fixture
def files(tokenizer_dir) -> tuple[str, str]:
    return tuple(os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _whole(aligner: Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, from the bytes of its tokens only."""
    if not text:
        return []
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    a_data, b_data = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_data) == b"".join(b_data) == f" {text}".encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        first, left, right = (i, j), len(a_data[i]), len(b_data[j])
        while left != right:
            if left < right:
                i += 1
                left += len(a_data[i])
            else:
                j += 1
                right += len(b_data[j])
        i, j = i + 1, j + 1
        groups.append((a[first[0] : i], b[first[1] : j]))
    return groups


def _texts() -> list[str | None]:
    """Invented texts of letters, white space and characters of several bytes."""
    rng = random.Random(5)
    letters = "ab é日🎉 \n\t ▁'1.,́​\xa0\x1c"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 25))) for _ in range(600)]
    return texts + [None, "", " ", "<s> and </s>, <|endoftext|> too", "Plain words, as usual. " * 50, "naïve café 東京 x²", "<0x41>A"]


def test_equals_whole_texts(spark, files):
    texts, aligner = _texts(), Aligner(*files)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in align(rows, *files).collect()}
    want = {i: _whole(aligner, t) for i, t in enumerate(texts)}
    pairs = Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    most = Counter()
    for (_, b), times in pairs.items():
        most[b] = max(most[b], times)
    for i, groups in want.items():
        links, row = [(a[-1], b[-1]) for a, b in groups], got[i]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in groups) for k in range(2))
        assert row.n_groups == row.n_links == len(groups)
        assert row.count_sum == sum(pairs[link] for link in links)
        assert row.n_best == sum(pairs[link] == most[link[1]] for link in links)
    assert sum(map(bool, want.values())) > 100 and len(got) == len(texts)


def test_frequent_words_are_remembered(monkeypatch):
    monkeypatch.setattr("quire.llm.alignment._KNOWN", 100)
    asked = []

    class Counting:
        def align(self, words):
            asked.extend(words)
            return [(1, 1, 1, word, b"") for word in words]

    words = _Words(Counting())
    for i in range(100):
        assert [found[3] for found in words.look_up(["often", f"word{i}"])] == ["often", f"word{i}"]
    assert asked.count("often") == 1 and len(words.found) + len(words.earlier) < 30


def test_long_texts_are_cut_at_spaces(monkeypatch):
    monkeypatch.setattr("quire.llm.alignment._PIECE", 10)
    text = "one two  three\n four five sixsevenandeight nine"
    parts = list(words_of(text))
    assert len(parts) > 2 and " ".join(w for p in parts for w in p) == text


def test_words_of_short_texts_are_looked_up_together(monkeypatch):
    assert list(word_lists(["a b", None, "", "c"])) == [[(0, ["a", "b"]), (3, ["c"])]]
    monkeypatch.setattr("quire.llm.alignment._PIECE", 10)
    monkeypatch.setattr("quire.llm.alignment._AHEAD", 15)
    held = list(word_lists(["one", "two three four five six", "seven"]))
    assert [sum(len(" ".join(part)) for _, part in h) < 30 for h in held] == [True] * len(held) and len(held) > 1
    assert " ".join(w for h in held for i, part in h if i == 1 for w in part) == "two three four five six"


def test_odd_rows_and_empty_table(odd, files):
    got = {r.doc_id: r for r in align(odd, *files).collect()}
    assert got[1].groups == got[2].groups == "" and got[3].groups == got[4].groups != ""
    assert got[6].n_groups > 0 and got[None].n_links > 0
    assert align(odd.limit(0), *files).collect() == []


def test_counting_pairs_needs_less_memory_than_the_links():
    links = pa.array([np.arange(512).tobytes()] * 8192, pa.binary())
    tracemalloc.start()
    pairs, times = _count_pairs(links)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < links.nbytes / 4
    assert np.bincount(pairs, times).tolist() == [8192] * 512
