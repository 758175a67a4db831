"""The staged Spark stemmer against hand-traced stems and a plain statement of the rules."""

from __future__ import annotations

import itertools
import random

import pytest

from porter_rules import STEP3, STEP4, STEP5, stem
from quire.operators.corpus import stem_table

TRACED = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "ies": "i", "is": "is",
    "feed": "feed", "agreed": "agre", "disabled": "disabl", "matting": "mat", "mating": "mate",
    "meetings": "meet", "milling": "mill", "sing": "sing", "happy": "happy", "quickly": "quick",
    "family": "fami", "only": "on", "fly": "fly", "families": "famili", "relational": "relat",
    "hopefulness": "hope", "adoption": "adopt", "controlling": "control", "element": "element",
    "ourselves": "ourselv", "yourselves": "yourselv", "themselves": "themselv", "his": "hi",
    "this": "thi", "are": "ar", "was": "wa", "has": "ha", "does": "doe", "because": "becaus",
    "during": "dure", "before": "befor", "above": "abov", "once": "onc", "willing": "will",
    "owned": "own", "mostly": "most",
}


def _spark_stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    return {r.word: r.stem for r in stem_table(df).collect()}


@pytest.mark.parametrize("word,expected", sorted(TRACED.items()))
def test_rules_give_traced_stems(word, expected):
    assert stem(word) == expected


def test_spark_gives_traced_stems(spark):
    assert _spark_stems(spark, TRACED) == TRACED


def test_spark_matches_rules_on_generated_words(spark):
    rng = random.Random(7)
    alphabet = "aeiouyysslltdbnzwxcé"
    suffixes = sorted({s for s, _ in STEP3} | {s for s, _ in STEP4} | set(STEP5) | {"ed", "ing", "ly", "eed", "sses", "ies", "s"})
    words = {"".join(p) for n in range(1, 6) for p in itertools.product("ayse", repeat=n)}
    words |= {"".join(rng.choice(alphabet) for _ in range(rng.randint(3, 12))) for _ in range(3000)}
    words |= {
        "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) + rng.choice(suffixes) + rng.choice(["", "s", "ed", "ing", "ly", "e"])
        for _ in range(3000)
    }
    got = _spark_stems(spark, words)
    bad = {w: (got[w], stem(w)) for w in words if got[w] != stem(w)}
    assert not bad


def test_short_words_and_non_ascii_letters_pass_through(spark):
    got = _spark_stems(spark, ["a", "is", "ελληνικά", "café", "yyy", "i̇s"])
    assert got["a"] == "a" and got["is"] == "is"
    assert got["ελληνικά"] == stem("ελληνικά")
    assert got["café"] == stem("café")
    assert got["yyy"] == stem("yyy")


def test_stem_collisions_match_brute_force(spark, data_root):
    import os
    from collections import Counter

    from quire.plans import indexing

    tables = os.path.join(data_root, "sf0.01")
    pairs = indexing.corpus_stems(spark, tables).collect()
    expected = {s: n for s, n in Counter(r.stem for r in pairs).items() if n >= 2}
    got = {r.stem: r.words for r in indexing.stem_collisions(spark, tables).collect()}
    assert got == expected
