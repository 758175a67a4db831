"""The project's modified Porter stemmer as staged Spark SQL projections.

The stemmer follows Porter (1980), *An algorithm for suffix stripping*, with three
changes: ``-ly`` is stripped together with ``-ed`` and ``-ing``, a final ``y`` never
becomes ``i``, and ``bli -> ble`` replaces ``abli -> able`` (plus ``logi -> log``).
Words under three characters are unchanged.

How it maps to expressions:

* ``y`` is a vowel after a consonant and a consonant otherwise. Two replacements mark
  every consonant ``y`` as ``Y`` (``^y`` and every ``y`` after a vowel or vowel ``y``),
  so afterwards the vowels are exactly ``[aeiouy]`` and everything else, ``Y`` and
  accented letters included, is a consonant. The marker is removed at the end.
* ``m`` (the number of vowel-to-consonant transitions) is ``regexp_count`` of a vowel
  followed by a consonant.
* Within a stage only the longest matching suffix counts. An anchored alternation finds
  it, because the regex engine reports the leftmost start, which is the longest suffix.
* Each stage is its own ``select``, so one stage's result is computed once and the next
  stage reads it as a column instead of repeating the whole expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy]"

# Stage 3 (Porter's step 2) suffix -> replacement, applied when m > 0 before the suffix.
STAGE3_RULES = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize",
    "bli": "ble", "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous",
    "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al", "iveness": "ive",
    "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
    "logi": "log",
}

# Stage 4 (Porter's step 3) suffix -> replacement, applied when m > 0 before the suffix.
STAGE4_RULES = {
    "icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "",
    "ness": "",
}

# Stage 5 (Porter's step 4) suffixes dropped when m > 1 before the suffix; ``ion`` only
# after ``s`` or ``t``.
STAGE5_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _m(c: Column) -> Column:
    return F.regexp_count(c, F.lit(VOWEL + CONSONANT))


def _has_vowel(c: Column) -> Column:
    return c.rlike(VOWEL)


def _cvc(c: Column) -> Column:
    # consonant, vowel, consonant at the end; the last not w, x or (consonant) y
    return c.rlike(CONSONANT + VOWEL + "[^aeiouywxY]$")


def _double_consonant(c: Column) -> Column:
    # two equal consonants at the end; a vowel y followed by a consonant y counts too
    return c.rlike(r"([^aeiouyY])\1$") | c.rlike("yY$")


def _drop(c: Column, n) -> Column:
    return F.left(c, F.length(c) - (n if isinstance(n, Column) else F.lit(n)))


def _longest_suffix(c: Column, suffixes) -> Column:
    alternation = "|".join(sorted(suffixes, key=len, reverse=True))
    return F.regexp_extract(c, f"({alternation})$", 1)


def _map_literal(rules: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in rules.items() for x in kv])


def mark_consonant_y(word: Column) -> Column:
    """Upper-case every ``y`` that acts as a consonant."""
    return F.regexp_replace(F.regexp_replace(word, "^y", "Y"), "([aeiouy])y", "$1Y")


def stage1(w: Column) -> Column:
    return (
        F.when(w.rlike("sses$"), _drop(w, 2))
        .when(w.rlike("ies$"), F.concat(_drop(w, 3), F.lit("i")))
        .when(w.rlike("[^s]s$"), _drop(w, 1))
        .otherwise(w)
    )


def _after_ed_ing_ly(s: Column) -> Column:
    return (
        F.when(s.rlike("(at|bl|iz)$"), F.concat(s, F.lit("e")))
        .when(_double_consonant(s), F.when(s.rlike("[lsz]$"), s).otherwise(_drop(s, 1)))
        .when((_m(s) == 1) & _cvc(s), F.concat(s, F.lit("e")))
        .otherwise(s)
    )


def stage2(w: Column, suffix: Column, stem: Column) -> Column:
    """``eed -> ee`` when m > 0; else drop ``ed``/``ing``/``ly`` after a vowel, then tidy."""
    return (
        F.when(suffix == "eed", F.when(_m(stem) > 0, _drop(w, 1)).otherwise(w))
        .when((suffix != "") & _has_vowel(stem), _after_ed_ing_ly(stem))
        .otherwise(w)
    )


def _replace_stage(w: Column, suffix: Column, stem: Column, rules: dict) -> Column:
    return F.when((suffix != "") & (_m(stem) > 0), F.concat(stem, F.element_at(_map_literal(rules), suffix))).otherwise(w)


def stage5(w: Column, suffix: Column, stem: Column) -> Column:
    ok = (suffix != "") & (_m(stem) > 1) & ((suffix != "ion") | stem.rlike("[st]$"))
    return F.when(ok, stem).otherwise(w)


def stage6(w: Column) -> Column:
    without_e = _drop(w, 1)
    m = _m(without_e)
    drop_e = w.endswith("e") & ((m > 1) | ((m == 1) & ~_cvc(without_e)))
    return F.when(drop_e, without_e).otherwise(w)


def stage6_ll(w: Column) -> Column:
    return F.when(w.endswith("ll") & (_m(w) > 1), _drop(w, 1)).otherwise(w)


def with_stems(words: DataFrame, word_col: str = "word", stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col`` holding the stem of ``word_col`` (words already lower-cased).

    Apply it to distinct words, not to every occurrence: a corpus repeats a small
    vocabulary many times, so stemming the vocabulary once and joining back is far
    cheaper than stemming each token.
    """
    cols = [c for c in words.columns if c != stem_col]
    keep = [F.col(c) for c in cols]
    w = F.col("_w")
    df = words.select(*keep, mark_consonant_y(F.col(word_col)).alias("_w"))
    df = df.select(*keep, stage1(w).alias("_w"))
    df = df.select(*keep, w, _longest_suffix(w, ["eed", "ed", "ing", "ly"]).alias("_s"))
    df = df.select(*keep, stage2(w, F.col("_s"), _drop(w, F.length("_s"))).alias("_w"))
    for rules in (STAGE3_RULES, STAGE4_RULES):
        df = df.select(*keep, w, _longest_suffix(w, rules).alias("_s"))
        df = df.select(*keep, _replace_stage(w, F.col("_s"), _drop(w, F.length("_s")), rules).alias("_w"))
    df = df.select(*keep, w, _longest_suffix(w, STAGE5_SUFFIXES).alias("_s"))
    df = df.select(*keep, stage5(w, F.col("_s"), _drop(w, F.length("_s"))).alias("_w"))
    df = df.select(*keep, stage6(w).alias("_w"))
    df = df.select(*keep, stage6_ll(w).alias("_w"))
    stem = F.when(F.length(F.col(word_col)) < 3, F.col(word_col)).otherwise(F.replace(w, F.lit("Y"), F.lit("y")))
    return df.select(*keep, stem.alias(stem_col))
