"""A plain-Python statement of the stemming rules, used only to check the Spark version.

Every word is first written as a string of ``v`` and ``c``, a letter for each of its vowels and
consonants. All conditions of the rules are then questions about the end or the content of that
string. No regular expressions are used, so no code path is shared with the version under test.
"""

from __future__ import annotations

STEP3 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
         ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
         ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
         ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
         ("logi", "log")]
STEP4 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
         ("ness", "")]
STEP5 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
         "ism", "ate", "iti", "ous", "ive", "ize"]


def kinds(word: str) -> str:
    """``v`` for a, e, i, o, u and for y after a consonant, ``c`` for all other letters."""
    out = ""
    for letter in word:
        out += "v" if letter in "aeiou" or (letter == "y" and out.endswith("c")) else "c"
    return out


def measure(part: str) -> int:
    return kinds(part).count("vc")


def ends_short(part: str) -> bool:
    """Ends in consonant, vowel, consonant, the last not w, x or y."""
    return kinds(part).endswith("cvc") and not part.endswith(("w", "x", "y"))


def ends_double(part: str) -> bool:
    """Ends in the same letter twice, the last one a consonant (in ``yy`` the first may be a vowel)."""
    return kinds(part).endswith("c") and part[-2:] == 2 * part[-1]


def replace_longest(word: str, endings: dict[str, str], condition) -> str:
    """Only the longest matching ending is tried; ``condition`` judges what stands before it."""
    matching = [e for e in endings if word.endswith(e)]
    if not matching:
        return word
    ending = max(matching, key=len)
    part = word.removesuffix(ending)
    return part + endings[ending] if condition(part, ending) else word


def plural(word: str) -> str:
    return replace_longest(word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, lambda part, ending: True)


def past_or_adverb(word: str) -> str:
    if word.endswith("eed"):
        return replace_longest(word, {"eed": "ee"}, lambda part, _: measure(part) > 0)
    part = replace_longest(word, {"ed": "", "ing": "", "ly": ""}, lambda part, _: "v" in kinds(part))
    if part == word:
        return word
    if part.endswith(("at", "bl", "iz")):
        return part + "e"
    if ends_double(part):
        return part if part[-1] in "lsz" else part[:-1]
    return part + "e" if measure(part) == 1 and ends_short(part) else part


def final_letters(word: str) -> str:
    if word.endswith("e"):
        part = word[:-1]
        if measure(part) > 1 or (measure(part) == 1 and not ends_short(part)):
            word = part
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def stem(word: str) -> str:
    if len(word) < 3:
        return word
    word = past_or_adverb(plural(word))
    for endings in (dict(STEP3), dict(STEP4)):
        word = replace_longest(word, endings, lambda part, _: measure(part) > 0)
    word = replace_longest(
        word,
        dict.fromkeys(STEP5, ""),
        lambda part, ending: measure(part) > 1 and (ending != "ion" or part.endswith(("s", "t"))),
    )
    return final_letters(word)
