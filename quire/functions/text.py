"""Column expressions for XML records, wiki markup and tokens.

Everything here is a built-in Spark SQL expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, LF, CR, FF and the punctuation , . : ; ? < > { } ! [ ] | - _ ( ) '
DELIMITER_CLASS = r"[ \t\n\r\f,.:;?<>{}!\[\]|\-_()']"
_NOT_DELIMITER = r"[^ \t\n\r\f,.:;?<>{}!\[\]|\-_()']"

# A kept token is a whole delimiter-bounded piece made only of Unicode letters.
# The lookarounds make the piece run from a delimiter (or the start) to a delimiter (or
# the end), so a piece holding any other character is skipped whole, not cleaned.
TOKEN_PATTERN = rf"(?<!{_NOT_DELIMITER})\p{{L}}+(?!{_NOT_DELIMITER})"

_NAMED = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "amp": "&"}
_REFERENCE = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|lt|gt|quot|apos|amp);"


def _referenced(ref: Column) -> Column:
    """The character that a reference (without ``&`` and ``;``) names, or the whole reference if there is none."""
    digits = F.regexp_replace(ref, "^#[xX]?0*", "")
    point = F.when(ref.rlike("^#[xX]0*[0-9a-fA-F]{1,6}$"), F.conv(digits, 16, 10)).when(
        ref.rlike("^#0*[0-9]{1,7}$"), digits
    ).try_cast("bigint")
    exists = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    out = F.when(exists, F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32"))
    for name, char in _NAMED.items():
        out = out.when(ref == name, F.lit(char))
    return out.otherwise(F.concat(F.lit("&"), ref, F.lit(";")))


def decode_xml_entities(col: Column) -> Column:
    """Decode the five named XML entities and numeric references, each once.

    References to no character stay as they are. Texts without numeric references take
    plain replacements; ``&amp;`` goes last there so that ``&amp;lt;`` becomes ``&lt;``.
    """
    named = col
    for name, char in _NAMED.items():
        named = F.replace(named, F.lit(f"&{name};"), F.lit(char))
    chars = F.transform(F.regexp_extract_all(col, F.lit(_REFERENCE), 1), _referenced)
    between = F.split(col, _REFERENCE)
    joined = F.array_join(F.zip_with(between, F.concat(chars, F.array(F.lit(""))), lambda t, c: F.concat(t, c)), "")
    return F.when(F.instr(col, "&#") > 0, joined).otherwise(named)


def xml_element_text(raw: Column, element: str) -> Column:
    """Raw content of the first ``<element>`` in the record ('' when absent)."""
    return F.regexp_extract(raw, rf"(?s)<{element}>(.*?)</{element}>", 1)


def page_id(raw: Column) -> Column:
    """The first ``<id>`` directly inside ``<page>``: the one before ``<revision``."""
    head = F.substring_index(raw, "<revision", 1)
    return F.regexp_extract(head, r"<id>\s*([0-9]+)\s*</id>", 1).try_cast("bigint")


def page_wikitext(raw: Column) -> Column:
    """Content of ``<text ...>...</text>``; '' for a self-closed ``<text ... />``."""
    return F.regexp_extract(raw, r"(?s)<text(?:\s[^>]*[^/>])?>(.*?)</text>", 1)


# Depth of template nesting removed by unrolled passes; deeper nests fall back to a
# per-row loop bounded by the number of ``{{`` in the row.
_TEMPLATE_PASSES = 4
_INNER_TEMPLATE = r"\{\{[^{}]*\}\}"


def wiki_to_text(wikitext: Column) -> Column:
    """Turn wiki markup into plain text with a fixed chain of rewrites.

    Order: comments, references, innermost templates until none remain, prefixed links
    (categories and language links), piped and plain links, bracketed and bare URLs,
    remaining tags, runs of quote or equals marks, then ``&nbsp;`` and the basic
    entities. Case, Unicode and all other characters are kept.
    """
    t = F.regexp_replace(wikitext, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?s)<ref[^>]*/>", "")
    t = F.regexp_replace(t, r"(?s)<ref.*?</ref>", "")
    t = remove_templates(t)
    t = F.regexp_replace(t, r"(?s)\[\[\p{L}+:.*?\]\]", "")
    t = F.regexp_replace(t, r"\[\[([^\[\]|]*)\|([^\[\]]*)\]\]", "$2")
    t = F.regexp_replace(t, r"\[\[([^\[\]|]*)\]\]", "$1")
    t = F.regexp_replace(t, r"\[https?://[^\s\]]*\s+([^\]]*)\]", "$1")
    t = F.regexp_replace(t, r"https?://\S*", "")
    t = F.regexp_replace(t, r"<[^>]*>", "")
    t = F.regexp_replace(t, r"'{2,}|={2,}", "")
    t = F.replace(t, F.lit("&nbsp;"), F.lit(" "))
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')):
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return F.replace(t, F.lit("&amp;"), F.lit("&"))


def remove_templates(col: Column) -> Column:
    """Delete innermost ``{{...}}`` spans repeatedly until none remain.

    Four unrolled passes handle ordinary nesting inside code generation. A row still
    holding a template after them loops at most once per ``{{`` it contains, which is
    enough to reach the fixed point because every pass that changes the row removes at
    least one ``{{``.
    """
    out = col
    for _ in range(_TEMPLATE_PASSES):
        out = F.regexp_replace(out, _INNER_TEMPLATE, "")
    deep = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.regexp_count(out, F.lit(r"\{\{")), F.lit(1))),
        out,
        lambda acc, _i: F.when(acc.rlike(_INNER_TEMPLATE), F.regexp_replace(acc, _INNER_TEMPLATE, "")).otherwise(
            acc
        ),
    )
    return F.when(out.rlike(_INNER_TEMPLATE), deep).otherwise(out)


def token_pieces(text: Column) -> Column:
    """Kept pieces of a text, in order, not yet lower-cased.

    Callers lower-case each piece after exploding it: lower-casing pieces (not the
    whole text) keeps context-dependent mappings such as the Greek final sigma tied to
    the token itself.
    """
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def strip_controls(col: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, as Java's ``String.trim``."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
