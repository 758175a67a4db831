"""Review feeds: blank-line-separated review blocks and rating lines.

Both parsers return the kept rows and, for the dropped ones, the first reason that
applies, so quarantine tables come from the same expressions as the parsed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Line positions of product, user and rating in a review block, and the keys expected there.
REVIEW_FIELDS = (0, 3, 6)
REVIEW_KEYS = ("product/productId", "review/userId", "review/score")

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """A decimal number with surrounding white space ignored; null unless finite."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _value(line: Column) -> Column:
    """Text after the line's first tab up to the next tab or the end."""
    return F.substring_index(F.substr(line, F.instr(line, "\t") + 1), "\t", 1)


def _key(line: Column) -> Column:
    return F.substring_index(line, "\t", 1)


def _evaluated_once(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Add ``fields`` computed once per row.

    Callers filter on ``reason``. Pushed below a plain projection, that filter would
    repeat the whole parse about twenty times per row; a filter cannot move below a
    generator, so the fields come out of a one-element ``inline`` and are computed once
    (about 4.5 times less CPU on review blocks).
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def head_lines(block: Column, count: int, line_sep: str = "\n") -> Column:
    """The first ``count`` lines of a block (fewer when it is shorter).

    Only the head of the block is cut out and split, so the cost does not grow with
    long review texts, and no lambda is involved, so the expression stays inside
    whole-stage code generation.
    """
    return F.split(F.substring_index(block, line_sep, count), line_sep)


def parse_review_blocks(blocks: DataFrame, block_col: str = "block", fields=REVIEW_FIELDS, line_sep: str = "\n") -> DataFrame:
    """Add ``product, user, rating, reason`` to every block row.

    Lines (each with one trailing CR removed) are picked by position; key names are not
    checked for parsing. ``reason`` is null for a kept block and otherwise the first of
    ``null``, ``short``, ``no_tab``, ``empty_value``, ``bad_rating``; a kept block whose
    keys differ from the expected ones gets ``shifted`` while still parsing.
    """
    needed = max(fields) + 1
    staged = blocks.withColumn("_head", head_lines(F.col(block_col), needed, line_sep))
    picked = [_strip_cr(F.get(F.col("_head"), i)) for i in fields]
    product, user, score = [_value(x) for x in picked]
    rating = parse_decimal(score)
    has_tabs = F.instr(picked[0], "\t") > 0
    for x in picked[1:]:
        has_tabs = has_tabs & (F.instr(x, "\t") > 0)
    keys_ok = F.lit(True)
    for x, k in zip(picked, REVIEW_KEYS):
        keys_ok = keys_ok & (_key(x) == F.lit(k))
    reason = (
        F.when(F.col(block_col).isNull(), F.lit("null"))
        .when(F.size("_head") < F.lit(needed), F.lit("short"))
        .when(~has_tabs, F.lit("no_tab"))
        .when((product == "") | (user == "") | (score == ""), F.lit("empty_value"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(~keys_ok, F.lit("shifted"))
    )
    return _evaluated_once(
        staged,
        list(blocks.columns),
        [product.alias("product"), user.alias("user"), rating.alias("rating"), reason.alias("reason")],
    )


def keyed_value(block: Column, key: str) -> Column:
    """Value of the first line whose key (text before its first tab) is ``key``; '' if none."""
    raw = F.regexp_extract(block, f"(?dm)^{key}\t([^\t\n]*)", 1)
    return F.regexp_replace(raw, r"\r\z", "")


def kept_reviews(parsed: DataFrame) -> DataFrame:
    """Blocks that parse (``reason`` null or ``shifted``)."""
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "shifted"))


def read_review_blocks(spark: SparkSession, path: str, record_sep: str = "\n\n", line_sep: str = "\n") -> DataFrame:
    """Review blocks from text files where a blank line separates records."""
    blocks = spark.read.text(path, lineSep=record_sep).select(F.col("value").alias("block"))
    return blocks.where(F.length(F.regexp_replace("block", r"\s", "")) > 0)


# Nested rating line: ``(product,(user,rating))`` with product and user free of commas
# and parentheses.
_NESTED = r"^\(([^,()]*),\(([^,()]*),(.*)\)\)\z"


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``product, user, rating, reason`` to every rating line row.

    Nested lines take their three parts from the pattern; any other line is split on
    commas (fields 0, 1, 2; more are ignored). ``reason`` is null for kept lines and
    otherwise the first of ``null``, ``fields``, ``empty_key``, ``bad_rating``.
    """
    line = F.col(line_col)
    nested = line.rlike(_NESTED)
    parts = F.split(line, ",")
    product = F.when(nested, F.regexp_extract(line, _NESTED, 1)).otherwise(F.get(parts, 0))
    user = F.when(nested, F.regexp_extract(line, _NESTED, 2)).otherwise(F.get(parts, 1))
    raw_rating = F.when(nested, F.regexp_extract(line, _NESTED, 3)).otherwise(F.get(parts, 2))
    rating = parse_decimal(raw_rating)
    reason = (
        F.when(line.isNull(), F.lit("null"))
        .when(~nested & (F.size(parts) < 3), F.lit("fields"))
        .when((product == "") | (user == ""), F.lit("empty_key"))
        .when(rating.isNull(), F.lit("bad_rating"))
    )
    return _evaluated_once(
        lines,
        list(lines.columns),
        [product.alias("product"), user.alias("user"), rating.alias("rating"), reason.alias("reason")],
    )


def format_rating(rating: Column) -> Column:
    """Shortest round-trip decimal text with at least one fractional digit and no exponent (5.0, 0.0005)."""
    text = rating.cast("string")
    scientific = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, exponent = F.regexp_extract(text, scientific, 1), F.regexp_extract(text, scientific, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(text, scientific, 2), F.regexp_extract(text, scientific, 3))
    whole = F.rpad(digits, exponent + 1, "0")  # cut or filled up to the decimal point
    rest = F.substr(digits, exponent + 2)
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.regexp_replace(digits, "0+$", ""))
    return F.when(F.instr(text, "E") > 0, F.concat(sign, F.when(exponent >= 0, large).otherwise(small))).otherwise(text)


def rating_line(product: Column, user: Column, rating: Column, style: str = "nested") -> Column:
    """``(product,(user,rating))`` or ``product,user,rating``."""
    r = format_rating(rating)
    if style == "nested":
        return F.concat(F.lit("("), product, F.lit(",("), user, F.lit(","), r, F.lit("))"))
    if style == "flat":
        return F.concat_ws(",", product, user, r)
    raise ValueError(f"style must be 'nested' or 'flat', got {style!r}")


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rating line files parsed in flat or nested style, numbered from 1 in file order.

    Returns ``line_id, product, user, rating, reason`` with ``reason`` null for kept lines.
    """
    from quire.sources.lists import read_numbered_lines

    return parse_rating_lines(read_numbered_lines(spark, path, "line_id", "line"))
