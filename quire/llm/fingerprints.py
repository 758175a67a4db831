"""Document fingerprints: weighted SimHash, and a search for all fingerprints within a Hamming radius.

Every different word of a text votes with the bits of its hash, for or against each bit of the
fingerprint, and its weight is its length in characters: long words say more about a text than
articles and prepositions. Texts that share much of their vocabulary get fingerprints that differ in
few bits.

**Search.** The 64 bits are cut into blocks. Two fingerprints that differ in at most ``radius`` bits
differ in at most that many blocks, so they agree in all the others. There is one table for every
choice of agreeing blocks, keyed by their bits: each pair within the radius meets in at least one.

All steps are built-in expressions, joins and aggregations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.numbering import number_rows
from quire.session import materialise, spread

_SPACE = r"[\x20\x09-\x0D]+"
_TWO_BITS = 0x0000_0001_0000_0001
_NO_ID = -(1 << 63)  # stands for a null id inside the joins


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def simhash(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Fingerprint ``fp`` of ``text_col`` for every combination of the other columns.

    Votes of two bits are summed at a time, in the halves of one 64-bit sum; a text's weights add up
    to at most its length, so a half never overflows. Texts without words have fingerprint 0.
    """
    keys = [c for c in texts.columns if c != text_col]
    words = F.array_distinct(F.filter(F.split(text_col, _SPACE), lambda w: w != ""))
    votes = texts.select(*keys, F.explode_outer(words).alias("w")).select(
        *keys, F.xxhash64("w").alias("h"), F.coalesce(F.length("w"), F.lit(0)).cast("long").alias("weight")
    )
    summed = votes.groupBy(*keys).agg(
        F.sum("weight").alias("all"),
        *(F.sum(F.shiftright("h", k).bitwiseAND(F.lit(_TWO_BITS)) * F.col("weight")).alias(f"s{k}") for k in range(32)),
    )
    fp = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit(0xFFFF_FFFF)), F.shiftrightunsigned(f"s{k}", 32)
        for half, bit in ((low, k), (high, k + 32)):
            fp = fp.bitwiseOR(F.when(2 * half > F.col("all"), F.lit(_signed(1 << bit))).otherwise(F.lit(0)))
    return summed.select(*keys, fp.alias("fp"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def within_radius(queries: DataFrame, fps: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """``(query, fp, distance)``: for each different ``fp`` of ``queries`` all of ``fps`` within ``radius`` bits.

    More ``blocks`` give more tables with longer keys, which pays for larger sets of fingerprints.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError(f"radius must be below blocks, got {radius} and {blocks}")
    edges = [64 * b // blocks for b in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [_signed(sum(kept)) for kept in combinations(block, blocks - radius)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        tables = df.select(F.col("fp").alias(name), F.posexplode(F.array(*map(F.lit, masks))).alias("t", "mask"))
        return tables.select("t", F.col(name).bitwiseAND(F.col("mask")).alias("key"), name)

    met = keyed(queries.select("fp").distinct(), "query").join(keyed(fps.select("fp").distinct(), "fp"), ["t", "key"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fp")))
    return met.select("query", "fp", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def _neighbours(texts: DataFrame) -> DataFrame:
    """For every document the next and the previous one in order of id, the last before the first."""
    light = texts.select("doc_id", "version", F.length("text").cast("long").alias("n_chars")).distinct()
    placed = materialise(number_rows(light, ["doc_id", "version"], name="i"))
    n = placed.count()
    after = placed.select(F.pmod(F.col("i") - 1, F.lit(n)).alias("i"), *(F.col(c).alias(f"next_{c}") for c in ("doc_id", "version")))
    before = placed.select(F.pmod(F.col("i") + 1, F.lit(n)).alias("i"), *(F.col(c).alias(f"prev_{c}") for c in light.columns))
    return materialise(placed.join(after, "i").join(before, "i").drop("i"))


def fingerprint_edits(docs: DataFrame, radius: int = 3, query_every: int = 100) -> DataFrame:
    """Fingerprint every text and an edited text, and compare them.

    The edited text has its last ``n_chars // 2`` characters replaced by as many from the start of the
    next document by id (or by all of it if it is shorter); the first document follows the last.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as 16 hexadecimal digits,
    ``near_edited`` and ``near_next`` (share of bits equal to those of the edited text and of the next
    document), and ``near_docs``: for documents whose id is a multiple of ``query_every``, how many
    documents have a fingerprint within ``radius`` bits, itself included; null for the others.

    Null texts are empty. Rows equal in id and text are one document with one row in the result. A
    null id comes first in the order. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    texts = spread(docs.select(own_id.alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text")))
    around = _neighbours(texts)
    # both sides of the join below read the texts from one shuffle; only the heads move again
    placed = texts.join(around, ["doc_id", "version"])
    head = F.substring(F.col("text"), F.lit(1), F.expr("cast(prev_n_chars div 2 as int)"))
    heads = placed.select(F.col("prev_doc_id").alias("doc_id"), F.col("prev_version").alias("version"), head.alias("head"))
    kept = F.substring(F.col("text"), F.lit(1), F.expr("cast(n_chars - n_chars div 2 as int)"))
    pairs = placed.join(heads, ["doc_id", "version"]).select(
        "doc_id", "version", "n_chars", "next_doc_id", "next_version", "text", F.concat(kept, "head").alias("edited")
    )
    both = pairs.select(
        "doc_id", "version", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("edit", "text"),
    )
    by_text = simhash(both).groupBy("doc_id", "version").agg(
        F.max("edited_sha256").alias("edited_sha256"),
        F.max(F.when(F.col("edit") == 0, F.col("fp"))).alias("fp"),
        F.max(F.when(F.col("edit") == 1, F.col("fp"))).alias("edited_fp"),
    )
    found = materialise(by_text)
    following = found.select(
        F.col("doc_id").alias("next_doc_id"), F.col("version").alias("next_version"), F.col("fp").alias("next_fp")
    )
    asked = found.where((F.col("doc_id") != _NO_ID) & (F.col("doc_id") % query_every == 0))
    sizes = found.groupBy("fp").agg(F.count("*").alias("n"))
    near = within_radius(asked, sizes, radius).join(sizes, "fp").groupBy("query").agg(F.sum("n").alias("near_docs"))
    counts = asked.join(near, F.col("fp") == F.col("query")).select("doc_id", "version", "near_docs")
    return (
        found.join(around, ["doc_id", "version"])
        .join(following, ["next_doc_id", "next_version"])
        .join(counts, ["doc_id", "version"], "left")
        .select(
            F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
            "n_chars",
            "edited_sha256",
            F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
            F.lpad(F.lower(F.hex("edited_fp")), 16, "0").alias("edited_fingerprint"),
            likeness("fp", "edited_fp").alias("near_edited"),
            likeness("fp", "next_fp").alias("near_next"),
            "near_docs",
        )
    )
