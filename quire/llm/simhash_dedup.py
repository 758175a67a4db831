"""Near-duplicate documents by 64-bit SimHash and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. Two
fingerprints are linked when they differ in at most ``radius`` bits, and documents reachable
over links form a component.

**Covering tables.** Every bit position gets a non-zero vector of ``radius + 1`` bits, and every
non-zero vector ``v`` of that length makes one table whose mask keeps the positions with an odd
inner product with ``v``. At most ``radius`` differing positions give ``radius`` linear equations
in ``radius + 1`` unknowns, so some ``v`` masks all of them out: each pair within the radius meets
in at least one table. No pair is missed by chance.

**Linear verification.** A bucket may hold any number of fingerprints, so pairs are never listed.
Two fingerprints are within the radius exactly when some value lies within half the radius
(rounded down) of one and half the radius (rounded up) of the other. Each member of a bucket is
sent to the values that near, flipping only bits its table masks out, and all that meet at a value
are linked to one member on the nearer side.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.rows import per_batch
from quire.session import materialise, spread

_SEED = 42
_CHUNK = 1 << 16  # shingles voted on at a time, which bounds memory for long texts


def simhash(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes of the word shingles, repeats included; 0 without words.

    ASCII letters are lower-cased. Texts with fewer words than a shingle count as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    votes, total = np.zeros(64, np.int64), 0
    while hashes := b"".join([xxhash.xxh64_digest(s, _SEED) for s in islice(shingles, _CHUNK)]):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint32)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every row, ``fp`` being the fingerprint as a signed 64-bit integer."""

    def make():
        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

        return convert

    rows = spread(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    return per_batch(rows, make, "doc_id long, fp long")


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the covering tables for a radius, as unsigned 64-bit integers."""
    vectors = range(1, 1 << (radius + 1))
    of_bit = [1 + i % len(vectors) for i in range(64)]
    return [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in vectors]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Both ends of a link are within the radius, and any two fingerprints within the radius are
    joined directly or over one other fingerprint. The number of links is linear in the input.
    """
    if radius < 1:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    near, far = radius // 2, (radius + 1) // 2
    tables = []
    for mask in covering_masks(radius):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        steps = [(_signed(sum(c)), n <= near) for n in range(far + 1) for c in combinations(free, n)]
        tables.append((_signed(mask), steps))
    # the table's number is its place in the list of masks
    keyed = fps.select("fp", F.posexplode(F.array(*[F.lit(m) for m, _ in tables])).alias("t", "mask")).select(
        "t", "fp", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1").select("t", "key")
    members = keyed.join(shared, ["t", "key"], "left_semi")
    spark = fps.sparkSession
    moves = F.broadcast(
        spark.createDataFrame(
            [(t, step, close) for t, (_, steps) in enumerate(tables) for step, close in steps],
            "t int, step long, close boolean",
        )
    )
    met = members.join(moves, "t").select(
        "t", "fp", "close", F.col("fp").bitwiseXOR(F.col("step")).alias("at")
    )
    hubs = met.groupBy("t", "at").agg(
        F.min(F.when(F.col("close"), F.col("fp"))).alias("a"), F.count("*").alias("n")
    )
    hubs = hubs.where("n > 1 and a is not null").select("t", "at", "a")
    return met.join(hubs, ["t", "at"]).where("a != fp").select("a", F.col("fp").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``(doc_id, fp, component_id)``: the component of every row by its smallest id.

    Null and empty texts have fingerprint 0 and are linked like any other; rows with equal
    fingerprints are always together. Rows with a null id get a result too but name a component
    only when no other id is in it. An empty table gives an empty result.
    """
    rows = materialise(fingerprints(docs, id_col, text_col, shingle))
    first = materialise(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(first.select("fp"), radius))
    grouped = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(named, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each component the smallest id stays.

    Rows that share the id that stays are all kept, and so are rows with a null id in a component
    without any other id.
    """
    found = near_duplicates(docs, shingle=shingle, radius=radius)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")
