"""Near-duplicate embeddings: all pairs of vectors with the same label and a cosine above a threshold.

**Tiles.** Equal vectors are one. The others are sorted within their label by their projection on one
direction and cut into tiles of fixed size. Close vectors have close projections, so only tiles less than
that distance apart are compared; the better the direction spreads the vectors, the fewer these are. The
result doesn't depend on it.

**Comparing two tiles.** Every unit vector is rounded to 8-bit codes with one scale, and the length of
what rounding loses is kept. These lengths bound how far the product of two codes lies from the cosine,
so pairs safely below the threshold are settled by products of codes. The others are computed again in
double precision. Tasks return how many links each vector has, and each vector's component within the two
tiles, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.operators.numbering import number_rows
from quire.operators.skew import skew_join
from quire.session import materialise

_EXACT = 1024  # sums of so many products of codes are exact in single precision
_PAIRS = 1 << 15  # pairs computed again at a time
_SAMPLE = 4096


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors with their scales, the lengths of the rounded vectors and of the errors."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(units - rounded, axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the cosine of each unit vector of ``a`` with each of ``b`` reaches the threshold."""
    (a_codes, a_scale, a_length, a_error), (b_codes, b_scale, _, b_error) = quantise(a), quantise(b)
    products = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], _EXACT):
        products += a_codes[:, i : i + _EXACT].astype(np.float32) @ b_codes[:, i : i + _EXACT].astype(np.float32).T
    products *= a_scale[:, None] * b_scale
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'| for unit vectors a, b rounded to a', b'
    products += a_error[:, None] + a_length[:, None] * b_error + 1e-9
    left, right = np.nonzero(products >= threshold)
    close = np.zeros(products.shape, bool)
    for i in range(0, len(left), _PAIRS):
        x, y = left[i : i + _PAIRS], right[i : i + _PAIRS]
        close[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
    return close


def _local_roots(close: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Smallest node that each node reaches over the links ``close``."""
    roots = nodes
    while True:
        least = np.where(close, roots, np.iinfo(np.int64).max).min(axis=1)
        found = np.minimum(roots, least)
        if (found == roots).all():
            return roots
        roots = found


def _compare(threshold: float):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        node, copies, tile = (rows.column(c).to_numpy() for c in ("node", "copies", "tile"))
        vectors = rows.column("vector").combine_chunks()
        units = _units(vectors.flatten().to_numpy().astype(np.float64).reshape(len(node), -1))
        one = tile == tile.min()
        if one.all():
            close = close_pairs(units, units, threshold)
            np.fill_diagonal(close, False)
        else:
            close = np.zeros((len(node), len(node)), bool)
            across = close_pairs(units[one], units[~one], threshold)
            close[np.ix_(one, ~one)], close[np.ix_(~one, one)] = across, across.T
        linked = np.flatnonzero(close.any(axis=1))
        close = close[np.ix_(linked, linked)]
        links = close @ copies[linked]
        found = [node[linked], _local_roots(close, node[linked]) if len(linked) else node[linked], links]
        return pa.table([pa.array(c, pa.int64()) for c in found], ["node", "root", "links"])

    return compare


def _direction(vectors: DataFrame) -> np.ndarray:
    """Unit vector along which a sample of at most 4,096 vectors is spread most."""
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(_SAMPLE).toPandas()["vector"]
    if not len(sample):
        return np.zeros(1)
    size = max(map(len, sample))
    units = _units(np.array([np.pad(np.asarray(v, float), (0, size - len(v))) for v in sample]))
    return np.linalg.svd(units - units.mean(axis=0), full_matrices=False)[2][0]


def _partners(tiles: DataFrame, reach: float) -> DataFrame:
    """``(kind, a, b)``: pairs of tiles whose projections ``low`` to ``high`` come within ``reach``.

    Tiles follow each other by projection, so a tile's partners are the ones from itself to the last that
    begins within reach.
    """
    begins = tiles.select("kind", "tile", F.col("low").alias("at"), F.lit(0).alias("asks"))
    asks = tiles.select("kind", "tile", (F.col("high") + reach).alias("at"), F.lit(1).alias("asks"))
    so_far = Window.partitionBy("kind").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(F.col("asks") == 0, F.col("tile"))).over(so_far)
    found = begins.union(asks).withColumn("last", last).where("asks = 1")
    return found.select("kind", F.col("tile").alias("a"), F.explode(F.sequence("tile", "last")).alias("b"))


def _finite(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _along(vector: Column, direction: np.ndarray) -> Column:
    """Projection of the vector, brought to length 1, on ``direction``."""
    top = F.array_max(F.transform(vector, F.abs)).cast("double")
    sides = F.zip_with(vector, F.array(*(F.lit(float(x)) for x in direction)), lambda x, y: F.struct((x / top).alias("x"), y.alias("y")))
    sums = F.aggregate(
        sides,
        F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("xx")),
        lambda s, e: F.struct(
            (s["xy"] + F.coalesce(e["x"] * e["y"], F.lit(0.0))).alias("xy"), (s["xx"] + F.coalesce(e["x"] * e["x"], F.lit(0.0))).alias("xx")
        ),
        lambda s: s["xy"] / F.sqrt(s["xx"]),
    )
    return sums


def near_links(vectors: DataFrame, threshold: float, tile: int = 1024) -> DataFrame:
    """``(node, root, links)`` from ``vectors (node, kind, vector, along, copies)``, numbered by kind and ``along``.

    A row for each vector and pair of tiles in which it has links: how many copies it is linked to there,
    and a node that it is connected with.
    """
    tiled = vectors.withColumn("tile", F.expr(f"node div {tile}"))
    tiles = tiled.groupBy("kind", "tile").agg(F.min("along").alias("low"), F.max("along").alias("high"))
    pairs = _partners(tiles, float(np.sqrt(2 - 2 * threshold)) + 1e-6)
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("tile"))
    met = sides.join(tiled, ["kind", "tile"]).select("kind", "a", "b", "tile", "node", "copies", "vector")
    return met.groupBy("kind", "a", "b").applyInArrow(_compare(threshold), "node long, root long, links long")


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, tile: int = 1024) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors are linked when their labels are equal, they have the same number of components and their
    cosine is at least ``threshold`` (above 0). ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the row with that id.
    Vectors that are null, zero or hold null or non-finite components, and rows without a label, have no
    links. Repeated rows are linked with each other. Rows with a null id name a component only when no
    other id is in it.
    """
    usable = _finite(F.col("embedding")) & F.col("label").isNotNull()
    digests = [F.xxhash64(F.lit(seed), F.col("embedding")).alias(f"k{seed}") for seed in (1, 2)]
    key = F.when(usable, F.struct("label", F.size("embedding").alias("size"), *digests))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), key.alias("key"), F.col("embedding").alias("vector"))
    once = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    once = materialise(once.withColumn("kind", F.struct("key.label", "key.size")))
    once = once.withColumn("along", _along(F.col("vector"), _direction(once.select("vector"))))
    numbered = number_rows(once, ["kind", "along", "key"], name="node")
    found = materialise(near_links(numbered, threshold, tile))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    known = numbered.select("node", "key", "first", "copies").join(links, "node", "left").join(roots, "node", "left")
    known = materialise(known.withColumn("root", F.coalesce("root", "node")))
    named = skew_join(known, known.groupBy("root").agg(F.min("first").alias("component_id")), ["root"])
    result = named.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    keyed = materialise(rows.select("vec_id", "key"))
    linked = skew_join(keyed.where("key is not null"), result, ["key"]).select("vec_id", "n_links", "component_id")
    alone = keyed.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
