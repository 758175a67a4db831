"""Merkle manifest of a dataset: a digest of every row, one root for all, and a proof that ties each row to it.

Leaves are in order within their tree, and every ``fanout`` consecutive nodes become their parent until
one is left. Tasks take aligned blocks of leaves and hash everything up to their block's root. Above
that, blocks meet in a butterfly: in each round the blocks at the same place of up to ``fanout``
neighbouring subtrees swap the roots of those subtrees, and every one of them computes the parent. Each
block so ends with the upper part of its leaves' proofs, and nothing is sent back down. Only one row per
block takes part in these rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.numbering import number_rows
from quire.session import checked_broadcast, materialise

_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row, in hex: every value with its length in bytes before it, ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests of all siblings on a path, in order, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _parent(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda run: _parent(F.slice(nodes, run * fanout + 1, F.lit(fanout))))


def _step(nodes: Column, at: Column, fanout: int) -> Column:
    """The digests left and right of node ``at`` in its run."""
    own = at % fanout
    left, right = F.slice(nodes, at - own + 1, own), F.slice(nodes, at + 2, fanout - 1 - own)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _blocks(leaves: DataFrame, order: str, fanout: int, levels: int) -> DataFrame:
    """Aligned blocks of ``fanout ** levels`` leaves with all nodes up to the block's root, ``level0`` onward."""
    numbered = number_rows(leaves, [order, "digest"], partition_by=["tree"], name="at")
    blocks = numbered.groupBy("tree", F.expr(f"at div {fanout**levels}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", *leaves.columns))).alias("members")
    )
    totals = numbered.groupBy("tree").agg(F.count("*").alias("leaves"))
    b, t = blocks.alias("b"), checked_broadcast(totals).alias("t")
    blocks = b.join(t, F.col("b.tree").eqNullSafe(F.col("t.tree"))).select(
        "b.*", "leaves", F.transform("members", lambda m: m["digest"]).alias("level0")
    )
    for k in range(levels):
        below = F.col(f"level{k}")
        # a tree of one block may reach its root earlier
        above = F.when(F.col("leaves") > fanout**k, _parents(below, fanout)).otherwise(below)
        blocks = blocks.withColumn(f"level{k + 1}", above)
    return materialise(blocks)


def _swap(state: DataFrame, width: int, fanout: int) -> DataFrame:
    """One round: subtrees of ``width`` blocks become subtrees of up to ``fanout`` times as many.

    Trees that have reached their root pass unchanged. The last subtree may hold fewer blocks than its
    neighbours; each of its blocks then also sends its root to places that it lacks.
    """
    subtree, growing = F.expr(f"block div {width}"), F.col("blocks") > width
    own, held = F.col("block") % width, F.least(F.lit(width), F.col("blocks") - subtree * width)
    places = F.when(growing, F.sequence(own, F.lit(width - 1).cast("long"), held)).otherwise(F.array(own))
    sent = state.select("*", subtree.alias("subtree"), F.explode(places).alias("place"))
    owner = F.when(F.col("place") == own, F.struct("block", "blocks", "subtree", "path"))
    met = sent.groupBy("tree", F.expr(f"subtree div {fanout}").alias("run"), "place").agg(
        F.sort_array(F.collect_list(F.struct("subtree", "root"))).alias("nodes"), F.collect_list(owner).alias("owners")
    )
    met = met.select("tree", F.transform("nodes", lambda n: n["root"]).alias("nodes"), F.inline("owners"))
    step = F.array(_step(F.col("nodes"), (F.col("subtree") % fanout).cast("int"), fanout))
    return met.select(
        "tree",
        "block",
        "blocks",
        F.when(growing, _parent(F.col("nodes"))).otherwise(F.col("nodes")[0]).alias("root"),
        F.when(growing, F.concat("path", step)).otherwise(F.col("path")).alias("path"),
    )


def _roots(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``(tree, block, blocks, root, path)``: each block's way from its own root to the root of its tree."""
    size = fanout**levels
    state = blocks.select(
        "tree",
        "block",
        F.expr(f"(leaves + {size - 1}) div {size}").alias("blocks"),
        F.col(f"level{levels}")[0].alias("root"),
        F.array().cast(_PATH).alias("path"),
    )
    most, width = state.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        state = materialise(_swap(state, width, fanout))
        width *= fanout
    return state


def _paths(blocks: DataFrame, tops: DataFrame, fanout: int, levels: int) -> DataFrame:
    """All leaves with the columns of ``tops (tree, block, path, ...)`` and their whole path."""
    b, s = blocks.alias("b"), tops.alias("s")
    same = F.col("b.tree").eqNullSafe(F.col("s.tree")) & (F.col("b.block") == F.col("s.block"))
    others = [c for c in tops.columns if c not in ("tree", "block", "blocks", "path")]
    kept = [f.name for f in blocks.schema["members"].dataType.elementType if f.name not in ("at", "tree", "digest")]

    def proven(member: Column) -> Column:
        steps = []
        for k in range(levels):
            node = F.floor((member["at"] % fanout**levels) / fanout**k).cast("int")
            step = F.array(_step(F.col(f"level{k}"), node, fanout))
            steps.append(F.when(F.col("leaves") > fanout**k, step).otherwise(F.array().cast(_PATH)))
        fields = [member[c].alias(c) for c in (*kept, "digest")] + [F.col(f"s.{c}").alias(c) for c in others]
        return F.struct(*fields, F.concat(*steps, F.col("s.path")).alias("path"))

    return b.join(s, same).select(F.inline(F.transform("members", proven)))


def manifest(leaves: DataFrame, part: str, order: str, fanout: int = 8, levels: int = 3) -> DataFrame:
    """``leaves (part, order, digest, ...)`` with ``subroot``, ``root`` and the ``path`` from leaf to root.

    Every value of ``part`` has a tree of its own, with leaves in the order of the column ``order`` and
    then of their digests, nulls first. The roots of these trees, nulls first, are the leaves of a last
    tree. A tree's only leaf is its root. Repeated rows are leaves of their own. An empty table has no
    root and gives no rows. Blocks hold ``fanout ** levels`` leaves; this doesn't change the result.
    """
    blocks = _blocks(leaves.withColumn("tree", F.col(part)), order, fanout, levels)
    tops = _roots(blocks, fanout, levels)
    subroots = tops.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("part"), F.col("root").alias("digest"))
    upper = _blocks(subroots, "part", fanout, levels)
    above = _paths(upper, _roots(upper, fanout, levels), fanout, levels)
    s, u = tops.alias("s"), checked_broadcast(above).alias("u")
    joined = s.join(u, F.col("s.tree").eqNullSafe(F.col("u.part"))).select(
        "s.tree", "block", F.col("s.root").alias("subroot"), F.col("u.root").alias("root"), F.concat("s.path", "u.path").alias("path")
    )
    return _paths(blocks, joined, fanout, levels)
