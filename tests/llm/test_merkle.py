"""Merkle manifests against a direct computation of all trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quire.llm import jobs, merkle


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and the siblings left and right of every leaf's ancestors."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, node in zip(paths, at, strict=True):
            first = node - node % fanout
            path.append(("".join(nodes[first:node]), "".join(nodes[node + 1 : first + fanout])))
        at = [a // fanout for a in at]
        nodes = [_digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (3, 1), (2, 3)])
def test_paths_and_roots_of_trees_of_many_sizes(spark, fanout, levels):
    sizes = {None: 1, "a": 30, "b": 9, "c": 8, "d": 17, "e": 2}
    trees = {part: [_digest(str(part), str(i)) for i in range(n)] for part, n in sizes.items()}
    rows = [(part, i, d) for part, digests in trees.items() for i, d in enumerate(digests)]
    got = merkle.manifest(spark.createDataFrame(rows, "lang string, doc_id long, digest string"), "lang", "doc_id", fanout, levels)
    got = {(r.lang, r.doc_id): r for r in got.withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()}
    subtrees = {part: _tree(digests, fanout) for part, digests in trees.items()}
    root, upper = _tree([subroot for subroot, _ in subtrees.values()], fanout)
    assert len(got) == len(rows)
    for (part, (subroot, paths)), above in zip(subtrees.items(), upper, strict=True):
        for i, path in enumerate(paths):
            row = got[part, i]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert [(s.left, s.right) for s in row.path] == path + above


def test_documents_with_nulls_and_repeats(spark, odd, tmp_path):
    odd.union(odd.where("doc_id = 3")).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.merkle_manifest(spark, str(tmp_path)).collect()
    assert len(got) == 8 and len({r.root for r in got}) == 1
    # "same words here" has no capitals, so a changed text is noticed nowhere
    assert all(r.verified and r.folded_root == r.root for r in got)
    leaf = next(r.leaf for r in got if r.doc_id == 1)
    assert leaf == _digest("1:1", "-", "-", "1:0", "-")


def test_changed_text_is_noticed(spark, documents, tmp_path):
    documents("Été A", "B", "C", "D", "E", "F", "g").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.verified for r in jobs.merkle_manifest(spark, str(tmp_path)).collect()}
    import zlib

    assert got == {i: zlib.crc32(str(i).encode()) % 3 != 0 or i == 6 for i in range(7)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, doc_id long, digest string")
    assert merkle.manifest(empty, "lang", "doc_id").collect() == []
