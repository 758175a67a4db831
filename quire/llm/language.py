"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of plus and minus ones. A letter trigram is the element-wise
product of its letters' vectors, each rotated by its place, so different trigrams get nearly
orthogonal vectors without a table of trigrams. A text is the sum of its trigram vectors, a
language the sum of its normalised texts, and a text belongs to the language whose vector it has
the smallest angle with.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import fold, per_batch
from quire.session import spread

DIMENSIONS = 1024
_ALPHABET = 1024  # letters share a vector when their code points agree modulo this less one
_SEED = 17
_PARTS = 64


@cache
def _letters() -> np.ndarray:
    """By code point: the row of a letter's vector, 0 for all that is no letter."""
    rows = np.zeros(0x110000, np.int64)
    for point in range(len(rows)):
        if chr(point).isalpha():
            rows[point] = 1 + point % (_ALPHABET - 1)
    return rows


@cache
def _vectors() -> tuple[np.ndarray, ...]:
    """The letter vectors, rotated for the first, second and third place of a trigram."""
    signs = np.random.default_rng(_SEED).integers(0, 2, (_ALPHABET, DIMENSIONS), np.int8) * 2 - 1
    return tuple(np.roll(signs, place, axis=1).astype(np.int8) for place in (2, 1, 0))


def profile(text: str | None) -> np.ndarray | None:
    """The text's bundled trigram vector with length one; None without letters.

    Runs of other characters count as one blank, and a blank stands before and after the text.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    rows = _letters()[points]
    kept = rows[np.append(True, (rows[1:] > 0) | (rows[:-1] > 0))]
    if len(kept) < 3:
        return None
    trigrams, counts = np.unique((kept[:-2] << 20) | (kept[1:-1] << 10) | kept[2:], return_counts=True)
    first, second, third = _vectors()
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(trigrams), 4096):
        part = trigrams[at : at + 4096]
        bound = first[part >> 20] * second[part >> 10 & 1023] * third[part & 1023]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total / max(np.linalg.norm(total), 1e-9)


def train(docs: DataFrame, max_rows: int = 5_000) -> dict[str, np.ndarray]:
    """Language vectors from the rows with a text and a ``lang``.

    At most ``max_rows`` texts of each language are bundled, chosen by a hash of their id. They
    are chosen in parts of each language first, so no task sorts all ids of a common one. Each task
    adds up its texts, so few vectors are shuffled.
    """
    known = docs.where("text is not null and lang is not null")
    ids = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        by_hash = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(_SEED)), "doc_id")
        ids = ids.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= max_rows)
    sample = known.select("doc_id", "lang", "text").join(ids.select("doc_id", "lang"), ["doc_id", "lang"], "left_semi")

    def make():
        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                vector = profile(text.as_py())
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector
            columns = [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))]
            return pa.RecordBatch.from_arrays(columns, ["lang", "vector"])

        return convert

    parts = per_batch(sample.select("lang", "text"), make, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    vectors = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("v"))
    found = {r["lang"]: np.array([x["x"] for x in r["v"]]) for r in vectors.orderBy("lang").collect()}
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in found.items()}


def predict(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, ``score`` being the cosine, at least 0.

    Texts that are null or have no letters are ``und`` with score 0, and so are all without languages.
    """
    names = list(languages)
    matrix = np.array([languages[n] for n in names])

    def make():
        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, scores = [], []
            for text in batch.column(1):
                vector = profile(text.as_py()) if names else None
                cosines = matrix @ vector if vector is not None else None
                best = int(cosines.argmax()) if cosines is not None else -1
                found.append(names[best] if best >= 0 else "und")
                scores.append(float(np.clip(cosines[best], 0, 1)) if best >= 0 else 0.0)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

        return convert

    rows = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return per_batch(rows, make, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    Languages are learned from the ``lang`` of all folds but ``held_out``. Repeated rows each get
    their result; an empty table gives an empty result.
    """
    mine = fold(F.col("doc_id"), folds)
    languages = train(docs.where(mine != held_out))
    return predict(docs, languages).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "lang_pred", "score"
    )
