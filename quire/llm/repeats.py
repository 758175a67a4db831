"""Removal of long passages that occur more than once in the corpus, byte by byte.

A byte is removed when it lies in a string of ``length`` bytes that also starts somewhere else, in
the same document or in another. With ``keep_first`` the earliest occurrence of each string stays.

**Finding candidates.** Every window of ``length`` bytes is assigned to the 64-byte string in it
with the smallest hash, its anchor. Equal windows have equal anchors at equal places, so only
windows with the same anchor hash need comparing. Neighbouring windows share their anchor; such a run
is one row with a digest of its bytes. Anchors seen once drop out, and runs with equal digests are
copies as a whole. This settles nearly all text without moving it.

**Comparing what is left.** Where different runs share an anchor, mostly at the ends of copied
passages, one example of each is sorted by the first ``length`` bytes of its suffixes. Suffixes that
are equal that far are neighbours there, in the order of their positions, so all but the first of
them repeat an earlier one.
Anchors with very many different runs are compared by window digests in Spark instead, so that no
task holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialise, spread

_ANCHOR = 64
_PIECE = 1 << 20  # starts handled at a time, which bounds memory for long texts
_PLACE = np.uint64((1 << 22) - 1)  # joined pieces hold less than twice _PIECE and length bytes
_FACTOR = 0x5851F42D4C957F2D
_HOT_RUNS = 4096  # different runs of one anchor that are sorted in one task
_SORT_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by minima from both ends of fixed blocks."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


class _Runs:
    """Cuts joined pieces of text into runs of windows with the same anchor."""

    def __init__(self, length: int):
        self.length, size = length, 2 * _PIECE + length
        self.up, self.down = _powers(_FACTOR, size), _powers(pow(_FACTOR, -1, 1 << 64), size)

    def of(self, data: bytes, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(start, n, anchor hash, digest)`` of each run; no window reaches over ``begins``."""
        points = np.frombuffer(data, np.uint8)
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(points * self.up[: len(points)], out=sums[1:])
        hashes = (sums[_ANCHOR:] - sums[:-_ANCHOR]) * self.down[: len(points) - _ANCHOR + 1]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_sliding_min(placed, self.length - _ANCHOR + 1) & _PLACE).astype(np.int64)
        ok = np.ones(len(anchors), bool)
        for begin in begins[1:]:
            ok[max(0, begin - self.length + 1) : begin] = False
        starts = np.flatnonzero(ok)
        first = np.flatnonzero(np.diff(anchors[starts], prepend=-1))
        n = np.diff(first, append=len(starts))
        starts = starts[first]
        ends = (starts + n + self.length - 1).tolist()
        digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
        return starts, n, hashes[anchors[starts]].view(np.int64), np.array(digests, np.uint64).view(np.int64)


def _scan(rows: DataFrame, length: int) -> DataFrame:
    """``(doc_id, version, start, n, anchor, digest)`` of every run of windows."""
    names = ["doc_id", "version", "start", "n", "anchor", "digest"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _Runs(length)

        def found() -> pa.RecordBatch:
            begins = np.cumsum([0, *map(len, pieces[:-1])])
            starts, *columns = cut.of(b"".join(pieces), begins)
            piece = np.searchsorted(begins, starts, "right") - 1
            at = starts - begins[piece] + np.array([o[2] for o in owners])[piece]
            ids = pa.array([o[0] for o in owners], pa.int64()).take(pa.array(piece))
            versions = np.array([o[1] for o in owners])[piece]
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, (versions, at, *columns))], names)

        pieces, owners, size = [], [], 0
        for batch in batches:
            for doc_id, version, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                data = memoryview(text.as_buffer())
                for at in range(0, len(data) - length + 1, _PIECE):
                    piece = bytes(data[at : at + _PIECE + length - 1])
                    pieces.append(piece)
                    owners.append((doc_id.as_py(), version.as_py(), at))
                    size += len(piece)
                    if size >= _PIECE:
                        yield found()
                        pieces, owners, size = [], [], 0
        if pieces:
            yield found()

    return rows.mapInArrow(runs, "doc_id long, version long, start long, n long, anchor long, digest long")


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned keys in order and the places they had, equal keys by place.

    Numbers sort much faster than their places do, so key and place are packed into one where both fit.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (64 - bits):
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> np.uint64(bits), (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def repeated_windows(data: bytes, begins: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Positions whose ``length`` bytes also start at an earlier position, or at any other.

    Positions are ranked by 4, 8, 16, ... bytes until the order of suffixes is settled for ``length``
    bytes. A position whose bytes are found nowhere else is settled at once and not ranked again. No
    match reaches over ``begins``.
    """
    points = np.frombuffer(data, np.uint8)
    sizes = np.diff(begins, append=len(points))
    room = np.repeat(begins + sizes, sizes) - np.arange(len(points))  # bytes up to the end of the own text
    known = min(4, length)
    at = np.flatnonzero(room >= known)
    keys = np.zeros(len(at), np.uint64)
    for i in range(known):
        keys = keys << np.uint64(8) | points[at + i]
    while True:
        keys, order = _sorted(keys)
        at = at[order]  # suffix order, neighbours by position
        same = keys[1:] == keys[:-1]
        later, earlier = np.append(False, same)[: len(at)], np.append(same, False)[: len(at)]
        if known == length:
            return np.sort(at[later if keep_first else later | earlier])
        shared = later | earlier
        rank = np.zeros(len(points), np.uint64)  # 0: found nowhere else
        rank[at[shared]] = np.cumsum(~later[shared])
        step = min(known, length - known)
        known += step
        at = np.flatnonzero((rank > 0) & (room >= known))
        at = at[rank[at + step] > 0]
        keys = rank[at] * (rank.max(initial=0) + np.uint64(1)) + rank[at + step]


def _compare(examples: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``(anchor, digest, from, to)``: the repeated windows ``from <= i < to`` of each example run.

    ``examples`` has ``(anchor, digest, place, data)``; ``place`` orders them by first occurrence.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            begins = np.cumsum([0, *(len(r[2]) for r in held[:-1])])
            at = repeated_windows(b"".join(r[2] for r in held), begins, length, keep_first)
            run = np.searchsorted(begins, at, "right") - 1
            first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(run, prepend=-1) != 0))
            sizes = np.diff(first, append=len(at))
            run, start = run[first], at[first] - begins[run[first]]
            keys = (np.array([r[i] for r in held], np.int64)[run] for i in range(2))
            return pa.RecordBatch.from_arrays([*map(pa.array, (*keys, start, start + sizes))], ["anchor", "digest", "from", "to"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "data")), strict=True):
                if size >= _SORT_BYTES and row[0] != held[-1][0]:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found()

    n = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = examples.repartition(n, "anchor").sortWithinPartitions("anchor", "place")
    return ordered.mapInArrow(ranges, "anchor long, digest long, from long, to long")


def _compare_hot(examples: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same as ``_compare``, by a digest of every single window."""
    last = F.length("data") - length
    windows = examples.select("anchor", "digest", "place", "data", F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        "anchor", "digest", "place", "i", F.md5(F.expr(f"substring(data, i + 1, {length})")).alias("window")
    )
    groups = windows.groupBy("window").agg(F.count("*").alias("times"), F.min(F.struct("place", "i")).alias("first"))
    repeated = windows.join(groups.where("times > 1"), "window")
    if keep_first:
        repeated = repeated.where(F.struct("place", "i") != F.col("first"))
    return repeated.select("anchor", "digest", F.col("i").cast("long").alias("from"), (F.col("i") + 1).cast("long").alias("to"))


def _whole_characters(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """The span widened to the characters that it cuts in two."""
    while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def _cut(docs: DataFrame, whole_characters: bool) -> DataFrame:
    """Cut the spans out of every text's bytes, after joining those that overlap or touch."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, spans in zip(batch.column("data"), batch.column("spans").to_pylist(), strict=True):
                data, spans = data.as_py(), [(s["start"], s["stop"]) for s in spans or []]
                if whole_characters:
                    spans = [_whole_characters(data, *s) for s in spans]
                merged: list[list[int]] = []
                for start, stop in sorted(spans):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                edges = [0, *(x for pair in merged for x in pair), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "length": b - a} for a, b in merged])
            sizes = pa.array([len(d.as_buffer()) for d in batch.column("data")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), sizes, pa.array(removed, span), pa.array(kept, pa.binary())],
                ["doc_id", "version", "n_bytes", "removed", "kept"],
            )

    schema = "doc_id long, version long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"
    return docs.select("doc_id", "version", "data", "spans").mapInArrow(cut, schema)


def remove_repeats(
    docs: DataFrame, length: int = 400, keep_first: bool = True, whole_characters: bool = False
) -> DataFrame:
    """``(doc_id, version, n_bytes, removed, kept)`` for every row of ``docs (doc_id, text)``.

    ``removed`` lists the removed spans of the UTF-8 text as start and length in bytes, and ``kept``
    is what remains. ``version`` is a hash of the text: rows equal in id and text are one document
    delivered again, not a copy, and get equal results. "First" is by id, then version and place.
    Null texts are empty. Nothing is removed from texts shorter than ``length``. With
    ``whole_characters`` spans are widened to full characters, so ``kept`` is valid text.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"length must be at least {2 * _ANCHOR}, got {length}")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("data"))
    runs = _scan(spread(rows), length)
    place = F.struct("doc_id", "version", "start", "n")

    often = runs.groupBy("anchor").agg(F.count("*").alias("times"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    often = often.where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("differs"))
    shared = materialise(runs.join(often, "anchor"))
    kinds = materialise(
        shared.groupBy("anchor", "digest", "differs").agg(F.count("*").alias("times"), F.min(place).alias("place"))
    )

    # the bytes of one example of every run whose anchor has different runs
    open_kinds = kinds.where("differs")
    many = open_kinds.groupBy("anchor").agg((F.count("*") > _HOT_RUNS).alias("hot"))
    wanted = open_kinds.join(many, "anchor").select("place.doc_id", "place.version", F.struct("anchor", "digest", "hot", "place").alias("run"))
    wanted = wanted.groupBy("doc_id", "version").agg(F.collect_list("run").alias("runs"))
    texts, w = rows.alias("d"), wanted.alias("w")
    mine = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & F.col("d.version").eqNullSafe(F.col("w.version"))
    bytes_of = F.expr(
        f"transform(runs, r -> struct(r.anchor, r.digest, r.hot, r.place, "
        f"substring(data, int(r.place.start) + 1, int(r.place.n) + {length - 1}) as data))"
    )
    # not materialised: the shuffle of the texts for this join also serves the last one
    examples = texts.join(w, mine).select(F.inline(bytes_of)).dropDuplicates(["anchor", "digest"])
    found = _compare(examples.where("not hot"), length, keep_first).union(
        _compare_hot(examples.where("hot"), length, keep_first)
    )

    known = shared.join(kinds.select("anchor", "digest", "times", F.col("place").alias("first")), ["anchor", "digest"])
    whole = (place != F.col("first")) if keep_first else (F.col("times") > 1)
    spans = known.where(whole).select("doc_id", "version", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))
    parts = known.where(~whole & F.col("differs")).join(found, ["anchor", "digest"])
    spans = spans.union(
        parts.select("doc_id", "version", F.col("start") + F.col("from"), F.col("start") + F.col("to") + length - 1)
    )
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).alias("w")
    return _cut(texts.join(spans, mine, "left").select("d.*", "spans"), whole_characters)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents with all but the first occurrence of every repeated passage cut out of ``text``.

    All rows stay, with their columns; a text that only repeats others becomes empty. Characters are
    cut as a whole, and ``n_chars`` follows the text where there is such a column.
    """
    found = remove_repeats(docs, length, whole_characters=True).where(F.size("removed") > 0)
    cut = found.select("doc_id", "version", "removed").distinct().alias("c")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.version"))
    # only the spans are joined; what lies between them is put together from the documents' own text
    data, ends = F.col("d.text").cast("binary"), F.transform("c.removed", lambda s: s["start"] + s["length"])
    begins = F.concat(F.array(F.lit(0).cast("long")), ends)
    stops = F.concat(F.transform("c.removed", lambda s: s["start"]), F.array(F.octet_length("d.text").cast("long")))
    pieces = F.zip_with(begins, stops, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    text = F.when(F.col("c.removed").isNull(), F.col("d.text")).otherwise(F.array_join(pieces, ""))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    joined = docs.alias("d").join(cut, same, "left")
    return joined.select(*(new[c].alias(c) if c in new else F.col(f"d.`{c}`") for c in docs.columns))
