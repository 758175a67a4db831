"""Token ids stored under Re-Pair grammars, with random access to every document.

Documents are tokenised in the order of their ids and written in blocks. Within a block, the most
frequent pairs of neighbouring symbols are replaced by new symbols again and again until a round
finds none. A block's row stores the two parts of every new symbol, how many ids it stands for, the
remaining symbols and the length of every document, so any run of ids can be decoded without what
stands before it.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

_BLOCK_IDS = 1 << 20
_SLOTS = 17  # bits of the hash table in which pairs are counted
_PER_ROUND = 4096
_MIN_COUNT = 32
_CACHED_WORDS = 500_000
_MARKS = string.punctuation.replace("'", "")  # an apostrophe may belong to the letters after it
_FILE = (
    "shard int, block int, doc_ids array<long>, n_tokens array<int>, "
    "first_rule int, rules array<int>, lengths array<int>, symbols array<int>"
)


def compress(ids: np.ndarray, end: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(first_rule, rules, symbols)`` for a sequence of ids in which ``end`` closes each document.

    Symbol ``first_rule + k`` stands for the two symbols in ``rules[k]``. Each round counts pairs in
    a hash table and replaces the most frequent ones from left to right; of pairs that share a slot
    only the last one seen is replaced, the others wait for a later round.
    """
    seq = ids.astype(np.uint32)
    first = new = int(seq.max(initial=0)) + 1
    rules = [np.zeros((0, 2), np.uint32)]
    while len(seq) > 1:
        left, right = seq[:-1], seq[1:]
        slot = (left * np.uint32(0x9E3779B1) + right) * np.uint32(0x85EBCA77) >> np.uint32(32 - _SLOTS)
        slot[(left == end) | (right == end)] = 1 << _SLOTS
        counts = np.bincount(slot, minlength=(1 << _SLOTS) + 1)[:-1]
        top = np.flatnonzero(counts >= _MIN_COUNT)
        if len(top) > _PER_ROUND:
            top = top[np.argpartition(counts[top], -_PER_ROUND)[-_PER_ROUND:]]
        rule_of = np.full((1 << _SLOTS) + 1, -1, np.int16)
        rule_of[top] = np.arange(len(top))
        rule = rule_of[slot]
        at = np.flatnonzero(rule >= 0)
        rule = rule[at]
        seen_at = np.zeros(len(top), np.int64)
        seen_at[rule] = at
        pairs = np.column_stack([left[seen_at], right[seen_at]])
        same = (left[at] == pairs[rule, 0]) & (right[at] == pairs[rule, 1])
        at, rule = at[same], rule[same]
        # of overlapping pairs in a row, take every other one
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        free = (order - run) % 2 == 0
        at, rule = at[free], rule[free]
        used = np.bincount(rule, minlength=len(top)) >= _MIN_COUNT
        if not used.any():
            break
        kept = used[rule]
        at, rule = at[kept], rule[kept]
        seq[at] = new + (np.cumsum(used) - 1)[rule]
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq = seq[stays]
        rules.append(pairs[used])
        new += int(used.sum())
    return first, np.concatenate(rules), seq


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = [1] * first
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[first:], np.int64)


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    # every symbol's ids stand in one table: the plain ids first, then those of each rule
    texts: list[bytes] = []
    for pair in rules.tolist():
        texts.append(b"".join(texts[s - first] if s >= first else s.to_bytes(4, "little") for s in pair))
    table = np.concatenate([np.arange(first, dtype=np.uint32), np.frombuffer(b"".join(texts), np.uint32)])
    sizes = np.concatenate([np.ones(first, np.int64), np.array([len(t) // 4 for t in texts], np.int64)])
    starts = np.cumsum(sizes) - sizes
    size = sizes[symbols]
    ends = np.cumsum(size)
    return table[np.repeat(starts[symbols] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


def ids_between(
    start: int, stop: int, first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only the symbols that reach into the range are expanded."""
    size = np.ones(len(symbols), np.int64)
    new = symbols >= first
    size[new] = lengths[symbols[new] - first]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a] - size[a]) if a < len(ends) else start
    return expand(symbols[a:b], first, rules)[start - skipped : stop - skipped]


class _WordIds(dict):
    """Token ids by word, as bytes; a word is tokenised when first seen.

    The tokenizer never joins what white space separates, nor a letter and the punctuation after it.
    So words can be encoded one by one, and ``word``, ``Word`` and ``word,`` need one encoding.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        tokenizer.normalizer = Sequence([])  # words are normalised before they are looked up
        tokenizer.encode_special_tokens = True
        self.encode = tokenizer.encode

    def _parts(self, word: str) -> tuple[str, ...]:
        word = self.normalize(word)
        letters = word.rstrip(_MARKS)
        return (letters, word[len(letters) :]) if letters[-1:].isalpha() else (word,)

    def _learn(self, words: set[str]) -> None:
        parts = {w: self._parts(w) for w in words}
        new = list({p for found in parts.values() for p in found if p not in self})
        encoded = self.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32).tobytes()
        ends = 4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(new)), "right")
        start = 0
        for part, end in zip(new, ends.tolist(), strict=True):
            self[part] = ids[start:end]
            start = end
        for word, found in parts.items():
            self[word] = b"".join(map(self.__getitem__, found))

    def of(self, texts: Iterator[str]) -> Iterator[np.ndarray]:
        for text in texts:
            if len(self) > _CACHED_WORDS:
                self.clear()
            words = text.replace("\n", " ").split(" ")
            if new := {w for w in set(words) if w not in self}:
                self._learn(new)
            yield np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int = 1) -> None:
    """Tokenise every row's text and write the ids to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the tokenizer's definition in JSON. Special tokens in a text count as ordinary
    text, and ``end`` is added to every document. Null texts are empty; null ids come first, and
    rows with equal ids follow each other in any order. ``path`` must not exist yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        words, shard, number = _WordIds(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def block() -> pa.RecordBatch:
            first, rules, symbols = compress(np.concatenate(ids), end)
            lengths = expansion_lengths(first, rules)
            row = [shard, number, doc_ids, [len(i) for i in ids], first, rules.ravel(), lengths, symbols]
            ints = pa.list_(pa.int32())
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), ints, pa.int32(), ints, ints, ints]
            names = [field.split()[0] for field in _FILE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), words.of(texts), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(found, np.uint32(end)))
                size += len(ids[-1])
                if size >= _BLOCK_IDS:
                    yield block()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _FILE).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, block, doc_id, start_in_block, n_tokens, ids)`` of every written document.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            rules, symbols, sizes = (
                row.column(c)[0].values.to_numpy().astype(t)
                for c, t in (("rules", np.uint32), ("symbols", np.uint32), ("n_tokens", np.int64))
            )
            ids = expand(symbols, row.column("first_rule")[0].as_py(), rules.reshape(-1, 2))
            ends = np.cumsum(sizes)
            found = [ids[end - n : end].tobytes() for end, n in zip(ends, sizes, strict=True)]
            place = [np.full(len(sizes), row.column(c)[0].as_py(), np.int32) for c in ("shard", "block")]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, place), row.column("doc_ids")[0].values, pa.array(ends - sizes), pa.array(sizes), pa.array(found, pa.binary())],
                ["shard", "block", "doc_id", "start_in_block", "n_tokens", "ids"],
            )

    schema = "shard int, block int, doc_id long, start_in_block long, n_tokens long, ids binary"
    return spark.read.schema(_FILE).parquet(path).mapInArrow(documents, schema)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, block, before)``: the number of ids written before each block."""
    sizes = spark.read.schema(_FILE).parquet(path).select(
        "shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")
    )
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("of_shards"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.withColumn("of_blocks", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return blocks.join(shards, "shard").select("shard", "block", (F.col("of_shards") + F.col("of_blocks")).alias("before"))


def store_tokens(docs: DataFrame, tokenizer_path: str, path: str) -> DataFrame:
    """Write the documents' ids to ``path`` and report ``(doc_id, start, n_tokens, ids_crc32)`` from the files.

    ``start`` is the number of ids of all documents before it. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as definition:
        write_tokens(docs, definition.read(), path)
    found = read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return found.join(block_starts(spark, path), ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32"
    )
