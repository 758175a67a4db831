"""Byte-level BPE encoding where every distinct word is encoded once for the whole corpus.

Texts are cut before single blanks between other characters. The split pattern of the tokenizer
always ends a match there, so the pieces ("words" below) can be encoded one by one and their token
ids joined again in order.

1. *Cut.* Each block of documents keeps, for every document, the places of its words in the block's
   own word list. The distinct words of a block are dealt out by their hash, each with its place.
2. *Encode.* All lists that hold the same words meet in one task, which encodes each word once.
3. *Reassemble.* The ids go back to their block, take their places, and the documents' ids follow.

Blocks are written bucketed by name, so only words and their ids are shuffled, not the places. A word is shuffled once per block, however often the block repeats it, so frequent words make no hot
group. Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import pickle
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import per_batch
from quire.session import run_dir, spread

#: How a text is cut before byte pairs are merged, as the vocabulary's publisher gives it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_BLANK = re.compile(r"\s | \s|^ | $")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_BLOCK_CHARS = 16_000_000
_ROWS = "block string, list int, doc_ids array<long>, n_words array<int>, packed binary"


def _pack(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value, 5), 3)


def _unpack(packed: bytes) -> object:
    return pickle.loads(zstandard.decompress(packed))


def _planes(places: np.ndarray) -> np.ndarray:
    """The bytes of 32-bit numbers ordered by significance, which compresses much better."""
    return np.ascontiguousarray(places.view(np.uint8).reshape(-1, 4).T)


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and their ranks, which are the token ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _dealt_order(dealt: np.ndarray) -> np.ndarray:
    """The places of a block's words in the order in which its lists hold them."""
    return np.argsort(dealt, kind="stable")


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word):
        self[word] = place = len(self)
        return place


def _cut(text: str) -> list:
    """The text's words; all but the first, a tuple, stand for themselves after a blank."""
    if not text:
        return []
    first, *rest = _CUT.split(text) if _ODD_BLANK.search(text) else text.split(" ")
    return [(first,), *rest]


def _blocks(batches: Iterator[pa.RecordBatch], lists: int) -> Iterator[pa.RecordBatch]:
    """A row with each block's documents and ``lists`` rows with its distinct words."""

    def rows():
        words = [w[0] if isinstance(w, tuple) else f" {w}" for w in places]
        dealt = np.array([zlib.crc32(w.encode()) % lists for w in words], np.min_scalar_type(lists))
        order = _dealt_order(dealt)
        ends = np.searchsorted(dealt[order], np.arange(lists + 1))
        name = uuid4().hex  # the written table fixes it
        yield name, -1, ids, counts, _pack((_planes(np.frombuffer(b"".join(found), np.uint32)), dealt))
        for k in range(lists):
            if ends[k] < ends[k + 1]:
                yield name, k, None, None, _pack([words[i] for i in order[ends[k] : ends[k + 1]]])

    def batch():
        columns = list(zip(*rows(), strict=True))
        types = [pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["block", "list", "doc_ids", "n_words", "packed"],
        )

    places, ids, counts, found, chars = _Places(), [], [], [], 0
    for rows_in in batches:
        for doc_id, text in zip(rows_in.column(0).to_pylist(), rows_in.column(1), strict=True):
            text = text.as_py() or ""
            at = np.array([places[w] for w in _cut(text)], np.uint32)
            ids.append(doc_id)
            counts.append(len(at))
            found.append(at.tobytes())
            chars += len(text)
            if chars >= _BLOCK_CHARS:
                yield batch()
                places, ids, counts, found, chars = _Places(), [], [], [], 0
    if ids:
        yield batch()


def _encode_lists(lists: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace every word by its token ids; a word that many blocks hold is encoded once."""
    shared = lists.sparkSession.sparkContext.broadcast(ranks)

    def make():
        tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})

        class Encoded(dict):
            def __missing__(self, word):
                self[word] = ids = np.array(tokenizer.encode_ordinary(word), np.int32).tobytes()
                return ids

        encoded = Encoded()

        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            packed = []
            for words in batch.column("packed"):
                ids = [encoded[w] for w in _unpack(words.as_py())]
                packed.append(_pack((np.array([len(i) // 4 for i in ids], np.int32), np.frombuffer(b"".join(ids), np.int32))))
            return batch.set_column(batch.schema.get_field_index("packed"), "packed", pa.array(packed, pa.binary()))

        return convert

    return per_batch(lists, make, lists.schema)


def _write_blocks(blocks: DataFrame, buckets: int) -> DataFrame:
    """The blocks from a table bucketed by their name, which joins by name read without a shuffle."""
    spark, name = blocks.sparkSession, f"word_blocks_{uuid4().hex}"
    files = blocks.write.bucketBy(buckets, "block").option("path", run_dir(spark, "word-blocks"))
    files.saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"drop table {name}")  # only its catalog entry; the files stay
    return written


def _reassemble(block: pa.Table, encoded: pa.Table) -> pa.Table:
    """The token ids of a block's documents from its places and its encoded word lists."""
    row = block.to_pylist()[0]
    planes, dealt = _unpack(row["packed"])
    order = _dealt_order(dealt)
    places = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
    rows = sorted(encoded.select(["list", "packed"]).to_pylist(), key=lambda r: r["list"])
    parts = [_unpack(r["packed"]) for r in rows]
    if not parts:
        parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
    counts, flat = (np.concatenate(p) for p in zip(*parts, strict=True))
    starts = np.cumsum(counts, dtype=np.int64) - counts
    # the lists came in the order of `order`; put counts and starts at the words' places
    count_at, start_at = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    count_at[order], start_at[order] = counts, starts
    out, at = [], 0
    for n in row["n_words"]:
        words = places[at : at + n]
        at += n
        sizes = count_at[words]
        total = int(sizes.sum())
        first = np.repeat(start_at[words] - (np.cumsum(sizes) - sizes), sizes)
        out.append(flat[first + np.arange(total)])
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.array(out, pa.list_(pa.int32()))})


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every row's text, without special tokens.

    Null and empty texts have no ids. Repeated rows and null ids each get their row; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    lists = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    blocks = _write_blocks(rows.mapInArrow(lambda batches: _blocks(batches, lists), _ROWS), lists)
    words = blocks.where("list >= 0").select("block", "list", "packed").repartition(lists, "list")
    places = blocks.where("list < 0").select("block", "doc_ids", "n_words", "packed")
    encoded = _encode_lists(words, ranks).groupBy("block")
    return places.groupBy("block").cogroup(encoded).applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, decoded)``: the bytes that every row's ``ids`` stand for. Null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def make():
        token = dict(zip(shared.value.values(), shared.value.keys(), strict=True)).__getitem__

        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [b"".join(map(token, ids.as_py() or [])) for ids in batch.column("ids")]
            return batch.append_column("decoded", pa.array(texts, pa.binary()))

        return convert

    return per_batch(encoded.select("doc_id", "ids"), make, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of the ids and of the bytes they decode to."""
    ranks = read_ranks(ranks_path)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
