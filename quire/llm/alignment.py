"""Alignment of two tokenizers on the same text: which ids of one stand where ids of the other do.

A byte-level BPE vocabulary (A) and a sentencepiece vocabulary (B) cut a text at different places. Bytes
where tokens of both end are common cuts; the tokens between two of them form a group, and the last
tokens of a group are linked because they end together. How often an id pair is linked over all texts
says which token of A best stands for a token of B, for example to carry over trained embeddings.

Both tokenizers work on words with the space before them, so a word is encoded and aligned once while it
is remembered, and a text is put together from its words. Linked tokens end in the same bytes: one of the
two is the end of the other. Two vocabularies therefore have at most as many pairs as their tokens have
ends, about a million here, however large the corpus is, and the counts fit every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import per_batch
from quire.session import run_dir, spread

_BREAK = re.compile(r"(?<=\S) (?=\S)")
_PIECE = 1 << 20  # characters split at a time, which bounds memory for long texts
_ROWS = 256  # rows returned at a time
_KNOWN = 1 << 21  # characters of the words that are remembered
_AHEAD = 1 << 18  # characters of texts whose words are looked up together
_AT_ONCE = 4096  # new words encoded at a time

Aligned = tuple[int, int, int, str, bytes]  # ids in A and in B, groups, groups as text, pairs of linked ids


def words_of(text: str) -> Iterator[list[str]]:
    """The text cut at single spaces between other characters than white space, in lists of bounded size."""
    at = 0
    while True:
        cut = _BREAK.search(text, at + _PIECE)
        yield _BREAK.split(text[at : cut.start() if cut else None])
        if not cut:
            return
        at = cut.end()


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, bpe_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(bpe_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        # byte-level vocabularies write a byte as itself where it is printable, else as the next free character
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            if "▁" in piece.lstrip("▁"):
                raise ValueError("pieces that go on after a space cannot be aligned word by word")
            self.b_bytes.append(bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        self.names = np.array([*map(str, range(max(len(self.a_bytes), len(self.b_bytes))))], object)

    def align(self, words: list[str]) -> list[Aligned | None]:
        """What every word with a space before it looks like; null where a vocabulary doesn't give its bytes back.

        Words are encoded together as one text. Where that text doesn't come back, each half is tried by
        itself, down to the words at fault. White space at the ends of a word could join that of the next
        one, so such words are encoded alone.
        """
        found: dict[str, Aligned | None] = {}
        inner = [word for word in words if word and word.strip() == word]
        tasks = [inner[i : i + _AT_ONCE] for i in range(0, len(inner), _AT_ONCE)]
        tasks += [[word] for word in words if not word or word.strip() != word]
        while tasks:
            part = tasks.pop()
            aligned = self._together(part)
            if aligned:
                found.update(zip(part, aligned, strict=True))
            elif len(part) == 1:
                found[part[0]] = None
            else:
                tasks += [part[: len(part) // 2], part[len(part) // 2 :]]
        return [found[word] for word in words]

    def _together(self, words: list[str]) -> list[Aligned] | None:
        text = " " + " ".join(words)
        data = text.encode()
        a_ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b_ids = self.b.encode(text[1:], out_type=int)  # B adds the first space itself
        if not b"".join([self.a_bytes[i] for i in a_ids]) == b"".join([self.b_bytes[i] for i in b_ids]) == data:
            return None
        # the tokens' bytes are those of the text, so their sizes add up to the places where they end
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        stops = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if not np.isin(stops, cuts, assume_unique=True).all():
            return None  # a token covers the end of one word and the start of the next
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        links = (a_ids[a_last] << 32 | b_ids[b_last]).astype(np.int64).tobytes()

        # groups as text: A's ids of a group, then B's, each with the sign that follows it
        group = np.concatenate([np.searchsorted(cuts, a_ends) * 2, np.searchsorted(cuts, b_ends) * 2 + 1])
        signs = np.full(len(group), ",", object)
        signs[a_last], signs[len(a_ids) + b_last] = "|", ";"
        signs[len(a_ids) + np.searchsorted(b_ends, stops)] = "\n"
        order = np.argsort(group, kind="stable")
        shown = np.column_stack([self.names[np.concatenate([a_ids, b_ids])[order]], signs[order]])
        texts = "".join(shown.ravel().tolist()).split("\n")[:-1]

        at = [0, *(np.searchsorted(cuts, stops) + 1).tolist()]
        sizes = (np.diff(np.searchsorted(ends, stops) + 1, prepend=0).tolist() for ends in (a_ends, b_ends))
        n_groups = [stop - start for start, stop in pairwise(at)]
        pairs = [links[start * 8 : stop * 8] for start, stop in pairwise(at)]
        return [*zip(*sizes, n_groups, texts, pairs, strict=True)]


class _Words:
    """Remembers what words of the last texts look like in both vocabularies.

    Words that were not used for a while are forgotten, frequent ones stay.
    """

    def __init__(self, aligner: Aligner):
        self.align, self.found, self.earlier, self.size = aligner.align, {}, {}, 0

    def look_up(self, words: list[str]) -> list[Aligned | None]:
        if self.size > _KNOWN // 2:
            self.earlier, self.found, self.size = self.found, {}, 0
        missing = [word for word in set(words) if word not in self.found]
        if missing:
            new = [word for word in missing if word not in self.earlier]
            self.found.update((word, self.earlier[word]) for word in missing if word in self.earlier)
            self.found.update(zip(new, self.align(new), strict=True))
            self.size += sum(map(len, missing))
        return [self.found[word] for word in words]


def word_lists(texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """``(place of the text, words)`` of several short texts at a time, or of a part of a long one."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for part in words_of(text) if text else ():
            held.append((i, part))
            size += min(len(text), _PIECE)
            if size >= _AHEAD:
                yield held
                held, size = [], 0
    if held:
        yield held


@lru_cache(maxsize=1)
def _known_words(bpe_file: str, piece_file: str) -> _Words:
    """One memory of words for all tasks that a Python worker runs."""
    return _Words(Aligner(bpe_file, piece_file))


def _align_texts(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)``; ``links`` holds the linked pairs as 64-bit numbers."""
    names = ["n_a", "n_b", "n_groups", "groups", "links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _known_words(bpe_file, piece_file)

        def rows(texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
            sizes, groups, links = ([make() for _ in texts] for make in (lambda: [0] * 3, list, list))
            failed = set()
            for held in word_lists(texts):
                found = iter(words.look_up([*chain.from_iterable(part for _, part in held)]))
                for i, part in held:
                    mine = [*islice(found, len(part))]
                    if None in mine:
                        failed.add(i)
                    if i not in failed:
                        *columns, shown, pairs = zip(*mine, strict=True)
                        sizes[i] = [size + sum(column) for size, column in zip(sizes[i], columns, strict=True)]
                        groups[i].append(";".join(shown))
                        links[i].append(b"".join(pairs))
            made = zip(sizes, groups, links, strict=True)
            return [(0, 0, 0, "", b"") if i in failed else (*n, ";".join(g), b"".join(k)) for i, (n, g, k) in enumerate(made)]

        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                ids, texts = batch.slice(start, _ROWS).columns
                columns = zip(*rows(texts.to_pylist()), strict=True)
                made = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string(), pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *made], ["doc_id", *names])

    texts = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return texts.mapInArrow(aligned, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def _count_pairs(links: pa.Array) -> list[np.ndarray]:
    """Linked pairs and how often they occur in some rows; a pair may be listed once for every few rows.

    Only those few rows' links are copied and sorted at a time: a batch may hold millions of them.
    """
    parts = (b"".join(links.slice(i, _ROWS).to_pylist()) for i in range(0, len(links), _ROWS))
    counted = [np.unique(np.frombuffer(part, np.int64), return_counts=True) for part in parts]
    return [*map(np.concatenate, zip(*counted, strict=True))]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, times)``: how often two ids end together in all texts; a pair is ``a * 2 ** 32 + b``."""

    def make():
        _known_words.cache_clear()  # all texts are aligned: a worker needs that memory for their links

        def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, _count_pairs(batch.column(0)))], ["pair", "times"])

        return convert

    return per_batch(aligned.select("links"), make, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))


def align(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row of ``docs (doc_id, text)``.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``count_sum`` adds up how often each link's pair
    is linked in all texts, and ``n_best`` counts the links whose pair is the most frequent one of its
    id in B. Null and empty texts, and texts whose bytes a vocabulary doesn't give back, have zeros and
    no groups. Repeated rows count and get results each.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    _align_texts(docs, bpe_file, piece_file).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    best = F.col("times") == F.max("times").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    counts = pair_counts(aligned).withColumn("best", best.cast("long")).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([counts[c].to_numpy() for c in ("pair", "best", "times")])

    @F.arrow_udf("n_best long, count_sum long")
    def weigh(links: pa.Array) -> pa.Array:
        pairs, *values = shared.value

        def sums(part: pa.Array) -> list[np.ndarray]:
            # the links of all rows lie side by side in one buffer, which is read where it is
            part = part.cast(pa.large_binary())
            starts = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            size = int(starts[-1] - starts[0]) // 8
            at = np.searchsorted(pairs, np.frombuffer(part.buffers()[2], np.int64, size, int(starts[0])) if size else [])
            ends = (starts - starts[0]) // 8
            return [np.diff(np.append(0, np.cumsum(v[at]))[ends]) for v in values]

        # a few rows at a time: a batch may hold millions of links
        parts = [sums(links.slice(i, _ROWS)) for i in range(0, len(links), _ROWS)]
        columns = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 2
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_best", "count_sum"])

    weighed = aligned.withColumn("w", weigh("links"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "w.*", "groups")
