"""Mixing, chat rendering, token files and byte-level BPE: exact budgets and round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from quire.llm import byte_bpe, chat, grammar, mixing

TEXTS = ["Hello  world, it's 12 o'clock.\n\nNext line ", None, "", " lead", "Ünïcode — 漢字 😀 ... <|endoftext|>", "the cat the cat " * 400]
# Made up for the test: marks, apostrophes and combining accents where words may be cut.
TEXTS += ["'tis a'stop, it's'; e\u0301, x=\u0338 \u0301a ΟΔΟΣ. İx!? $$$a...'s\n\n'll\tA1,2 \u00a0b\x1cc ﬁ²; <|x|>'re"]


def test_sources_meet_their_targets(documents):
    docs = documents(*[f"{i} " * (i % 7 + 1) for i in range(60)], None)
    rows = mixing.take_words(docs).collect()
    for source in ("s0", "s1"):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.5
        assert mine[0].target <= 2 * mine[0].source_size == 2 * sum(r.size for r in mine)
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.take_words(docs.repartition(5)).collect())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_mixing_odd_rows(odd):
    assert mixing.take_words(odd).count() == 7
    assert mixing.take_words(odd.limit(0)).count() == mixing.mix(odd.limit(0)).count() == 0
    assert mixing.mix(odd).columns == odd.columns


def test_every_speaker_is_the_assistant_once(spark):
    # Turns invented for the test.
    said = [(0, "system", "be kind"), (1, "ann", "hi"), (2, "bob", None), (3, "ann", "line\nbreak"), (3, None, "?")]
    turns = spark.createDataFrame([(1, *t) for t in said] + [(None, None, "system", "alone")], "conv_id long, turn long, role string, text string")
    rows = chat.rotate_perspectives(turns, part_turns=2).orderBy("speaker", "part").collect()
    assert [(r.speaker, r.part, r.n_turns) for r in rows] == [(s, p, n) for s in ("ann", "bob") for p, n in ((0, 2), (1, 2), (2, 1))]
    learned = "".join(r.rendered[s.start : s.start + s.length] for r in rows if r.speaker == "ann" for s in r.learned)
    assert learned == "hi<|end|>\nline\nbreak<|end|>\n"
    assert "<|user name=ann|>\nhi" in rows[3].rendered and "<|system|>\nbe kind" in rows[3].rendered
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def test_turns_without_an_id_are_one_conversation(spark):
    # Turns invented for the test.
    said = [(None, 0, "ann", "hi"), (None, 1, "bob", "ho"), (None, 2, "ann", "hm"), (1, 0, "cyd", "no")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    rows = chat.rotate_perspectives(turns).collect()
    assert {(r.conv_id, r.speaker, r.n_turns) for r in rows} == {(None, "ann", 3), (None, "bob", 3), (1, "cyd", 1)}


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 9, 20_000), np.zeros(5000, int), np.array([1]), np.array([], int)):
        first, rules, symbols = grammar.compress(ids, end=1)
        assert (grammar.expand(symbols, first, rules) == ids).all()
        lengths = grammar.expansion_lengths(first, rules)
        for start, stop in ((0, 1), (17, 400), (len(ids) - 5, len(ids)), (3000, 3001)):
            if 0 <= start < stop <= len(ids):
                assert (grammar.ids_between(start, stop, first, rules, lengths, symbols) == ids[start:stop]).all()
        assert len(symbols) < max(len(ids), 2) * 0.8 or len(ids) < 2


def test_token_files_hold_what_the_tokenizer_gives(documents, odd, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for row in grammar.store_tokens(documents(*TEXTS), path, f"{scratch}/a").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert grammar.store_tokens(odd, path, f"{scratch}/b").count() == 7
    assert grammar.store_tokens(odd.limit(0), path, f"{scratch}/c").count() == 0


def test_byte_bpe_equals_the_library(documents, odd, tokenizer_dir):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(documents(*TEXTS), ranks)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: whole.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(encoded, ranks).collect()} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert byte_bpe.encode(odd, ranks).count() == 7 and byte_bpe.encode(odd.limit(0), ranks).count() == 0
