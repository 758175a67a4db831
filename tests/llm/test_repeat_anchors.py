"""Anchors of long joined texts."""

from __future__ import annotations

import numpy as np

from quire.llm import repeats


def test_anchors_at_the_end_of_a_full_buffer():
    length = 400
    data = np.random.default_rng(1).integers(0, 256, 2 * repeats._PIECE + length - 2, np.uint8).tobytes()
    cut = repeats._Runs(length)
    whole, tail = (cut.of(d, np.array([0]))[2].tolist() for d in (data, data[-3000:]))
    assert whole[-5:] == tail[-5:]


def test_repeated_windows_equal_those_found_one_by_one(monkeypatch):
    texts = [b"abababababab", b"xabababay", b"aaaaaaaaaa", b"no match", bytes(range(200, 240)), bytes(range(210, 230))]
    begins = np.cumsum([0, *map(len, texts[:-1])])
    ranked = []
    monkeypatch.setattr(repeats, "_sorted", lambda keys, of=repeats._sorted: ranked.append(len(keys)) or of(keys))
    for length in (1, 3, 4, 5, 7, 9, 20):
        windows = [(b + i, t[i : i + length]) for b, t in zip(begins, texts, strict=True) for i in range(len(t) - length + 1)]
        seen = [w for _, w in windows]
        want = [at for at, w in windows if seen.count(w) > 1], [at for k, (at, w) in enumerate(windows) if w in seen[:k]]
        for keep_first in (False, True):
            assert repeats.repeated_windows(b"".join(texts), begins, length, keep_first).tolist() == want[keep_first]

    # bytes that are found nowhere else are ranked once
    ranked.clear()
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8).tobytes()
    assert repeats.repeated_windows(data, np.array([0]), 400, False).tolist() == [] and sum(ranked) < 6000


def test_keys_too_wide_to_hold_their_place_are_sorted():
    keys = np.array([1 << 63, 5, 1 << 63, 0, 5], np.uint64)
    assert [part.tolist() for part in repeats._sorted(keys)] == [[0, 5, 5, 1 << 63, 1 << 63], [3, 1, 4, 0, 2]]
