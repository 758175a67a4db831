"""Fixtures of the tests of this folder."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, with ids from 0 and two sources."""

    def make(*texts, langs=None):
        rows = [(i, t, langs[i] if langs else "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture
def odd(spark):
    """Invented rows with nulls, empty and repeated texts, ties, and columns named like internal ones."""
    rows = [
        (1, None, None, None, 0, "x"), (2, "", "en", "s", 0, None), (3, "same words here", "en", "s", 15, "y"),
        (4, "same words here", "en", None, 15, "y"), (5, " \t\n", None, "s", 3, "z"), (6, "word " * 3000, "en", "s", 15000, "z"),
        (None, "an id that is missing", "en", "s", 21, "z"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fp string")


@pytest.fixture
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
