"""Rows that are awkward for every text operator."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["a"] * len(texts) if sources is None else sources
        return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in zip(ids, texts, sources, strict=True)], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very long and non-Latin texts, made up for the tests."""
    return [None, "", " \t\n", "one", "one", "a b c d e f g", "a b c d e f g", "né à l'œuvre 漢字 \U0001f600 ok", "long " * 30_000, "x" * 50_000, None]
