"""Fingerprints against plain sets of shingles, and the laws of merging."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from stridewise.llm.fingerprints import compare_with_edits, containment, distinct_shingles, fingerprint, merge, merge_fingerprints, resemblance, sketch_texts
from stridewise.llm.words import Hasher


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(3)
    return [*odd_texts, *(prose(rng, rng.randrange(1, 200)) for _ in range(80)), *(prose(rng, 3000) for _ in range(4)), "z \U0001f600é" * 7]


def test_edits_follow_the_next_document(make_documents, texts):
    ids = [7 * i - 50 for i in range(len(texts))]
    rows = {r.doc_id: r for r in compare_with_edits(make_documents(texts, ids)).collect()}
    assert len(rows) == len(texts)
    plain = [t or "" for t in texts]
    for k, (i, text) in enumerate(zip(ids, plain, strict=True)):
        after, half = plain[(k + 1) % len(plain)], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) or text != edited
        for got, other in ((r.near_edited, edited), (r.near_next, after)):
            a, b = shingles(text), shingles(other)
            assert got == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=1e-9 if len(a | b) <= 256 else 0.15)


def test_repeated_ids_and_small_tables(make_documents):
    assert compare_with_edits(make_documents([])).collect() == []
    assert compare_with_edits(make_documents(["a b c"])).first().near_next == 1.0
    rows = compare_with_edits(make_documents(["b", "a", "a", None], ids=[1, 1, 1, None])).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in rows) == [("1", 1), ("1", 1), ("1", 1), ("None", 0)]


def test_sketches_merge_and_estimate(make_documents):
    rng = random.Random(8)
    a, b = prose(rng, 5000), prose(rng, 5000)
    parts = sketch_texts(pa.array([a, b, a + " " + b]), Hasher())
    union = merge(parts[0], parts[1])
    assert resemblance(union, parts[2]) > 0.97
    assert distinct_shingles(union) == pytest.approx(9990, rel=0.2)
    assert containment(parts[0], parts[2]) > 0.8 and containment(parts[2], parts[0]) == pytest.approx(0.5, abs=0.12)
    rows = make_documents([a, b, None], sources=["x", "x", "y"])
    merged = merge_fingerprints(fingerprint(rows).join(rows.select("doc_id", "source"), "doc_id"), "source").collect()
    assert [r.source for r in merged] == ["x"] and np.array_equal(np.array(merged[0].sketch, np.uint64), union)
