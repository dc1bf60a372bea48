"""Removal of repeated byte strings against a plain search through all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stridewise.llm.repeats import FOLLOWS, LEADS, _runs, front_code, mark_repeated_heads, merge_runs, remove_repeats, window_anchors
from stridewise.llm.words import Hasher


def plain_removal(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out.append((bytes(b for b, x in zip(data, gone, strict=True) if not x), sum(gone), spans))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_matches_a_plain_search(make_documents, odd_texts, seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choices("abcdeé ", k=rng.choice([30, 90, 99, 100, 101, 150, 400]))) for _ in range(25)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(150)] + ["ab" * 300, "x" * 99, "x" * 100, "x" * 101, "no" * 20] + odd_texts
    rng.shuffle(texts)
    ids = sorted(rng.sample(range(-500, 5000), len(texts)))
    rows = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(make_documents(texts, ids)).collect()}
    assert [rows[i] for i in ids] == plain_removal(texts)


def test_repeated_rows_and_small_tables(make_documents):
    text = "".join(random.Random(4).choices("abcdefgh", k=300))
    same = remove_repeats(make_documents([text, text, text], ids=[1, 1, 2])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in same) == [(1, 0), (1, 0), (2, 300)]
    assert remove_repeats(make_documents([])).collect() == []


def test_a_passage_of_many_texts_is_merged_once():
    text = "".join(random.Random(5).choices("abcdefgh", k=400))
    data = np.frombuffer(text.encode(), np.uint8)
    heads = window_anchors(data, np.array([0, len(data)]), Hasher(), 100)[1].view(np.int64).tolist()

    def merged(copies):
        rows = {"doc_id": pa.array(range(copies), pa.int64()), "key": pa.array([1] * copies, pa.int64()), "text": [text] * copies, "heads": pa.array([heads] * copies, pa.list_(pa.int64()))}
        runs = [r for batch in _runs(iter([pa.record_batch(rows)]), 100, 8) for r in batch.to_pylist()]
        return sum(len(r["shared"]) for r in runs), sum(len(r["doc_id"]) for r in runs)

    assert merged(1) == (len(heads), len(heads))
    assert merged(300) == (len(heads), 300 * len(heads))


def test_one_anchor_leads_those_of_the_same_head():
    marked = mark_repeated_heads(np.array([7, 5, 7, 9, 7], np.uint64), np.array([1, 2, 3, -4, 5], np.int32))
    assert marked.tolist() == [LEADS + 1, 2, FOLLOWS + 3, 2**32 - 4, FOLLOWS + 5]
    assert mark_repeated_heads(np.empty(0, np.uint64), np.empty(0, np.int32)).tolist() == []


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(7)
    strings = [["".join(rng.choices("ab", k=rng.randrange(12))).encode() for _ in range(rng.randrange(40))] for _ in range(7)]
    merged = list(merge_runs([front_code(sorted(s)) for s in strings]))
    assert [s for *_, s in merged] == sorted(x for s in strings for x in s)
    for (*_, a), (_, shared, b) in zip(merged, merged[1:], strict=False):
        assert shared == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
