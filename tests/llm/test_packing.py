"""Packing: tokens against the tokenizer's own library, and an exact round trip."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridewise.llm.packing import default_tokenizer, first_fit_decreasing, pack, pack_documents, tokenize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(2)
    bits = ["the", " cat", "é漢字", "\n\n", "  ", "\t", "don't", "I'LL", "123", "٣٤", "!!", "\U0001f600", "<|endoftext|>", " ", "x" * 40, " ", "á", "\x1c", "\x85"]
    return [*odd_texts, *("".join(rng.choices(bits, k=rng.randrange(1, 700))) for _ in range(300))]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [[*x.ids, 1] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_tokens_equal_the_tokenizers_library(make_documents, texts, ids):
    got = {r.doc_id: r.tokens for r in tokenize(make_documents(texts), default_tokenizer()).collect()}
    assert [got[i] for i in range(len(texts))] == ids


def test_every_token_is_packed_once(make_documents, texts, ids):
    rows = pack_documents(make_documents(texts), default_tokenizer(), group_docs=100).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.tokens and r.doc_tokens == len(ids[r.doc_id])
        documents[r.doc_id].append((r.start, r.tokens))
        sequences[r.sequence_id].append((r.offset, len(r.tokens)))
    for i, want in enumerate(ids):
        assert [t for _, part in sorted(documents[i]) for t in part] == want
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.02 * sum(map(len, ids))


def test_first_fit_matches_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 101, 400)
    free, want = [100] * 400, {}
    for item in np.argsort(-sizes, kind="stable"):
        want[item] = next(b for b, room in enumerate(free) if room >= sizes[item])
        free[want[item]] -= sizes[item]
    assert first_fit_decreasing(sizes, 100).tolist() == [want[i] for i in range(400)]


def test_small_tables(spark):
    rows = spark.createDataFrame([(1, [5] * 3000), (1, [5] * 3000), (2, None), (3, [])], "doc_id long, tokens array<int>")
    assert sum(len(r.tokens) for r in pack(rows, 3).collect()) == 6000
    assert pack(rows.limit(0), 1).collect() == []
