"""Best-fit packing: ids as the tokenizer gives them, gapless sequences, few of them."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stridewise.llm.bins import WordIds, best_fit, pack_best_fit, word_ids, word_tokenizer


def test_word_ids_equal_those_of_whole_texts(odd_texts):
    with open(word_tokenizer(), encoding="utf-8") as f:
        known = WordIds(f.read())
    tokenizer = Tokenizer.from_file(word_tokenizer())
    more = ["It's  I'LL we x\x1cy\x85z", "a<|endoftext|> b", "ΟΔΟΣ ΟΔΟΣ. é ̈a", "one\r\ntwo\x0bthree\x0c4 5678 ---!?", "İstanbul ß ﬁ", "NAÏVE a≠b don't 'S x² ½ ª <|STARTOFTEXT|>", "</w> a</w>b ÿ þ"]
    texts = [*odd_texts, *more]
    want = [[*tokenizer.encode(x or "", add_special_tokens=False).ids, 0] for x in texts]
    for _ in range(2):
        ids, sizes = known.encode(pa.array(texts), 0)
        assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(x) for x in want]


def test_words_are_encoded_together_and_remembered_by_the_process():
    with open(word_tokenizer(), encoding="utf-8") as f:
        known = word_ids(spec := f.read())
    tokenizer = Tokenizer.from_str(spec)
    words = ["\u03b1\u03b2", "\u4e2d\u6587", "Don't", "a\0b", "caf\u00e9s,", "<|x", "x2", "\u0436"]
    ids, sizes = known.encoder(words)
    want = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(x) for x in want]
    assert word_ids(spec) is known


def test_best_fit_takes_the_tightest_bin():
    assert best_fit(np.array([6, 5, 4, 5, 3, 1]), 10).tolist() == [0, 1, 0, 1, 2, 2]
    assert best_fit(np.array([], np.int64), 10).tolist() == []


def check(docs, pieces, capacity):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    want = sorted((str(r.doc_id), [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs)
    by_doc, by_sequence = {}, {}
    for r in pieces:
        by_doc.setdefault((r.doc_id, r.piece), []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(r.tokens), r.filled))
    assert sum(len(r.tokens) for r in pieces) == sum(len(ids) for _, ids in want)
    for (_, piece), rows in by_doc.items():
        assert all(r.start == piece * capacity for r in rows)
    for places in by_sequence.values():
        at = 0
        for offset, length, filled in sorted(places):
            assert offset == at and filled == sum(n for _, n, _ in places) <= capacity
            at += length
    return want, by_sequence


def test_all_tokens_once_in_few_sequences(spark, make_documents):
    rng = random.Random(2)
    texts = ["word " * min(3000, int(rng.lognormvariate(3.5, 1.3))) for _ in range(3000)]
    docs = make_documents(texts)
    pieces = pack_best_fit(docs, word_tokenizer(), 256, group_items=300).collect()
    want, sequences = check(docs.collect(), pieces, 256)
    got = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        got.setdefault(str(r.doc_id), []).extend(r.tokens)
    assert sorted(got.items()) == want
    least = -(-sum(len(ids) for _, ids in want) // 256)
    assert least <= len(sequences) <= 1.005 * least + 1


def test_odd_rows_and_pieces_that_fit_nowhere(spark, make_documents, odd_texts):
    docs = make_documents(odd_texts, ids=[None, 1, 1, *range(3, len(odd_texts))])
    check(docs.collect(), pack_best_fit(docs, word_tokenizer()).collect(), 2048)
    assert pack_best_fit(docs.limit(0), word_tokenizer()).collect() == []
    large = make_documents(["word " * 150] * 500)
    pieces = pack_best_fit(large, word_tokenizer(), 256, group_items=50).collect()
    assert len(pieces) == len({r.sequence_id for r in pieces}) == 500
