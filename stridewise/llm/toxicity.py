"""Score toxicity with a factorization machine over hashed terms.

Terms are the words of a text in lower case and their beginnings, hashed into a fixed
number of slots. Each slot has a weight and a short vector; the products of vectors
weigh pairs of terms, so that two harmless terms can count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stridewise.llm.labelled import labelled_sample
from stridewise.llm.words import Hasher, Words, chunks

SLOT_BITS = 20

#: Lengths in bytes of the beginnings of words that are terms too.
PREFIXES = (4, 5, 6)


def _letters() -> np.ndarray:
    """Bytes that belong to a word: letters, digits and all of non-ASCII characters."""
    inside = np.zeros(256, bool)
    inside[48:58] = inside[97:123] = inside[65:91] = inside[128:] = True
    return inside


def terms(texts: pa.Array, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of each text's terms, and where each text's slots begin."""
    words = Words(pc.utf8_lower(texts.cast(pa.large_string())), _letters())
    sums = hasher.sums(words.flat)
    length = words.end - words.begin
    keys = [(words.text.astype(np.uint64) << np.uint64(SLOT_BITS)) | (hasher.ranges(sums, words.begin, words.end) >> np.uint64(64 - SLOT_BITS))]
    for k in PREFIXES:
        cut = length > k
        keys.append((words.text[cut].astype(np.uint64) << np.uint64(SLOT_BITS)) | ((hasher.ranges(sums, words.begin[cut], words.begin[cut] + k) ^ np.uint64(k << 50)) >> np.uint64(64 - SLOT_BITS)))
    keys = np.unique(np.concatenate(keys))
    first = np.searchsorted(keys, np.arange(len(words.at), dtype=np.uint64) << np.uint64(SLOT_BITS))
    return (keys & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64), first


@dataclass
class FactorizationMachine:
    """bias, weight and vector (rows) of the terms that count; row: the row of each slot, -1 for none."""

    row: np.ndarray
    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def score(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each text."""
        rows = self.row[slots]
        used = rows >= 0
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[used]
        return _chance(self.bias, self.weight, self.vector, rows[used], text, len(first) - 1)[0]


def _chance(bias: float, weight: np.ndarray, vector: np.ndarray, rows: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Chances of n texts, and the sums of their terms' vectors."""
    total = np.stack([np.bincount(text, v[rows], n) for v in vector.T], axis=1)
    squares = np.bincount(text, (vector**2).sum(axis=1)[rows], n)
    z = bias + np.bincount(text, weight[rows], n) + 0.5 * ((total**2).sum(axis=1) - squares)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30))), total


def _paired(slots: np.ndarray, text: np.ndarray, label: np.ndarray, seen: np.ndarray, strength: np.ndarray, least: float, candidates: int = 512) -> np.ndarray:
    """Slots that tell something about the label only together with another one.

    All pairs of the most frequent terms are tested as the single terms are. A pair counts
    if it tells much more than its two terms do alone.
    """
    n, common = len(label), np.argsort(-seen, kind="stable")[:candidates]
    place = np.full(len(seen), -1, np.int32)
    place[common] = np.arange(len(common), dtype=np.int32)
    column, both, both1 = place[slots], np.zeros((len(common),) * 2), np.zeros((len(common),) * 2)
    for start in range(0, n, 2048):
        part = slice(*np.searchsorted(text, [start, start + 2048]))
        used = column[part] >= 0
        here = np.zeros((min(2048, n - start), len(common)), np.float32)
        here[text[part][used] - start, column[part][used]] = 1
        both += here.T @ here
        both1 += here.T @ (here * label[start : start + 2048, None].astype(np.float32))
    share, alone = label.mean() if n else 0.0, strength[common]
    expected = both * share
    told = (both1 - expected) ** 2 / (expected * (1 - share) * (1 - both / max(n, 1)) + 1e-9)
    np.fill_diagonal(told, 0)
    return common[((told > 2 * (alone[:, None] + alone + least)) & (both >= 20)).any(axis=1)]


def fit(slots: np.ndarray, first: np.ndarray, label: np.ndarray, most_terms: int = 4096, least_strength: float = 15.0, factors: int = 4, steps: int = 300, rate: float = 0.05, penalty: float = 1e-6) -> FactorizationMachine:
    """Learn from the distinct slots of labelled texts.

    The terms that count are those whose presence tells most about the label (by a
    chi-square test), and frequent ones that do so in pairs; all weights are then
    learned together by gradient steps.
    """
    n, n1 = len(label), max(label.sum(), 1e-9)
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(first))
    seen = np.bincount(slots, minlength=1 << SLOT_BITS).astype(float)
    seen1 = np.bincount(slots, label[text], minlength=1 << SLOT_BITS)
    expected = seen * n1 / max(n, 1)
    spread = expected * (1 - n1 / max(n, 1)) * (1 - seen / max(n, 1)) + 1e-9
    strength = np.where(seen >= 2, (seen1 - expected) ** 2 / spread, 0)
    chosen = np.argsort(-strength, kind="stable")[:most_terms]
    chosen = chosen[strength[chosen] > least_strength]
    chosen = np.union1d(chosen, _paired(slots, text, label, seen, strength, least_strength))
    row = np.full(1 << SLOT_BITS, -1, np.int32)
    row[chosen] = np.arange(len(chosen), dtype=np.int32)
    rows = row[slots]
    text, rows = text[rows >= 0], rows[rows >= 0]
    # bias, weights and vectors in one array, for one rule of steps
    size, rng = len(chosen), np.random.default_rng(0)
    values = np.concatenate([[np.log(n1 / max(n - n1, 1e-9))] if n else [0.0], np.zeros(size), rng.normal(0, 0.01, size * factors)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if n else 1):
        weight, vector = values[1 : size + 1], values[size + 1 :].reshape(size, factors)
        chance, total = _chance(values[0], weight, vector, rows, text, n)
        error = (chance - label) / n
        each = error[text]
        slope = np.bincount(rows, each, size)
        pair = np.stack([np.bincount(rows, each * total[text, f], size) for f in range(factors)], axis=1) - vector * slope[:, None]
        gradient = np.concatenate([[error.sum()], slope + penalty * weight, (pair + penalty * vector).ravel()])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(row, float(values[0]), values[1 : size + 1], values[size + 1 :].reshape(size, factors))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 24_000) -> FactorizationMachine:
    """Fit on about sample_rows labelled documents; only their hashed terms reach the driver.

    labels: doc_id, toxic. Without labelled rows every text gets the same score.
    """

    def extract(batches):
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                slots, first = terms(chunk.column("text"), hasher)
                yield pa.record_batch({"label": chunk.column("label"), "slots": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(slots.astype(np.int32)))})

    sample = labelled_sample(docs, labels, "toxic", sample_rows).mapInArrow(extract, "label int, slots array<int>").toArrow()
    lists = sample.column("slots").combine_chunks()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return fit(lists.flatten().to_numpy(), first, sample.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts are scored as texts without terms."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "score": model.score(*terms(chunk.column("text"), hasher))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, limit: float = 0.7) -> DataFrame:
    """The rows whose text scores below the limit, with all columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                yield chunk.filter(pa.array(model.score(*terms(chunk.column("text"), hasher)) < limit))

    return docs.mapInArrow(keep, docs.schema)
