"""Score text quality with an additive model of lookup tables.

A text has a few numeric features, each cut into bins. Shallow trees, boosted in turn
over the features and then over the pairs of features that help most, add up to one
table per feature and per pair. A score is the sum of a text's table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridewise.llm.labelled import labelled_sample
from stridewise.llm.words import Hasher, Words, chunks

FEATURES = ("log_words", "word_bytes", "upper", "digits", "stops", "symbols", "shouts", "breaks", "distinct_words", "distinct_runs", "distinct_lines")

#: Characters counted for a feature, as a share of all bytes.
CHARACTERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "symbols": b"#$%&*+/<=>@[]\\^_`{|}~",
    "shouts": b"!",
    "breaks": b"\n",
}


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of distinct values in each text; 1 without values."""
    n = np.diff(first)
    text = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    # The text's number takes the place of the hash's highest bits.
    keys = np.unique((hashes >> np.uint64(24)) | (text << np.uint64(40)))
    return np.where(n > 0, np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(n)) / np.maximum(n, 1), 1.0)


def features(texts: pa.Array, hasher: Hasher) -> np.ndarray:
    """One row of FEATURES for each text."""
    words = Words(texts)
    size = np.maximum(np.diff(words.at), 1)
    shares = []
    for characters in CHARACTERS.values():
        marked = np.zeros(256, bool)
        marked[np.frombuffer(characters, np.uint8)] = True
        shares.append(np.diff(np.concatenate([[0], np.cumsum(marked[words.flat])])[words.at]) / size)
    line = np.ones(256, bool)
    line[10] = False
    lines, n = Words(texts, line), np.diff(words.first)
    runs, first_run = hasher.shingles(words, 3)
    return np.stack([
        np.log1p(n), np.diff(words.at) / np.maximum(n, 1), *shares,
        _distinct(hasher.words(words), words.first), _distinct(runs, first_run), _distinct(hasher.words(lines), lines.first),
    ], axis=1)


@dataclass
class AdditiveModel:
    """edges: bin limits by feature; single: a table by feature; pairs: a table by (feature, feature)."""

    edges: list[np.ndarray]
    bias: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        b = self.bins(x)
        z = self.bias + sum(t[b[f]] for f, t in enumerate(self.single)) + sum(t[b[f], b[g]] for (f, g), t in self.pairs.items())
        return 1 / (1 + np.exp(-z))


def _split(slope: np.ndarray, weight: np.ndarray, ridge: float = 2.0) -> tuple[float, int]:
    """Gain and place of the best cut of bins along the first axis, given sums by bin."""
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = s**2 / (w + ridge) + (slope.sum() - s) ** 2 / (weight.sum() - w + ridge)
    best = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[best]) if len(gain) else 0.0), best + 1


def _leaf(slope: np.ndarray, weight: np.ndarray, ridge: float = 2.0) -> float:
    return float(-slope.sum() / (weight.sum() + ridge))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A table of leaf values: bins cut in two, and each part again, depth times."""
    if not depth or len(slope) < 2:
        return np.full(len(slope), _leaf(slope, weight))
    _, cut = _split(slope, weight)
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and table of a tree that cuts one feature, then each part by the other."""
    best, table = -1.0, slope
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        _, cut = _split(s.sum(axis=1), w.sum(axis=1))
        out, gain = np.empty_like(s), 0.0
        for part in (slice(0, cut), slice(cut, None)):
            inner, at = _split(s[part].sum(axis=0), w[part].sum(axis=0))
            gain += inner
            out[part, :at], out[part, at:] = _leaf(s[part, :at], w[part, :at]), _leaf(s[part, at:], w[part, at:])
        if gain > best:
            best, table = gain, out.T if turned else out
    return best, table


def fit(x: np.ndarray, label: np.ndarray, bins: int = 32, rounds: int = 150, most_pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables by cyclic boosting: each round takes one small step for every feature, or every pair."""
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, bins) / bins)) if len(x) else np.empty(0) for f in range(width)]
    share = np.clip(label.mean() if len(x) else 0.5, 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if not len(x):
        return model
    b, z = model.bins(x), np.full(len(x), model.bias)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-z))
        return np.bincount(place, chance - label, size), np.bincount(place, chance * (1 - chance), size)

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            step = rate * _tree(*sums(b[f], len(table)), depth=2)
            table += step
            z += step[b[f]]
    found = []
    for f, g in combinations(range(width), 2):
        shape = (len(model.single[f]), len(model.single[g]))
        slope, weight = (s.reshape(shape) for s in sums(b[f] * shape[1] + b[g], shape[0] * shape[1]))
        found.append((_pair_tree(slope, weight)[0], f, g, shape))
    chosen = sorted(found, reverse=True)[:most_pairs]
    model.pairs = {(f, g): np.zeros(shape) for _, f, g, shape in chosen}
    for _ in range(rounds):
        for (f, g), table in model.pairs.items():
            slope, weight = (s.reshape(table.shape) for s in sums(b[f] * table.shape[1] + b[g], table.size))
            step = rate * _pair_tree(slope, weight)[1]
            table += step
            z += step[b[f], b[g]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 24_000) -> AdditiveModel:
    """Fit on about sample_rows labelled documents; only their features reach the driver.

    labels: doc_id, quality. Without labelled rows every text gets the score 0.5.
    """

    def extract(batches):
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                rows = features(chunk.column("text"), hasher)
                yield pa.record_batch({"label": chunk.column("label"), "x": pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))})

    sample = labelled_sample(docs, labels, "quality", sample_rows).mapInArrow(extract, "label int, x array<double>").toArrow()
    x = sample.column("x").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(x, sample.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null texts are scored as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "score": model.score(features(chunk.column("text"), hasher))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
