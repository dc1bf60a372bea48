"""Words, terms and word shingles of whole Arrow batches as numpy arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D. Everything is
computed for all texts of a chunk at once; a chunk holds whole texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_STEP = 0xD6E8FEB86659FD93


def chunks(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about max_bytes of text, one row at least."""
    sizes = text_bytes(batch.column(column))[1]
    part = np.cumsum(np.diff(sizes)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """Where the words of a chunk of texts lie.

    begin and end (in bytes) and text (the row) of each word; first: the first word of each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray | None = None):
        """word_bytes: whether each of the 256 bytes belongs to a word; without it, all but white space."""
        self.flat, self.at = text_bytes(texts)
        inside = np.zeros(len(self.flat) + 2, np.int8)
        inside[1:-1] = (self.flat != 32) & ((self.flat < 9) | (self.flat > 13)) if word_bytes is None else word_bytes[self.flat]
        # A word also ends where its text does: mark words that run on into the next text.
        edges = np.diff(inside)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        joints = self.at[1:-1]
        joints = np.unique(joints[(joints > 0) & (joints < len(self.flat))])
        joints = joints[(inside[joints] == 1) & (inside[joints + 1] == 1)]
        self.begin = np.sort(np.concatenate([begin, joints]))
        self.end = np.sort(np.concatenate([end, joints]))
        self.first = np.searchsorted(self.begin, self.at)
        self.text = np.repeat(np.arange(len(self.at) - 1), np.diff(self.first))

    def strings(self, place: np.ndarray) -> pa.Array:
        """The words at these places as text."""
        begin, size = self.begin[place], (self.end - self.begin)[place]
        at = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        flat = self.flat[np.repeat(begin - at[:-1], size) + np.arange(at[-1])]
        return pa.LargeStringArray.from_buffers(len(place), pa.py_buffer(at), pa.py_buffer(flat)).cast(pa.string())


class Hasher:
    """64-bit hashes of byte ranges, from running sums of a polynomial in the bytes."""

    def __init__(self, seed: int = 7):
        self.table = np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.power = self.inverse = np.ones(1, np.uint64)

    def sums(self, flat: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(flat):
            steps = np.full(len(flat) + 1, _STEP, np.uint64)
            steps[0] = 1
            self.power = np.multiply.accumulate(steps)
            steps[1:] = pow(_STEP, -1, 2**64)
            self.inverse = np.multiply.accumulate(steps)
        out = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(self.table[flat] * self.power[: len(flat)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[begin]) * self.inverse[begin])

    def words(self, words: Words) -> np.ndarray:
        return self.ranges(self.sums(words.flat), words.begin, words.end)

    def shingles(self, words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `width` words, and where each text's runs begin.

        A text of fewer words has one run, all its words; a text without words has none.
        """
        hashes, n = self.words(words), len(words.text)
        left = words.first[1:][words.text] - np.arange(n)  # words of the text from here on
        total = np.zeros(n, np.uint64)
        for k in range(min(width, n)):
            factor = np.uint64(pow(_STEP, k + 2, 2**64))
            total[: n - k] += np.where(left[: n - k] > k, hashes[k:], np.uint64(0)) * factor
        whole = (left >= width) | (np.arange(n) == words.first[:-1][words.text])
        count = np.bincount(words.text[whole], minlength=len(words.at) - 1)
        return mix(total[whole]), np.concatenate([[0], np.cumsum(count)])
