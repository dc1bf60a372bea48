"""Find secrets in texts: fixed patterns, and character strings that look random.

Two Markov models of adjacent characters are learned, one from values that the
patterns mark as secrets, one from ordinary words and identifiers. A long run of
token characters is a secret if the first model explains it far better.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.words import chunks, text_bytes

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
#: Every match of ASSIGN holds one of these in lower case.
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
LEAST_ASSIGNED = 6

#: Spans are ordered by start, then as here.
KINDS = ("assign", "access", "hex", "random")

#: Token characters; a run of at least LEAST_RUN of them is judged by the models.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
LEAST_RUN = 16

SPANS = "array<struct<kind:string,start:long,end:long>>"


def _codes() -> np.ndarray:
    """Place of each byte in the alphabet, from 1; 0 for other bytes."""
    codes = np.zeros(256, np.int64)
    codes[np.frombuffer(ALPHABET, np.uint8)] = np.arange(1, len(ALPHABET) + 1)
    return codes


def _runs(flat: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of token characters that have at least `least` bytes and lie in one text."""
    inside = np.zeros(len(flat) + 2, np.int8)
    inside[1:-1] = (_codes() > 0)[flat]
    edges = np.diff(inside)
    joints = at[1:-1]
    joints = np.unique(joints[(joints > 0) & (joints < len(flat))])
    joints = joints[(inside[joints] == 1) & (inside[joints + 1] == 1)]
    begin = np.sort(np.concatenate([np.flatnonzero(edges == 1), joints]))
    end = np.sort(np.concatenate([np.flatnonzero(edges == -1), joints]))
    long = end - begin >= least
    return begin[long], end[long]


def _pattern_spans(flat: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of the chunk. begin, end: its runs of LEAST_RUN token characters or more."""
    data, found = flat.tobytes(), []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        text = data[a:b]
        lower = text.lower()
        if any(hint in lower for hint in ASSIGN_HINTS):
            found += [(a + m.start(), 0, a + m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    # Keys and hex strings have no characters but token characters, so they lie inside such runs.
    is_digit = np.zeros(len(flat) + 1, np.int64)
    np.cumsum((flat >= 48) & (flat <= 57), out=is_digit[1:])
    for a, b, digits in zip(begin.tolist(), end.tolist(), (is_digit[end] - is_digit[begin]).tolist(), strict=True):
        run = data[a:b]
        if digits or b - a >= 20:
            found += [(a + m.start(), 1, a + m.end()) for m in ACCESS.finditer(run)]
            found += [(a + m.start(), 2, a + m.end()) for m in HEX.finditer(run)]
    return found


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of adjacent characters, apart for secrets that the patterns find and for all other runs."""
    codes, width = _codes(), len(ALPHABET) + 1
    counts = np.zeros((2, width * width), np.int64)
    for batch in batches:
        for chunk in chunks(batch, "text"):
            flat, at = text_bytes(chunk.column("text"))
            begin, end = _runs(flat, at, 1)
            long = end - begin >= LEAST_RUN
            secret = np.zeros(len(flat) + 1, np.int64)
            for a, kind, b in _pattern_spans(flat, at, begin[long], end[long]):
                secret[b - len(ASSIGN.fullmatch(flat[a:b].tobytes())[2]) if kind == 0 else a] += 1
                secret[b] -= 1
            marked = np.cumsum(secret)[:-1] > 0
            code = codes[flat]
            before = np.concatenate([[0], code[:-1]])
            before[np.minimum(begin, len(flat) - 1)] = 0
            pair, real = before * width + code, code > 0
            counts[0] += np.bincount(pair[real & ~marked], minlength=width * width)
            counts[1] += np.bincount(pair[real & marked], minlength=width * width)
    group, pair = np.nonzero(counts)
    yield pa.record_batch({"secret": pa.array(group, pa.int32()), "pair": pa.array(pair, pa.int32()), "n": counts[group, pair]})


def learn_models(docs: DataFrame, sample_rows: int = 20_000, seed: int = 3) -> np.ndarray:
    """Log-likelihood ratios of a character after another, secret against ordinary.

    Learned from about sample_rows documents, drawn by a hash of doc_id. Uniform
    pseudo-counts stand for random strings, so that a corpus without secrets works.
    """
    total = max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(min(1, sample_rows / total) * (1 << 20)))
    width = len(ALPHABET) + 1
    counts = np.full((2, width, width), 0.5)
    counts[1] = 20.0
    pairs = chosen.select("text").mapInArrow(_count_pairs, "secret int, pair int, n long")
    for row in pairs.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect():  # one row per pair of characters
        counts[row["secret"]][divmod(row["pair"], width)] += row["n"]
    chance = counts[:, :, 1:] / counts[:, :, 1:].sum(axis=2, keepdims=True)
    ratio = np.zeros((width, width))
    ratio[:, 1:] = np.log(chance[1] / chance[0])
    return ratio


def _outside(flat: np.ndarray, begin: np.ndarray, end: np.ndarray, found: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The runs without what other spans cover; what remains of a run counts if it is long enough, from its first letter or digit on."""
    taken = np.zeros(len(flat) + 1, np.int64)
    for a, _, b in found:
        taken[a] += 1
        taken[b] -= 1
    taken = np.cumsum(taken)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(taken)])
    touched = before[end] != before[begin]
    rest = []
    for a, b in zip(begin[touched].tolist(), end[touched].tolist(), strict=True):
        edges = a + np.flatnonzero(np.diff(np.concatenate([[True], taken[a:b], [True]])))
        for start, stop in edges.reshape(-1, 2).tolist():
            while start < stop and flat[start] in b"+/_.=-":
                start += 1
            if stop - start >= LEAST_RUN:
                rest.append((start, stop))
    more = np.array(rest, np.int64).reshape(-1, 2)
    return np.concatenate([begin[~touched], more[:, 0]]), np.concatenate([end[~touched], more[:, 1]])


def find_spans(texts: pa.Array, ratio: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, kind, begin and end (bytes from the start of its text) of every span, ordered by text, start and kind."""
    flat, at = text_bytes(texts)
    begin, end = _runs(flat, at, LEAST_RUN)
    found = _pattern_spans(flat, at, begin, end)
    if len(begin):
        begin, end = _outside(flat, begin, end, found)
        code = _codes()[flat]
        before = np.concatenate([[0], code[:-1]])
        before[begin] = 0
        upto = np.concatenate([[0.0], np.cumsum(ratio[before, code])])
        likely = upto[end] - upto[begin] >= threshold
        found += [(a, 3, b) for a, b in zip(begin[likely].tolist(), end[likely].tolist(), strict=True)]
    start, kind, stop = np.array(sorted(found), np.int64).reshape(-1, 3).T
    text = np.searchsorted(at, start, side="right") - 1
    return text, kind, start - at[text], stop - at[text]


def scan_secrets(docs: DataFrame, ratio: np.ndarray | None = None, threshold: float = 12.0) -> DataFrame:
    """Spans of secrets in every text: doc_id, spans (kind, start, end in code points, end exclusive).

    Kinds: assign (a value assigned to a password-like name), access (a cloud access
    key), hex (a long hexadecimal string), random (a run of token characters, less what
    other kinds cover, whose log-likelihood ratio reaches the threshold).
    Null and empty texts have no spans; each repeated row gets its own result.
    """
    ratio = learn_models(docs) if ratio is None else ratio
    kinds = pa.array(KINDS)

    def scan(batches):
        for batch in batches:
            for chunk in chunks(batch, "text"):
                text, kind, start, end = find_spans(chunk.column("text"), ratio, threshold)
                flat, at = text_bytes(chunk.column("text"))
                points = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
                start, end = (points[at[text] + x] - points[at[text]] for x in (start, end))
                spans = pa.StructArray.from_arrays([kinds.take(pa.array(kind)), pa.array(start), pa.array(end)], ["kind", "start", "end"])
                first = np.searchsorted(text, np.arange(chunk.num_rows + 1)).astype(np.int32)
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "spans": pa.ListArray.from_arrays(pa.array(first), spans)})

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, ratio: np.ndarray | None = None, threshold: float = 12.0, mark: str = "[secret]") -> DataFrame:
    """The documents with every span of scan_secrets replaced by a mark; overlapping spans get one mark.

    All rows and columns stay; null texts stay null.
    """
    ratio = learn_models(docs) if ratio is None else ratio
    place, schema = docs.columns.index("text"), docs.schema

    def redact(batches):
        for batch in batches:
            for chunk in chunks(batch, "text"):
                text, _, start, end = find_spans(chunk.column("text"), ratio, threshold)
                if not len(text):
                    yield chunk
                    continue
                values = chunk.column("text").to_pylist()
                for i in np.unique(text).tolist():
                    data, parts, done = values[i].encode(), [], 0
                    for a, b in zip(start[text == i].tolist(), end[text == i].tolist(), strict=True):
                        if a >= done:
                            parts += [data[done:a], mark.encode()]
                        done = max(done, b)
                    values[i] = b"".join([*parts, data[done:]]).decode()
                yield chunk.set_column(place, chunk.schema.field(place), pa.array(values, chunk.schema.field(place).type))

    return docs.mapInArrow(redact, schema)
