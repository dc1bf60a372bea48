"""Bottom-k sketches of the word shingles of documents.

A sketch holds the k smallest 48-bit hashes of a text's distinct shingles (runs of
five words), in order. Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct shingles. Up to
k shingles all of these are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.words import Hasher, Words, chunks

WIDTH, KEEP, HASH_BITS = 5, 256, 48


def sketch_texts(texts: pa.Array, hasher: Hasher, keep: int = KEEP, width: int = WIDTH) -> list[np.ndarray]:
    """The sketch of each text; one without words has an empty sketch."""
    hashes, first = hasher.shingles(Words(texts), width)
    hashes = hashes >> np.uint64(64 - HASH_BITS)
    return [np.unique(hashes[a:b])[:keep] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def merge(a: np.ndarray, b: np.ndarray, keep: int = KEEP) -> np.ndarray:
    """The sketch of two texts taken together."""
    return np.union1d(a, b)[:keep]


def resemblance(a: np.ndarray, b: np.ndarray, keep: int = KEEP) -> float:
    """Estimated share of all distinct shingles that both have; 1 for two empty sketches."""
    both = np.sort(np.concatenate([a, b]))
    twice = np.concatenate([both[1:] == both[:-1], [False]])
    distinct = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))[:keep] if len(both) else both
    return float(twice[distinct.astype(np.int64)].mean()) if len(distinct) else 1.0


def distinct_shingles(a: np.ndarray, keep: int = KEEP) -> float:
    """Estimated number of distinct shingles: exact below keep, else from how dense the smallest hashes lie."""
    return float(len(a)) if len(a) < keep else (keep - 1) * 2.0**HASH_BITS / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, keep: int = KEEP) -> float:
    """Estimated share of the first text's distinct shingles that the second has too."""
    shared = resemblance(a, b, keep) * distinct_shingles(merge(a, b, keep), keep)
    return min(1.0, shared / distinct_shingles(a, keep)) if len(a) else 1.0


def to_string(sketch: np.ndarray) -> str:
    """Eight characters of base 64 for each hash."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def fingerprint(docs: DataFrame, keep: int = KEEP, width: int = WIDTH) -> DataFrame:
    """doc_id, sketch (array of long) for every row; empty for null texts and texts without words."""

    def sketch(batches):
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                sketches = sketch_texts(chunk.column("text"), hasher, keep, width)
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "sketch": pa.array([x.astype(np.int64) for x in sketches], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, sketch array<long>")


def merge_fingerprints(sketches: DataFrame, by: str, keep: int = KEEP) -> DataFrame:
    """One sketch for all rows of each value of column `by`.

    Repeated hashes meet before the shuffle, and no more than `keep` rows of a value
    leave a task, so that a value may hold most of the rows.
    """
    hashes = sketches.select(by, F.explode("sketch").alias("hash")).distinct()
    least = hashes.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy("hash"))).where(F.col("place") <= keep)
    return least.groupBy(by).agg(F.array_sort(F.collect_list("hash")).alias("sketch"))


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _dealt_in_order(docs: DataFrame) -> DataFrame:
    """Rows in runs of consecutive ids, each followed by the first row of the next run (tail).

    Every text is shuffled once; only the rows at which a run begins are sent twice.
    """
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text")
    found = ids.agg(F.min("id"), F.percentile_approx("id", [i / runs for i in range(1, runs)], 50 * runs)).first()
    bounds = np.unique(np.array([found[0], *(found[1] or [])] if found[0] is not None else [0], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids):
        own = np.searchsorted(bounds, ids.to_numpy(), side="right") - 1
        first = bounds[own] == ids.to_numpy()
        # A negative value marks the copy that ends the run before.
        return pd.Series([[a, -1 - (a - 1) % len(bounds)] if b else [a] for a, b in zip(own.tolist(), first.tolist(), strict=True)])

    dealt = ids.select("id", "text", F.explode(places("id")).alias("place"))
    dealt = dealt.select("id", "text", (F.col("place") < 0).alias("tail"), F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("run"))
    return dealt.repartition(runs // 4, "run").sortWithinPartitions("run", "tail", "id", "text")


def compare_with_edits(docs: DataFrame, keep: int = KEEP) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near they are.

    The edit replaces the last half of the text's code points (rounded down) by the
    first as many of the next document in order of doc_id; the first follows the last.
    Rows of the same id are ordered by text, null ids come first, null texts are empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, carried = Hasher(), None
        for batch in batches:
            for chunk in chunks(batch, "text"):
                rows = pa.Table.from_batches([chunk] if carried is None else [carried, chunk]).combine_chunks()
                carried = rows.slice(rows.num_rows - 1).to_batches()[0]
                texts = [x or "" for x in rows.column("text").to_pylist()]
                own = [i for i, tail in enumerate(rows.column("tail").to_pylist()[:-1]) if not tail]
                if not own:
                    continue
                edited = []
                for i in own:
                    half = len(texts[i]) // 2
                    edited.append(texts[i][: len(texts[i]) - half] + texts[i + 1][:half])
                sketches = sketch_texts(pa.array(texts, pa.large_string()), hasher, keep)
                others = sketch_texts(pa.array(edited, pa.large_string()), hasher, keep)
                ids = rows.column("id").to_numpy()[own]
                yield pa.record_batch({
                    "doc_id": pa.array(ids, mask=ids == -(2**63)),
                    "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": [to_string(sketches[i]) for i in own],
                    "edited_fingerprint": [to_string(x) for x in others],
                    "near_edited": [resemblance(sketches[i], x, keep) for i, x in zip(own, others, strict=True)],
                    "near_next": [resemblance(sketches[i], sketches[i + 1], keep) for i in own],
                })

    return _dealt_in_order(docs).mapInArrow(compare, COMPARED)
