"""Pack tokenized documents into as few sequences as possible: best fit, level by level.

Groups of documents are packed apart, each piece into the sequence that it fills best.
Sequences that are nearly full are done. The others go on as items of their own: a few
groups are put together, and whole sequences are packed into each other in the same way,
until one group is left or merging no longer saves a sequence worth speaking of.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridewise.llm.packing import visible_bytes
from stridewise.llm.words import Hasher, Words, chunks
from stridewise.session import work_dir

PIECES = "doc_id long, piece int, start long, tokens array<int>, sequence_id long, offset long, filled int"

#: Words, and ids of words, that a Python process remembers (under 100 MB).
REMEMBERED = 5_000_000


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """The ids of single words, as the tokenizer's file gives them.

    Words in Latin script are cut here and their bytes joined by `tiktoken`, all words in one call.
    A part's last byte and its end mark are one symbol there: the byte 0 stands for the mark, and
    a line break between the words for itself. All other words go to the tokenizer itself.
    """

    CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
    OTHER = re.compile(r"[^\x01-\u024f]|<\|")
    END = "\0"

    def __init__(self, spec: str):
        self.tokenizer, content, byte = Tokenizer.from_str(spec), json.loads(spec), visible_bytes()
        special = {x["content"] for x in content["added_tokens"]}
        ranks = {}
        for token, i in content["model"]["vocab"].items():
            if token not in special:
                word, end, _ = token.partition("</w>")
                ranks[bytes(map(byte.__getitem__, word)) + (self.END.encode() if end else b"")] = i
        self.line_break = ranks[b"\n" + self.END.encode()]
        self.join = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and their number in each word."""
        others = [i for i, word in enumerate(words) if self.OTHER.search(word)]
        latin = words.copy()
        for i in others:
            latin[i] = ""
        parts = self.CUT.findall(unicodedata.normalize("NFC", "\n".join([*latin, ""])).lower())
        ids = self.join.encode_to_numpy(self.END.join([*parts, ""])).astype(np.int32)
        breaks = np.flatnonzero(ids == self.line_break)
        ids, sizes = np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1
        if others:
            found = [self.tokenizer.encode(words[i], add_special_tokens=False).ids for i in others]
            at, count = (np.cumsum(sizes) - sizes)[others], [len(x) for x in found]
            ids = np.insert(ids, np.repeat(at, count), np.fromiter(chain.from_iterable(found), np.int32))
            sizes[others] = count
        return ids, sizes


class WordIds:
    """Token ids of texts under a tokenizer that drops blanks, and so treats each word alone.

    Each different word is encoded once and its ids are remembered by its hash.
    """

    def __init__(self, spec: str):
        self.encoder, self.hasher = WordEncoder(spec), Hasher()
        self._forget()

    def _forget(self) -> None:
        # The hashes in ascending order, and the number of the word of each.
        self.hashes, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.at = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _numbers(self, words: Words) -> np.ndarray:
        """The number of each word among those remembered."""
        different, place, which = np.unique(self.hasher.words(words), return_index=True, return_inverse=True)
        if max(len(self.number) + len(different), len(self.ids)) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, different)
        missing = np.append(self.hashes, ~different[-1:])[at] != different
        if missing.any():
            ids, sizes = self.encoder(words.strings(place[missing]).to_pylist())
            self.hashes = np.insert(self.hashes, at[missing], different[missing])
            self.number = np.insert(self.number, at[missing], len(self.at) - 1 + np.arange(len(sizes)))
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
            at += np.cumsum(missing) - missing
        return self.number[at][which]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, end_id after each, and their number in each text."""
        words = Words(texts)
        number = self._numbers(words) if len(words.text) else np.empty(0, np.int64)
        size = self.at[number + 1] - self.at[number]
        before = np.cumsum(size) - size
        place = np.arange(size.sum())
        out = np.full(len(place) + len(texts), end_id, np.int32)
        out[place + np.repeat(words.text, size)] = self.ids[place + np.repeat(self.at[number] - before, size)]
        return out, np.bincount(words.text, size, len(texts)).astype(np.int64) + 1


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """Loaded once in a Python process: later tasks in it know the words of earlier ones."""
    return WordIds(spec)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, tokens: the ids of every text and end_id, cut only where they exceed the capacity."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(spec.value)
        for batch in batches:
            for chunk in chunks(batch, "text"):
                ids, sizes = known.encode(chunk.column("text"), end_id)
                count = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(capacity, sizes[row] - piece * capacity)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(ids))
                yield pa.record_batch({"doc_id": chunk.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": piece * capacity, "tokens": lists})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, tokens array<int>")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, each into the bin that it leaves the least room in."""
    bins, count = np.empty(len(sizes), np.int64), 0
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            at, room, count = count, capacity, count + 1
        bins[item] = at
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _merge(group: int, level: int, capacity: int, table: pa.Table) -> pa.Table:
    """Pack the sequences of one group into each other. Pieces keep their order within a sequence."""
    own, first, item = np.unique(table.column("sequence_id").to_numpy(), return_index=True, return_inverse=True)
    sizes = table.column("filled").to_numpy()[first].astype(np.int64)
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    new = np.append(True, np.diff(bins[order]) != 0)[: len(order)]
    shift = np.empty(len(own), np.int64)
    shift[order] = before - np.maximum.accumulate(np.where(new, before, 0))
    filled = np.bincount(bins, sizes).astype(np.int32)
    changed = {
        "sequence_id": (np.int64(group) << 36) + (np.int64(level) << 30) + bins[item],
        "offset": table.column("offset").to_numpy() + shift[item],
        "filled": filled[bins[item]],
    }
    return pa.table({c: changed.get(c, table.column(c)) for c in table.column_names if c != "group"})


def pack_best_fit(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, group_items: int = 4096, nearly_full: float = 0.998, worthwhile: float = 0.01
) -> DataFrame:
    """Pieces of all documents and their places: doc_id, piece, start, tokens, sequence_id, offset, filled.

    Only documents longer than `capacity` tokens are cut. filled: tokens in the sequence.
    group_items: pieces, and later sequences, that one task packs at a time. Sequences filled
    to `nearly_full` are left as they are; merging ends when a level saves less than the part
    `worthwhile` of those that took part. Null texts are empty and have one token; repeated
    rows are packed each. Every level is written under the session's checkpoint folder.
    """
    spark, folder, level = docs.sparkSession, work_dir(docs.sparkSession, "best-fit"), 0
    alone = cut_documents(docs, tokenizer_file, capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.size("tokens").alias("filled")
    )

    def written(pieces: DataFrame) -> DataFrame:
        pieces.withColumn("done", F.col("filled") >= int(nearly_full * capacity)).write.partitionBy("done").parquet(f"{folder}/{level}")
        return spark.read.schema(f"{PIECES}, done boolean").parquet(f"{folder}/{level}")

    now = written(alone)
    done, left = now.where("done").drop("done"), now.where("not done").drop("done")

    def merging(level: int) -> Callable[[tuple, pa.Table], pa.Table]:
        return lambda key, table: _merge(key[0].as_py(), level, capacity, table)

    sequences = left.count()
    while sequences:
        groups, level = max(1, round(sequences / group_items)), level + 1
        dealt = left.withColumn("group", F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups)))
        now = written(dealt.groupBy("group").applyInArrow(merging(level), PIECES))
        done, left = done.union(now.where("done").drop("done")), now.where("not done").drop("done")
        after = left.where("offset = 0").count()
        finished = now.where("done and offset = 0").count()
        if groups == 1 or sequences - after - finished < worthwhile * sequences:
            return done.union(left)
        sequences = after
    return done
