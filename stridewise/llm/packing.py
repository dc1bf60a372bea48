"""Pack tokenized documents into training sequences with little padding.

Documents are dealt into random groups that are packed apart, so that no step sees
the whole corpus. In a group every document is cut into whole sequences and a rest;
the rests are packed by first fit, longest first, over a tournament tree of what is
free in each sequence.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.words import chunks

#: How the byte-level tokenizer cuts texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, tokens array<int>, doc_tokens long, sequence_id long, offset long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones are themselves, the others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def load_tokenizer(text: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from the contents of its JSON file.

    Its ids are in order of its merges, so that they serve as ranks. Special tokens
    in a text keep their own id.
    """
    spec = json.loads(text)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    byte = visible_bytes()
    ranks = {bytes(map(byte.__getitem__, word)): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """doc_id, tokens: the ids of every text, then end_id; a null text is empty.

    The tokenizer's file is small and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec.value)
        for batch in batches:
            for chunk in chunks(batch, "text"):
                ids = [tokenizer.encode_to_numpy(x or "", allowed_special="all") for x in chunk.column("text").to_pylist()]
                at = np.concatenate([[0], np.cumsum([len(x) + 1 for x in ids])]).astype(np.int32)
                flat = np.full(at[-1], end_id, np.int32)
                for a, x in zip(at.tolist(), ids, strict=False):
                    flat[a : a + len(x)] = x
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "tokens": pa.ListArray.from_arrays(pa.array(at), pa.array(flat))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the first bin with room.

    tree[1] is the most free room of all bins, and each node has the larger of its
    two children; an item follows it down to the first bin that can take it.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree, bins = [capacity] * (2 * leaves), np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        need, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < need:
                node += 1
        bins[item] = node - leaves
        tree[node] -= need
        while node > 1:
            node //= 2
            best = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best
    return bins


def plan_group(lengths: np.ndarray, capacity: int, well_filled: float = 0.98) -> list[tuple[int, int, int, int, int]]:
    """Cuts of one group: (document, start, length, sequence, offset), sequences from 0 on.

    Sequences that first fit leaves less than well_filled are laid end to end and cut
    anew. What then remains of the last is cut at powers of two, which need no padding.
    """
    whole, rest = np.divmod(lengths, capacity)
    cuts, sequence = [], 0
    for doc in np.flatnonzero(whole).tolist():
        for k in range(int(whole[doc])):
            cuts.append((doc, k * capacity, capacity, sequence, 0))
            sequence += 1
    short = np.flatnonzero(rest)
    bins = first_fit_decreasing(rest[short], capacity)
    filled = np.bincount(bins, rest[short]) if len(short) else np.empty(0)
    loose = []
    for i in np.argsort(bins, kind="stable").tolist():
        doc, b = int(short[i]), int(bins[i])
        piece = (doc, int(whole[doc]) * capacity, int(rest[doc]))
        if filled[b] < well_filled * capacity:
            loose.append(piece)
            continue
        same = cuts and cuts[-1][3] == sequence + b
        cuts.append((*piece, sequence + b, cuts[-1][4] + cuts[-1][2] if same else 0))
    sequence += len(filled)
    left = sum(n for *_, n in loose)
    room = offset = 0
    for doc, start, length in loose:
        while length:
            if not room:
                room, offset, sequence = capacity if left >= capacity else 1 << (left.bit_length() - 1), 0, sequence + 1
            take = min(length, room)
            cuts.append((doc, start, take, sequence, offset))
            start, length, room, offset, left = start + take, length - take, room - take, offset + take, left - take
    return cuts


def pack(tokenized: DataFrame, groups: int, capacity: int = 2048, seed: int = 5) -> DataFrame:
    """Pieces of documents and their places in sequences of at most `capacity` tokens.

    tokenized: doc_id, tokens. Returns doc_id, start, tokens, doc_tokens (of the whole
    document), sequence_id, offset. Every token lies in one piece. Short sequences,
    fewer than twelve in each of the groups, have a power of two as length. Repeated
    rows are packed each; null or empty token lists have no piece.
    """

    def place(key: tuple, table: pa.Table) -> pa.Table:
        lists = table.column("tokens").combine_chunks()
        at, flat = lists.offsets.to_numpy(), lists.values
        cuts = np.array(plan_group(np.diff(at), capacity), np.int64).reshape(-1, 5)
        doc, start, length, sequence, offset = cuts.T
        index = np.repeat(at[doc] + start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), flat.take(pa.array(index)))
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(doc)),
            "start": start,
            "tokens": pieces,
            "doc_tokens": np.diff(at).astype(np.int64)[doc],
            "sequence_id": (np.int64(key[0].as_py()) << 32) + sequence,
            "offset": offset,
        })

    group = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))
    return tokenized.where(F.size("tokens") > 0).withColumn("group", group).groupBy("group").applyInArrow(place, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, group_docs: int = 2000) -> DataFrame:
    """Tokenize and pack all documents, in random groups of about group_docs at any size of the corpus."""
    groups = max(1, round(docs.count() / group_docs))
    return pack(tokenize(docs, tokenizer_file), groups, capacity)
