"""Remove long byte strings that occurred before, by sorting suffixes across the cluster.

Only some suffixes are sorted. In every window of 100 bytes the place whose next bytes
have the least hash is its anchor; equal windows have their anchor at the same distance.
So all repeats show at anchors, and anchors whose first bytes occur once need no sorting.

Each task sorts its suffixes and sends them as front-coded runs: how many bytes a suffix
shares with the one before, and the rest. A range of suffixes is merged by a tree of
losers that remembers shared lengths and compares only bytes not compared before. The
merged order has the shared lengths between neighbours, and with them all windows that are equal.
Strings that one run has several times are settled in the run; only the earliest is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.frames import grouped
from stridewise.llm.words import Hasher, chunks, mix, text_bytes

#: Bytes of an anchor that are hashed. Longer is rarer by chance, shorter gives fewer anchors.
HEAD = 32


def window_anchors(flat: np.ndarray, at: np.ndarray, hasher: Hasher, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows that lie in one text: place, hash of its head, first and last window start it serves.

    flat, at: the bytes of all texts and where each begins.
    """
    if len(flat) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    sums, begin = hasher.sums(flat), np.arange(len(flat) - HEAD + 1)
    heads = hasher.ranges(sums, begin, begin + HEAD)
    # The place goes into the low bits, so that the least value also says where it is; ties go to the first.
    low, span, done = np.uint64((1 << 32) - 1), length - HEAD + 1, 1
    least = (heads & ~low) | begin.astype(np.uint64)
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    size = np.diff(at)
    text = np.repeat(np.arange(len(size)), size)
    start = np.flatnonzero(text[: len(least)] == text[length - 1 :])
    place = (least[start] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)])[: len(place)])
    last = np.concatenate([first[1:], [len(place)]])[: len(first)] - 1
    return place[first], heads[place[first]], start[first], start[last]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first `known` bytes."""
    most = min(len(a), len(b))
    if a[known:most] == b[known:most]:
        return most
    low = known
    while most - low > 1:
        middle = (low + most) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            most = middle
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Of each string in a sorted run, how many bytes it shares with the one before, and its other bytes."""
    shared = [0, *(shared_prefix(a, b, 0) for a, b in zip(strings, strings[1:], strict=False))][: len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded sorted runs: (run, bytes shared with the string before, string), in order.

    Every player of the tree knows how much it shares with the last winner. Of two players
    the one that shares more is smaller, unseen; only equal ones are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    strings: list[bytes | None] = [None] * size
    shared, place = [0] * size, [0] * size

    def advance(run: int) -> None:
        if run < len(runs) and place[run] < len(runs[run][0]):
            # A run's next string shares with its last one, which has just won, what the run says.
            shared[run], rest = runs[run][0][place[run]], runs[run][1][place[run]]
            strings[run] = (strings[run] or b"")[: shared[run]] + rest
            place[run] += 1
        else:
            strings[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        same = shared_prefix(x, y, shared[a])
        if x[same : same + 1] < y[same : same + 1] or (x == y and a < b):
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    losers = [0] * size

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    for run in range(size):
        advance(run)
    winner = build(1)
    while strings[winner] is not None:
        yield winner, shared[winner], strings[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, before: list[bytes], first: np.ndarray, last: np.ndarray, order: tuple[np.ndarray, ...], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows that occurred earlier: their anchors, and how far before these they begin.

    shared: bytes in common with the anchor before, in sorted order; before: the bytes that
    precede each anchor, nearest first; first, last: how far before the anchor its first and
    last window begin; order: where anchors stand in the corpus, most telling value last.
    Windows that begin d bytes before their anchors are equal if the anchors share the next
    length - d bytes, and the d bytes before.
    """
    anchors, depths, left = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.zeros(len(shared), np.int64)
    rank, by = np.zeros(len(shared), np.int64), np.lexsort(order)
    # The same row given twice is not a repeat of itself: both get one rank.
    rank[by] = np.cumsum(np.concatenate([[0], np.any([o[by][1:] != o[by][:-1] for o in order], axis=0)]))[: len(by)]
    left = left.astype(np.uint64)
    data, at = np.frombuffer(b"".join(before), np.uint8), np.concatenate([[0], np.cumsum([len(b) for b in before])]).astype(np.int64)
    for d in range(int(first.max(initial=-1)) + 1):
        if d:
            # A 64-bit hash of the d preceding bytes: the hash so far and one more byte.
            near = np.full(len(left), 256, np.uint64)
            has = np.diff(at) >= d
            near[has] = data[at[:-1][has] + d - 1]
            left = mix(left + near + np.uint64(1))
        here = np.flatnonzero((first >= d) & (last <= d))
        if len(here) < 2:
            continue
        group = np.cumsum(shared < length - d)[here]
        same = mix(left[here] ^ mix(group.astype(np.uint64)))
        by = np.lexsort((rank[here], same))
        here, same = here[by], same[by]
        new = np.concatenate([[True], same[1:] != same[:-1]])
        leader = here[np.maximum.accumulate(np.where(new, np.arange(len(here)), 0))]
        again = here[rank[here] != rank[leader]]
        anchors.append(again)
        depths.append(np.full(len(again), d))
    return np.concatenate(anchors), np.concatenate(depths)


def known_repeats(held: list[tuple]) -> tuple[list[tuple], list[tuple[int, int, int, int]]]:
    """Split sorted anchors into those to compare with other runs, and those known to repeat one of these.

    Anchors: bucket, suffix, preceding bytes, doc_id, key, place, first, last. If both strings are
    equal, so are all windows, and only the earliest place can be new. Of the others this gives
    doc_id, key, place of the first window, and distance to the last one.
    """
    kept: list[tuple] = []
    known = []
    for row in held:
        if not kept or row[:3] != kept[-1][:3] or row[7] < kept[-1][7]:
            kept.append(row)
        elif row[3:6] != kept[-1][3:6]:  # the same row given twice is not a repeat of itself
            known.append((row[3], row[4], row[5] - row[6], row[6] - row[7]))
    return kept, known


#: Marks, above the 32 bits of a text's hash, of an anchor whose head its task has seen more than once.
LEADS, FOLLOWS = 1 << 32, 2 << 32


def mark_repeated_heads(head: np.ndarray, who: np.ndarray) -> np.ndarray:
    """who (32 bits) with marks: of a head that occurs more than once, the first place leads and the others follow."""
    by = np.argsort(head, kind="stable")
    same = head[by][1:] == head[by][:-1]
    after, ahead = np.concatenate([[False], same])[: len(by)], np.concatenate([same, [False]])[: len(by)]
    out = who.astype(np.int64) & 0xFFFFFFFF
    out[by] += np.where(after, FOLLOWS, np.where(ahead, LEADS, 0))
    return out


RUN = "bucket int, shared array<int>, rest array<binary>, before_shared array<int>, before_rest array<binary>, doc_id array<long>, key array<long>, place array<long>, first array<int>, last array<int>"


def _runs(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded runs of the anchors' suffixes for each bucket. Rows: doc_id, key, text, heads.

    Strings that a run has more than once stand in it once. The other places go along in a row with a
    negative bucket, which differs from run to run, so that they meet in no task.
    """
    hasher, held = Hasher(), []

    def send() -> Iterator[pa.RecordBatch]:
        held.sort()
        kept, known = known_repeats(held)
        columns: list[list] = [[] for _ in range(10)]
        cuts = [i for i, x in enumerate(kept) if not i or x[0] != kept[i - 1][0]]
        for a, b in zip(cuts, [*cuts[1:], len(kept)], strict=True):
            bucket, suffix, before, *rest = zip(*kept[a:b], strict=True)
            for column, value in zip(columns, (bucket[0], *front_code(list(suffix)), *front_code(list(before)), *rest), strict=True):
                column.append(value)
        if known:
            doc_id, key, begin, more = zip(*known, strict=True)
            for column, value in zip(columns, (-1 - hash(known[0]) % (2**31 - 1), [], [], [], [], doc_id, key, begin, more, []), strict=True):
                column.append(value)
        held.clear()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, RUN_TYPES, strict=True)], names=RUN_NAMES)

    for batch in batches:
        for chunk in chunks(batch, "text"):
            flat, at = text_bytes(chunk.column("text"))
            place, head, first, last = window_anchors(flat, at, hasher, length)
            text = np.searchsorted(at, place, side="right") - 1
            lists = chunk.column("heads")
            wanted = np.repeat(np.arange(chunk.num_rows), [len(x) for x in lists])
            # A head is wanted in its own text: both are looked up as one value.
            pair = mix(lists.flatten().to_numpy().view(np.uint64) + wanted.astype(np.uint64))
            use = np.isin(mix(head + text.astype(np.uint64)), pair)
            place, head, first, last, text = (x[use] for x in (place, head, first, last, text))
            data, bucket = flat.tobytes(), (head % np.uint64(buckets)).astype(np.int64)
            ids, keys = chunk.column("doc_id").to_pylist(), chunk.column("key").to_pylist()
            for b, p, f, n, t, end in zip(bucket.tolist(), place.tolist(), first.tolist(), last.tolist(), text.tolist(), at[text + 1].tolist(), strict=True):
                held.append((b, data[p : min(p + length, end)], data[f:p][::-1], ids[t] if ids[t] is not None else -(2**63), keys[t], p - int(at[t]), p - f, p - n))
            if len(held) > 200_000:
                yield from send()
    if held:
        yield from send()


#: Bytes of text for each bucket of anchors.
BUCKET_BYTES = 1 << 24
RUN_NAMES = [x.split()[0] for x in RUN.split(", ")]
RUN_TYPES = [pa.int32(), *(pa.list_(t) for t in (pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))]


def _merged_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each bucket and give the removed spans: doc_id, key, begin, end."""
    for bucket in grouped(batches, ["bucket"]):
        if bucket.column("bucket")[0].as_py() < 0:
            doc_id, key, begin, more = (bucket.column(c).combine_chunks().flatten().to_numpy() for c in ("doc_id", "key", "place", "first"))
            yield pa.record_batch({"doc_id": doc_id, "key": key, "begin": begin, "end": begin + more + length})
            continue
        rows = bucket.to_pylist()
        shared, run = [], []
        for winner, n, _ in merge_runs([(r["shared"], r["rest"]) for r in rows]):
            shared.append(n)
            run.append(winner)
        # Strings of a run come in its own order, so a stable sort by run leads back to the columns.
        back = np.empty(len(run), np.int64)
        back[np.argsort(run, kind="stable")] = np.arange(len(run))
        before = []
        for r in rows:
            last = b""
            for n, rest in zip(r["before_shared"], r["before_rest"], strict=True):
                before.append(last := last[:n] + rest)
        doc_id, key, place, first, last = (np.concatenate([np.array(r[c], np.int64) for r in rows])[back] for c in ("doc_id", "key", "place", "first", "last"))
        anchor, depth = repeated_windows(np.array(shared), [before[i] for i in back.tolist()], first, last, (place, key, doc_id), length)
        start = place[anchor] - depth
        by = np.lexsort((start, anchor))
        anchor, start = anchor[by], start[by]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] > start[:-1] + length)])[: len(anchor)])
        final = np.concatenate([new[1:], [len(anchor)]])[: len(new)] - 1
        yield pa.record_batch({"doc_id": doc_id[anchor[new]], "key": key[anchor[new]], "begin": start[new], "end": start[final] + length})


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every text without the bytes of strings of `length` bytes that also start earlier.

    Earlier means in a row of smaller doc_id, or before in the same text; overlapping
    occurrences count, and all are judged on the texts as given. Returns doc_id, kept (the
    remaining UTF-8 bytes; a cut may split a character), n_removed, n_spans (maximal removed
    runs). A null text is empty. Rows of the same id but other text are ordered by a hash of the
    text; rows that are equal in both count as one and get the same result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    # Both joins with the texts deal them out by the same column, so that they are shuffled once.
    rows = rows.withColumn("who", F.hash("doc_id", "key"))
    # A bucket is merged in memory, so their number follows the size of the texts.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                flat, at = text_bytes(chunk.column("text"))
                place, head, _, _ = window_anchors(flat, at, hasher, length)
                text = np.searchsorted(at, place, side="right") - 1
                yield pa.record_batch({"head": head.view(np.int64), "who": mark_repeated_heads(head, chunk.column("who").to_numpy()[text])})

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row waits for the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            head, who = batch.column("head").to_numpy(), batch.column("who").to_numpy()
            if held:
                head, who = np.concatenate([[held[0]], head]), np.concatenate([[held[1]], who])
            same = np.concatenate([[bool(held) and held[2]], head[1:] == head[:-1]])
            same |= who >= LEADS
            use = same | np.concatenate([head[1:] == head[:-1], [False]])
            held = (head[-1], who[-1], bool(same[-1]))
            yield pa.record_batch({"head": head[:-1][use[:-1]], "who": who[:-1][use[:-1]].astype(np.uint32).view(np.int32)})
        if held and held[2]:
            yield pa.record_batch({"head": pa.array([held[0]], pa.int64()), "who": np.array([held[1]]).astype(np.uint32).view(np.int32)})

    anchors = rows.select("text", "who").mapInArrow(heads, "head long, who long")
    # Only one anchor of a task has to meet those of other tasks; the others are known to repeat it.
    often = anchors.repartition(F.when(F.col("who") >= FOLLOWS, F.xxhash64("head", "who")).otherwise(F.col("head"))).sortWithinPartitions("head").mapInArrow(repeated, "head long, who int")
    wanted = often.groupBy(F.col("who").alias("of")).agg(F.collect_set("head").alias("heads"))
    texts = rows.join(wanted, F.col("who") == F.col("of")).select("doc_id", "key", "text", "heads")
    runs = texts.mapInArrow(lambda batches: _runs(batches, length, buckets), RUN)
    spans = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _merged_spans(batches, length), "doc_id long, key long, begin long, end long")
    doc = F.coalesce("doc_id", F.lit(-(2**63)))
    by_text = spans.groupBy(F.hash(F.nullif("doc_id", F.lit(-(2**63))), "key").alias("of")).agg(F.collect_list(F.struct("doc_id", "key", "begin", "end")).alias("spans"))
    own = F.filter("spans", lambda s: (s["doc_id"] == doc) & (s["key"] == F.col("key")))
    found = rows.join(by_text, F.col("who") == F.col("of"), "left").select("doc_id", "text", own.alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                kept, removed, count = [], [], []
                for text, spans in zip(chunk.column("text").to_pylist(), chunk.column("spans").to_pylist(), strict=True):
                    data, parts, done, n = text.encode(), [], 0, 0
                    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                        if begin > done or not n:
                            parts.append(data[done:begin])
                            n += 1
                        done = max(done, end)
                    kept.append(b"".join([*parts, data[done:]]))
                    removed.append(len(data) - len(kept[-1]))
                    count.append(n)
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64())})

    return found.mapInArrow(cut, "doc_id long, kept binary, n_removed long, n_spans long")
