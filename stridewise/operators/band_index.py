"""Find the band that scores a total, among any number of band changes.

Arrivals are cut into periods at every change. A band in force over a run of periods is
filed under a few nodes of a binary tree over the periods, as in a segment tree. The bands
of a node hold over all of it, so that they cut the totals into ranges with one best band
each. A reading looks at the nodes above its period, one binary search in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND = "struct<seq:long,next_seq:long,key:string,stepsFrom:int,stepsTo:int,points:int>"
FOREVER = np.iinfo(np.int64).max


def _halves(begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cover each range begin..end-1 by nodes of a binary tree: height, rows and their node."""
    begin, end, height = begin.copy(), end.copy(), 0
    while (begin < end).any():
        first = np.flatnonzero((begin < end) & (begin & 1 == 1))
        yield height, first, begin[first]
        begin[first] += 1
        last = np.flatnonzero((begin < end) & (end & 1 == 1))
        end[last] -= 1
        yield height, last, end[last]
        begin, end, height = begin >> 1, end >> 1, height + 1


class BandIndex:
    """Bands by worth: those with points of 0 or more in order of their key's bytes, then the others from the last key on."""

    def __init__(self, bands: list[dict]):
        usable = [b for b in bands if None not in (b["stepsFrom"], b["stepsTo"]) and b["stepsFrom"] < b["stepsTo"]]
        usable.sort(key=lambda b: b["key"].encode())
        awarding = [b for b in usable if b["points"] is not None and b["points"] >= 0]
        self.bands = awarding + [b for b in reversed(usable) if b["points"] is None or b["points"] < 0]
        since = np.array([b["seq"] for b in self.bands], np.int64)
        until = np.array([FOREVER if b["next_seq"] is None else b["next_seq"] for b in self.bands], np.int64)
        lower, upper = (np.array([b[c] for b in self.bands], np.int64) for c in ("stepsFrom", "stepsTo"))
        self.times = np.unique(np.concatenate([since, until]))
        filed: dict[int, list] = {}
        for height, rows, node in _halves(np.searchsorted(self.times, since), np.searchsorted(self.times, until)):
            filed.setdefault(height, []).append((rows, node))
        self.levels = []
        for height, parts in filed.items():
            rows, node = (np.concatenate(x) for x in zip(*parts, strict=True))
            if len(rows):
                self.levels.append((height, *self._ranges(self._place(node, lower[rows]), self._place(node, upper[rows]), rows)))

    @staticmethod
    def _place(node: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Totals of each node one after the other on one axis; those beyond 32 bits lie beyond all bands."""
        return (node << 34) + np.clip(total, -(2**31), 2**31) + 2**32

    def _ranges(self, begin: np.ndarray, end: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The edges between ranges, and the best band of the range after each edge."""
        edges = np.unique(np.concatenate([begin, end]))
        leaves = 1 << len(edges).bit_length()
        best = np.full(2 * leaves, len(self.bands))
        for height, rows, node in _halves(np.searchsorted(edges, begin), np.searchsorted(edges, end)):
            np.minimum.at(best, (leaves >> height) + node, band[rows])
        size = 1
        while size < leaves:
            best[2 * size : 4 * size] = np.minimum(best[2 * size : 4 * size], np.repeat(best[size : 2 * size], 2))
            size *= 2
        return edges, best[leaves : leaves + len(edges)]

    def find(self, seq: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The number of the band that scores each total at its arrival, or the number of bands if none does."""
        period, found = np.searchsorted(self.times, seq) - 1, np.full(len(seq), len(self.bands))
        for height, edges, best in self.levels:
            at = np.searchsorted(edges, self._place(np.maximum(period, 0) >> height, total)) - 1
            found = np.minimum(found, np.where((at >= 0) & (period >= 0), best[at], len(self.bands)))
        return found


def score_with_index(totals: DataFrame, bands: DataFrame, with_validity: bool) -> DataFrame:
    """Add __band (stepsFrom, points; null where none matches) to each row by its ``steps`` and, with validity, ``seq``.

    Rows are dealt over all tasks, and the bands go to each. They come first in every
    task, which then scores its rows batch by batch, whatever their number.
    """
    tasks = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = bands if with_validity else bands.select("*", F.lit(None).cast("long").alias("next_seq")).withColumn("seq", F.lit(-1).cast("long"))
    band = F.struct("seq", "next_seq", "key", "stepsFrom", "stepsTo", "points").cast(BAND).alias("__band")
    everywhere = known.select(band, F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("__task"))
    spread = F.xxhash64(*[c for c in ("seq", "key", "date", "steps") if c in totals.columns])
    dealt = totals.withColumn("__task", F.pmod(spread, F.lit(tasks)).cast("int")).unionByName(everywhere, allowMissingColumns=True)
    rows = dealt.repartition("__task").sortWithinPartitions("__task", F.isnull("__band"))

    totals_columns = totals.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: list[dict] = []
        index = None
        for batch in batches:
            is_band = batch.column("__band").is_valid().to_numpy(zero_copy_only=False)
            # A batch may end one task number and begin the next: bands then follow rows.
            for a, b in _runs(is_band):
                part = batch.slice(a, b - a)
                if is_band[a]:
                    listed = part.column("__band").to_pylist() if index else listed + part.column("__band").to_pylist()
                    index = None
                    continue
                index = index or BandIndex(listed)
                seq = part.column("seq").to_numpy() if with_validity else np.zeros(len(part), np.int64)
                total = part.column("steps")
                found = index.find(seq, total.fill_null(0).to_numpy(zero_copy_only=False))
                none = (found == len(index.bands)) | total.is_null().to_numpy(zero_copy_only=False)
                lower, points = ([b[c] for b in index.bands] + [None] for c in ("stepsFrom", "points"))
                at = pa.array(np.where(none, len(index.bands), found))
                chosen = pa.StructArray.from_arrays([pa.array(lower, pa.int32()).take(at), pa.array(points, pa.int32()).take(at)], ["stepsFrom", "points"])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in totals_columns), chosen], names=[*totals_columns, "__band"])

    schema = totals.withColumn("__band", F.lit(None).cast("struct<stepsFrom:int,points:int>")).schema
    return rows.mapInArrow(score, schema)


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(flags[1:] != flags[:-1]) + 1).tolist(), len(flags)] if len(flags) else []
    yield from zip(cuts, cuts[1:], strict=False)
