"""Approximate nearest neighbours by inner product over pruned graphs, one per shard.

Vectors are dealt at random into shards. In each a directed graph is built: a greedy
search for a vector proposes neighbours, and pruning drops those that a nearer
neighbour already leads to, with some slack, so that short and long edges stay. A query
runs a beam search in every shard; the best of all shards are its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.session import materialize


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The `beam` best nodes found for each query, best first; -1 where fewer were found.

    All queries advance together: in each step every query looks at the neighbours of its
    best node that it has not looked at yet, until no node in its beam is left.
    """
    nodes = np.full((len(queries), beam), -1, np.int32)
    worth = np.full((len(queries), beam), -np.inf, np.float32)
    fresh = np.zeros((len(queries), beam), bool)
    nodes[:, 0], worth[:, 0], fresh[:, 0] = start, queries @ vectors[start], True
    out, active = np.empty_like(nodes), np.arange(len(queries))
    while len(active):
        best = np.where(fresh, worth, -np.inf).argmax(axis=1)
        going = fresh[np.arange(len(best)), best]
        if not going.all():
            order = np.argsort(-worth[~going], axis=1, kind="stable")
            out[active[~going]] = np.take_along_axis(nodes[~going], order, axis=1)
            nodes, worth, fresh, queries, active, best = (x[going] for x in (nodes, worth, fresh, queries, active, best))
        if not len(active):
            break
        rows = np.arange(len(best))
        fresh[rows, best] = False
        near = graph[nodes[rows, best]]
        value = np.matmul(vectors[near], queries[:, :, None])[:, :, 0]
        value[(near < 0) | (near[:, :, None] == nodes[:, None, :]).any(axis=2)] = -np.inf
        all_worth = np.hstack([worth, value])
        keep = np.argpartition(-all_worth, beam - 1, axis=1)[:, :beam]
        nodes, worth = np.take_along_axis(np.hstack([nodes, near]), keep, axis=1), np.take_along_axis(all_worth, keep, axis=1)
        fresh = np.take_along_axis(np.hstack([fresh, np.ones_like(near, bool)]), keep, axis=1) & (worth > -np.inf)
        nodes[worth == -np.inf] = -1
    return out


def _prune(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to `degree` diverse neighbours for each node of own out of its candidates near (-1: none).

    The nearest candidate is taken; others that lie nearer to it, by the slack, than to the node fall away.
    """
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    there = vectors[near]
    square = (there * there).sum(axis=2)
    products = there @ there.transpose(0, 2, 1)
    away = square + (vectors[own] ** 2).sum(axis=1)[:, None] - 2 * np.matmul(there, vectors[own][:, :, None])[:, :, 0]
    away[near < 0] = np.inf
    out, rows = np.full((len(own), degree), -1, np.int32), np.arange(len(own))
    left = away.copy()
    for k in range(degree):
        pick = left.argmin(axis=1)
        found = left[rows, pick] < np.inf
        if not found.any():
            break
        out[found, k] = near[rows, pick][found]
        between = square + square[rows, pick][:, None] - 2 * products[rows, pick]
        left[slack * between <= away] = np.inf
        left[rows, pick] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.44, batch: int = 1024) -> tuple[np.ndarray, int]:
    """Neighbours of each vector (-1: none), and the node at which searches start.

    slack applies to squared distances. Vectors are inserted in random order, each time as
    many as the graph has already, and searched for in parts of `batch`.
    """
    n = len(vectors)
    graph, start = np.full((n, degree), -1, np.int32), int((vectors @ vectors.mean(axis=0)).argmax())
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        added = order[done : 2 * done]
        done += len(added)
        for own in np.split(added, range(batch, len(added), batch)):
            graph[own] = _prune(vectors, own, beam_search(vectors, graph, start, vectors[own], beam), degree, slack)
        # Each new edge is offered in the other direction, as many at a time as a node can have.
        target, source = graph[added].ravel(), np.repeat(added, degree)
        by = np.flatnonzero(target >= 0)
        by = by[np.argsort(target[by], kind="stable")]
        target, source = target[by], source[by]
        touched, begin, count = np.unique(target, return_index=True, return_counts=True)
        for a in range(0, int(count.max()), degree):
            more = np.flatnonzero(count > a)
            for part in np.split(more, range(batch, len(more), batch)):
                place = a + np.arange(degree)
                offered = np.where(place < count[part][:, None], source[np.minimum(begin[part][:, None] + place, len(source) - 1)], -1)
                graph[touched[part]] = _prune(vectors, touched[part], np.hstack([graph[touched[part]], offered]), degree, slack)
    return graph, start


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector (double): without null and zero vectors and those with null or non-finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return vectors.select("vec_id", vector).where(finite & F.exists("vector", lambda x: x != 0))


def _graphs(base: pa.Table) -> pa.Table:
    """The nodes of one shard with their number, neighbours and the node at which searches start, by length of vector."""
    length, parts = np.array([len(v) for v in base.column("vector")], np.int64), []
    for d in np.unique(length):
        own = base.filter(pa.array(length == d))
        graph, start = build_graph(own.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, d).astype(np.float32))
        near = pa.ListArray.from_arrays(pa.array(np.arange(len(graph) + 1) * graph.shape[1], pa.int32()), pa.array(graph.ravel()))
        own = own.append_column("node", pa.array(np.arange(len(graph)), pa.int32())).append_column("near", near)
        parts.append(own.append_column("start", pa.array(np.full(len(graph), start), pa.int32())))
    return pa.concat_tables(parts)


def in_blocks(asked: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """The queries with the number of their block, each of about block_rows rows, and how many blocks there are."""
    blocks = max(1, -(-asked.count() // block_rows))
    return asked.withColumn("block", F.pmod(F.xxhash64("query_id", "vector"), F.lit(blocks))), blocks


def _numbers(n: int):
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 32768, beam: int = 256, block_rows: int = 16384) -> DataFrame:
    """The k vectors of largest inner product for each query: query_id, rank (from 1), vec_id, score.

    vectors, queries: vec_id, embedding. A query's own id is no candidate; ties go to the
    smaller id. Equal vectors are one node of a graph with its k + 1 least ids, more of which
    no result can hold. Vectors that are null, zero, or hold null or non-finite components
    take no part; neither do those of another length than the query's. Every row is indexed, in
    shards of about shard_rows rows at any size of the table. A search takes hardly longer in a
    larger graph, so shards are as large as a task builds in about a minute. Each graph is built once and goes
    to every block of about block_rows queries, so that no task holds more than a shard and a block.
    """
    usable = _usable(vectors)
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    least = usable.dropDuplicates(["vec_id", "vector"]).withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    nodes = materialize(least.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).cast("array<long>").alias("ids")))
    shards = max(1, round(nodes.count() / shard_rows))
    asked, blocks = in_blocks(_usable(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct(), block_rows)
    base = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "vector", "ids")
    graphs = base.groupBy("shard").applyInArrow(_graphs, "shard long, vector array<double>, ids array<long>, node int, near array<int>, start int")
    graphs, spread = graphs.withColumn("block", _numbers(blocks)), asked.withColumn("shard", _numbers(shards))

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        length = np.array([len(v) for v in base.column("vector")], np.int64)
        wanted = np.array([len(v) for v in asked.column("vector")], np.int64)
        for d in np.intersect1d(length, wanted):
            own, mine = base.filter(pa.array(length == d)).sort_by("node"), asked.filter(pa.array(wanted == d))
            matrix = own.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, d)
            light, start = matrix.astype(np.float32), own.column("start")[0].as_py()
            graph = own.column("near").combine_chunks().flatten().to_numpy().reshape(len(matrix), -1)
            ids, query_id = own.column("ids").to_pylist(), mine.column("query_id").to_pylist()
            questions = mine.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, d)
            for a in range(0, len(questions), 512):
                part, rows = questions[a : a + 512], []
                found = beam_search(light, graph, start, part.astype(np.float32), max(beam, 2 * k))[:, : 2 * k]
                worth = np.einsum("qkd,qd->qk", matrix[found], part)
                for q, row, value in zip(query_id[a : a + 512], found.tolist(), worth.tolist(), strict=True):
                    best = sorted((-w, i) for node, w in zip(row, value, strict=True) if node >= 0 for i in ids[node] if i != q)[:k]
                    rows += [(q, i, -w) for w, i in best]
                if rows:
                    parts.append(pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), parts[0].schema, strict=True)], schema=parts[0].schema))
        return pa.concat_tables(parts)

    found = graphs.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
