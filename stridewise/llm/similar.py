"""Find near-duplicate documents by a chosen-path join on word shingles.

Texts with the same shingles form one class. Each class has a list of tokens (the
least shingle under each of many hash functions), of which two classes share as large
a part as their sets overlap (Jaccard). A run follows random paths: at every step a
few places of the list are sampled by the path so far, and classes that hold the same
token there go on together. A bucket that is small enough is compared in full; larger
ones are split by the next step. As on average two tokens of a similar pair are chosen
at each step, most pairs meet in each run, and runs are repeated until the wanted part
of all pairs has met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewise.llm.components import connected_components
from stridewise.llm.frames import grouped
from stridewise.llm.mixing import WORD_PATTERN
from stridewise.llm.words import Hasher, Words, chunks, mix
from stridewise.session import materialize

WIDTH, TOKENS = 5, 64

#: Shared tokens of a pair at the threshold that a step chooses on average.
CHOSEN = 2.0


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has met with this chance, however long its path."""
    meets = 1.0
    for _ in range(100):
        meets = 1 - math.exp(-CHOSEN * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _minimal_tokens(shingles: np.ndarray, first: np.ndarray, seed: int) -> np.ndarray:
    """TOKENS x texts: the least value of each text's shingles under each hash function."""
    factors = np.random.default_rng(seed).integers(0, 2**63, (TOKENS, 2), dtype=np.uint64)
    out = np.empty((TOKENS, len(first) - 1), np.uint64)
    for k, (a, b) in enumerate(factors):
        out[k] = np.minimum.reduceat((shingles ^ b) * (a | np.uint64(1)), first[:-1])
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _sets(texts: pa.Array, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the texts that have words; the class of each, its distinct shingles, and where they begin."""
    values, first = hasher.shingles(Words(texts), WIDTH)
    full = np.flatnonzero(np.diff(first))
    sets = [np.unique(values[a:b]) for a, b in zip(first[full].tolist(), first[full + 1].tolist(), strict=True)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    same = mix(np.add.reduceat(mix(values), first[:-1]) + np.diff(first).astype(np.uint64)) if len(full) else values
    return full, _signed(same), values, first


def text_hash() -> Column:
    """Tells apart rows that have the same doc_id, or none."""
    return F.xxhash64("text").alias("text_hash")


def classify(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, text_hash, class (a hash of the set of shingles), tokens of every text that has words."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                full, same, values, first = _sets(chunk.column("text"), hasher)
                if len(full):
                    tokens = (_minimal_tokens(values, first, seed) >> np.uint64(32)).astype(np.uint32).view(np.int32).T
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * TOKENS), pa.array(tokens.ravel()))
                    own = {c: chunk.column(c).take(pa.array(full)) for c in ("doc_id", "text_hash")}
                    yield pa.record_batch({**own, "class": same, "tokens": lists})

    return docs.select("doc_id", text_hash(), "text").mapInArrow(extract, "doc_id long, text_hash long, class long, tokens array<int>")


def _walk(rows: DataFrame, threshold: float, runs: int = 0) -> DataFrame:
    """One step of the paths: class, parent, path. rows: class, tokens and, unless runs begin here, path."""
    limit = np.uint64(int(2**64 * min(1.0, CHOSEN / (threshold * TOKENS)) * (1 - 1e-15)) - 1)
    places = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens").flatten().to_numpy().view(np.uint32).astype(np.uint64).reshape(-1, TOKENS)
            node = batch.column("class").to_numpy()
            starts = [np.full(len(node), k, np.int64) for k in range(runs)] or [batch.column("path").to_numpy()]
            for parent in starts:
                salted = mix(parent.view(np.uint64)[:, None] + places)
                row, place = np.nonzero(salted < limit)
                path = mix(salted[row, place] + mix(tokens[row, place] + np.uint64(1)))
                yield pa.record_batch({"class": node[row], "parent": parent[row], "path": _signed(path)})

    return rows.mapInArrow(step, "class long, parent long, path long")


def meeting_places(classes: DataFrame, threshold: float, recall: float, small: int = 400, block: int = 1000) -> DataFrame:
    """class, path, blocks: the buckets in which classes are to be compared.

    A bucket with at most `small` classes is compared in full. A larger one is split by
    the next step, unless one token is common to half of it: then most of its sets are
    alike, splitting would not part them, and it is compared in blocks.
    """
    current = materialize(_walk(classes.select("class", "tokens"), threshold, runs_for(recall)))
    found = None
    while True:
        sizes = current.groupBy("path").agg(F.count("*").alias("n"), F.sum(F.xxhash64("class") % (1 << 40)).alias("who")).where("n > 1")
        sizes = materialize(sizes)
        # Runs often find the same bucket again: one of them is enough.
        chosen = sizes.where(F.col("n") <= small).groupBy("n", "who").agg(F.min("path").alias("at")).select("at", F.lit(1).alias("blocks"))
        large = sizes.where(F.col("n") > small).select(F.col("path").alias("at"), "n")
        is_last = not large.limit(1).count()
        if not is_last:
            going = current.join(large, F.col("path") == F.col("at")).select(F.col("class").alias("of"), "path")
            onward = materialize(_walk(classes.join(going, F.col("class") == F.col("of")).select("class", "tokens", "path"), threshold))
            most = onward.groupBy("parent", "path").count().groupBy("parent").agg(F.max("count").alias("most"))
            dense = materialize(large.join(most, F.col("at") == F.col("parent")).where(F.col("most") * 2 >= F.col("n")).select("at", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
            chosen = chosen.union(dense)
        here = current.join(chosen, F.col("path") == F.col("at")).select("class", "path", "blocks")
        found = here if found is None else found.union(here)
        if is_last:
            return found.distinct()
        current = materialize(onward.join(dense, F.col("parent") == F.col("at"), "left_anti"))


def likely_places(places: DataFrame, classes: DataFrame, threshold: float, slack: float = 0.2) -> DataFrame:
    """The rows of places whose class has a likely partner in its bucket, judged by the tokens that both have.

    The part of equal tokens strays from the true overlap by 0.05 (one standard
    deviation), so that hardly a pair in 10,000 at the threshold is lost in a bucket. Buckets
    that are compared in blocks hold mostly similar sets and stay whole.
    """
    large, rest = places.where("blocks > 1"), places.where("blocks = 1").withColumnRenamed("class", "of")
    rows = classes.select("class", "tokens").join(rest, F.col("class") == F.col("of")).select("class", "path", "tokens")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in grouped(batches, ["path"]):
            tokens = bucket.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
            equal = (tokens[:, None, :] == tokens).mean(axis=2)
            np.fill_diagonal(equal, 0)
            likely = bucket.select(["class", "path"]).filter(pa.array(equal.max(axis=1) >= threshold - slack))
            yield from likely.to_batches()

    kept = rows.repartition("path").sortWithinPartitions("path").mapInArrow(judge, "class long, path long")
    return kept.withColumn("blocks", F.lit(1)).union(large.select("class", "path", "blocks"))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    n = len(sets)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    common = count[column] > 1
    row, column = row[common], (np.cumsum(count > 1) - 1)[column[common]]
    out, order = np.zeros((n, n), np.float32), np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [a, a + 4096]))
        held = np.zeros((n, 4096), np.float32)
        held[row[part], column[part] - a] = 1
        out += held @ held.T
    return out


def _compare(bucket: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each class of a bucket: the class, the first one it hangs together with, and its links to documents.

    A pair that also meets in a bucket of a smaller number is counted there.
    """
    node, place = np.unique(bucket.column("class").to_numpy(), return_index=True)
    bucket = bucket.take(pa.array(place))
    sets = [s.values.to_numpy() for s in bucket.column("shingles")]
    size, own = np.array([len(s) for s in sets]), bucket.column("own").to_numpy()
    shared = _shared(sets)
    linked = shared >= threshold * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if bucket.column("one")[0].as_py() != bucket.column("other")[0].as_py():
        linked &= own[:, None] != own
    label = np.arange(len(node))
    while True:
        least = np.minimum(label, np.where(linked, label, len(node)).min(axis=1))
        if (least == label).all():
            break
        label = least
    lists, here = bucket.column("paths").combine_chunks(), bucket.column("path")[0].as_py()
    met, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(node)), [len(x) for x in lists])
    earlier, column = np.unique(met[met < here], return_inverse=True)
    held = np.zeros((len(node), len(earlier)), np.float32)
    held[row[met < here], column] = 1
    linked &= held @ held.T == 0
    return node, node[label], linked @ bucket.column("size").to_numpy()


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Groups of near-duplicates: for every row of docs doc_id, group_id, n_links, class, text_hash, leads.

    Two texts are linked if their sets of five-word shingles overlap by the threshold
    or more (Jaccard). n_links: documents linked to this one, copies included.
    group_id: the least doc_id of all that links connect. class: equal for texts with the
    same shingles. A text of fewer words has one shingle; null texts and texts without
    words are linked to none and have no class. Rows with the same id, or none, count apart.
    leads: whether the row is the first of its group, by doc_id (null last), then by text.

    Copies are compared once for all. Links are counted where two classes meet and are
    never listed, so that the rows stay in proportion to the documents.
    """
    known = materialize(classify(docs))
    classes = materialize(known.groupBy("class").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("least"), F.count("*").alias("size"), F.first("tokens").alias("tokens")))
    places = materialize(likely_places(meeting_places(classes, threshold, recall), classes, threshold))
    members = places.groupBy("class").agg(F.collect_list(F.struct("path", "blocks")).alias("places"))
    members = members.join(classes.select(F.col("class").alias("of"), "least", "size"), F.col("class") == F.col("of")).drop("of")
    is_least = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_hash") == F.col("least.text_hash"))
    texts = docs.select("doc_id", text_hash(), "text").join(members, is_least).select("text", "class", "size", "places").dropDuplicates(["class"])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                full, same, values, first = _sets(chunk.column("text"), hasher)
                rest = chunk.take(pa.array(full))
                rows = pa.record_batch({"class": rest.column("class"), "size": rest.column("size"), "places": rest.column("places"), "shingles": pa.ListArray.from_arrays(pa.array(first), pa.array(_signed(values)))})
                yield rows.filter(pa.array(same == rest.column("class").to_numpy()))

    sets = texts.mapInArrow(with_sets, "class long, size long, places array<struct<path:long,blocks:int>>, shingles array<long>")
    dealt = sets.select("class", "size", "shingles", F.col("places.path").alias("paths"), F.explode("places").alias("place"))
    own = F.pmod(F.xxhash64("class"), F.col("place.blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
    dealt = dealt.select("class", "size", "shingles", "paths", "own", F.col("place.path").alias("path"), F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in grouped(batches, ["path", "one", "other"]):
            if bucket.num_rows > 1:
                node, near, links = _compare(bucket, threshold)
                yield pa.record_batch({"class": node, "near": near, "links": links.astype(np.int64)})

    key = ["path", "one", "other"]
    compared = materialize(dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "class long, near long, links long"))
    links = compared.groupBy("class").agg(F.sum("links").alias("links")).withColumnRenamed("class", "of")
    groups = connected_components(compared.select("class", "near"), "class", "near")
    found = classes.join(links, F.col("class") == F.col("of"), "left").join(groups, F.col("class") == F.col("node"), "left")
    found = materialize(found.select("class", "least", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "class").alias("component")))
    names = found.groupBy(F.col("component").alias("of")).agg(F.min("least").alias("first"))
    found = found.join(names, F.col("component") == F.col("of")).select(F.col("class").alias("of"), "n_links", "first")
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    linked = known.join(found, F.col("class") == F.col("of")).select("doc_id", F.col("first.doc_id").alias("group_id"), "n_links", "class", "text_hash", own.eqNullSafe(F.col("first")).alias("leads"))
    blank = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(WORD_PATTERN))
    return linked.union(blank.select("doc_id", "doc_id", F.lit(0).cast("long"), F.lit(None).cast("long"), text_hash(), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least doc_id; all columns stay.

    Rows without words are kept. Different texts under one doc_id, or under none, are
    different documents; of rows that repeat both id and text, one stays.
    """
    leaders = similar_documents(docs, threshold).where("leads").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    marked = docs.withColumn("_text", text_hash())
    kept = marked.join(leaders, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).drop("_text")
