"""A Merkle manifest of a dataset: one root hash for all documents, and a proof for each.

The documents of a source are the leaves of a tree in which three neighbours have one
parent. Leaves are gathered in aligned blocks. A block keeps each level of its tree as one
long text of hashes, 64 characters each: a parent is the hash of a substring of 192
characters, and what stands in it on either side of a hash are its siblings. The tops of
all blocks are leaves of the next tree, until one hash is left. The trees of the sources
have a common root in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewise.operators.numbering import number_rows
from stridewise.session import materialize

FANOUT, DIGITS = 3, 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's fields: each its length in bytes, a colon and its value, or - if null."""
    texts = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _part(level: Column, start: Column, length: Column) -> Column:
    """Hashes of a level as text; start and length count hashes. Levels are binary, where a substring is found at once."""
    return F.substring(level, (start * DIGITS + 1).cast("int"), (length * DIGITS).cast("int"))


def _hashes(level: Column) -> Column:
    return F.ceil(F.length(level) / DIGITS).cast("int")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(_hashes(level) / FANOUT).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_part(level, i * FANOUT, F.lit(FANOUT)), 256)), "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands before and after a leaf's ancestor in its run of three, for each level below the top."""

    def of(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(FANOUT)), height)).cast("int")
        first = at - at % FANOUT
        return F.struct(
            _part(level, first, at - first).cast("string").alias("before"), _part(level, at + 1, first + FANOUT - 1 - at).cast("string").alias("after")
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), of)


def prove(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame], height: int = 6) -> DataFrame:
    """Add to each node `path`, its siblings up to the root of its group and beyond, and what `above` adds.

    nodes: tree (the group), place (from 0), place_of (nodes of the group), node (a hash), item.
    largest: nodes of the largest group. above: takes the root of each group as such a
    table, and returns it with a path and further columns.
    """
    width = FANOUT**height
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("leaves"), F.first("place_of").alias("place_of")
    )
    lowest = F.array_join(F.transform("leaves", lambda x: x["node"]), "").cast("binary")

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        # In a group of several blocks all blocks reach the same height, also the last one.
        return F.when((F.col("place_of") > width) | (F.length(top) > DIGITS), F.concat(levels, F.array(_parents(top)))).otherwise(levels)

    blocks = blocks.withColumn("levels", F.reduce(F.sequence(F.lit(1), F.lit(height)), F.array(lowest), grow))
    tops = blocks.select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("place_of") / width).alias("place_of"),
        F.element_at("levels", -1).cast("string").alias("node"), F.lit(None).cast("string").alias("item"),
    )
    higher = prove(tops, -(-largest // width), above, height) if largest > width else above(tops)
    more = [c for c in higher.columns if c not in nodes.columns and c != "path"]
    higher = higher.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), *more)
    leaves = blocks.join(higher, ["tree", "block"]).select("tree", "place_of", "levels", "rest", *more, F.explode("leaves").alias("leaf"))
    path = F.concat(_siblings(F.col("levels"), F.col("leaf.place") % width), F.col("rest"))
    return leaves.select("tree", "leaf.place", "place_of", "leaf.node", "leaf.item", path.alias("path"), *more)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.reduce(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]).cast("binary"), 256))


def build_manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """doc_id, leaf, subroot (of the source), root and path (siblings from leaf to root) of every document.

    docs: doc_id, source, lang, n_chars, text. Leaves are in order of doc_id, sources in order
    of their bytes; null comes first. Rows that share an id are in order of their hash, and
    repeated rows are leaves each. An empty table has no rows and no root.
    carried: further text columns, computed from a document's row.
    """
    hashed = docs.select("doc_id", "source", leaf_hash().alias("node"), *(c.alias(n) for n, c in carried.items()))
    item = F.struct("doc_id", *carried).alias("item")
    leaves = number_rows(materialize(hashed), ["doc_id", "node"], ["source"]).select(F.struct("source").alias("tree"), "place", "place_of", "node", item)

    def root(tops: DataFrame) -> DataFrame:
        return tops.withColumn("root", F.col("node")).withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))

    def over_sources(subroots: DataFrame) -> DataFrame:
        named = number_rows(subroots.select("tree", "node"), ["tree"])
        nodes = named.select(F.lit(0).alias("tree"), "place", "place_of", "node", F.col("tree").alias("item"))
        proven = prove(nodes, named.count(), root)
        return proven.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "path")

    proven = prove(leaves, leaves.agg(F.max("place_of")).first()[0] or 0, over_sources)
    return proven.select("item.*", F.col("node").alias("leaf"), "subroot", "root", "path")


def verify(manifest: DataFrame, leaf: str) -> DataFrame:
    """Add folded_root, computed anew from the hash in column `leaf`, and whether it is the manifest's root."""
    folded = manifest.withColumn("folded_root", fold(F.col(leaf), F.col("path")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
