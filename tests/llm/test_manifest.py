"""The manifest against a plain Merkle tree in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stridewise.llm.manifest import build_manifest, leaf_hash, prove, verify


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node its siblings from the lowest level up."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, p in zip(paths, places, strict=True):
            run = p - p % 3
            path.append("".join(x for i, x in enumerate(nodes[run : run + 3], run) if i != p))
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in below[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    return sorted(
        (str(r[0]), leaf(r), trees[s][0], root, "".join(path + top))
        for s, top in zip(sources, upper, strict=True) for r, path in zip(below[s], trees[s][1], strict=True)
    )


@pytest.fixture
def rows():
    # Made-up documents: one large source, many small ones, nulls everywhere, equal rows.
    sizes = {"hot": 800, None: 4, "": 1, "é": 3, "Z": 9, "a": 10, "b": 1}
    out = [(i * 7 % 1000 + 1000 * k, s, None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"text\n{i}") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return [*out, (None, "a", None, None, None), (None, "a", None, None, None), (None, "a", None, None, "漢\n" * 40_000)]


def test_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("node", F.lit("x")).repartition(7)
    altered = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = verify(build_manifest(docs, altered=leaf_hash(text=altered)), "altered").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, "".join(p.before + p.after for p in r.path)) for r in got) == expected(rows)
    same = {leaf(r): r[0] is None or r[0] % 2 == 1 or r[4] is None for r in rows}
    assert all(r.verified == same[r.leaf] == (r.folded_root == r.root) for r in got)


def test_blocks_of_any_height_give_the_same_proofs(spark):
    nodes = spark.range(100).selectExpr("0 tree", "id place", "100L place_of", "sha2(string(id), 256) node", "id item")
    root, paths = tree([sha(str(i)) for i in range(100)])
    for height in (1, 2, 6):
        got = prove(nodes, 100, lambda tops: tops.selectExpr("*", "node root", "cast(array() as array<struct<before:string,after:string>>) path"), height).collect()
        assert {r.root for r in got} == {root}
        assert {r.item: ["".join(p) for p in r.path] for r in got} == dict(enumerate(paths))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert build_manifest(docs).collect() == []
