"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stridewise.llm import similar
from stridewise.llm.components import connected_components
from stridewise.llm.similar import drop_near_duplicates, similar_documents


def shingles(text):
    words = (text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(texts):
    """Links and least member of the group of each text, by comparing every two."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (find(i), links[i]) for i in range(len(texts))}


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(6)

    def prose(n):
        return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]

    passage, out = prose(60), [*odd_texts]
    for size in (1, 1, 1, 2, 3, 8, 60):
        for _ in range(4):
            base = prose(rng.randrange(60, 160)) + passage * rng.randrange(2)
            for _ in range(size):
                words = list(base)
                for _ in range(rng.randrange(4)):
                    words[rng.randrange(len(words))] = "edit" + str(rng.randrange(9999))
                out += [" ".join(words)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("small", [400, 10])
def test_groups_and_links_match_all_pairs(make_documents, texts, small, monkeypatch):
    if small == 10:
        monkeypatch.setattr(similar.meeting_places, "__defaults__", (10, 25))
    want = all_pairs(texts)
    got = {r.doc_id: (r.group_id, r.n_links) for r in similar_documents(make_documents(texts)).collect()}
    assert {i: g for i, (g, _) in got.items()} == {i: g for i, (g, _) in want.items()}
    found, there = sum(n for _, n in got.values()), sum(n for _, n in want.values())
    assert all(got[i][1] <= want[i][1] for i in want)
    assert found >= 0.998 * there


def test_one_document_of_each_group_stays(make_documents, texts):
    docs = make_documents(texts).withColumnRenamed("lang", "class").withColumnRenamed("n_chars", "_kept")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for g, _ in all_pairs(texts).values()})


def test_rows_with_null_or_repeated_ids_stay(make_documents):
    # Made-up texts: four different ones, two with a near copy, one row written twice.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (1, texts[3]), (2, texts[3] + " more"), (None, texts[2] + " more"), (3, None), (3, "")]
    docs = make_documents([t for _, t in rows], ids=[i for i, _ in rows])
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([*rows[:4], *rows[7:]], key=str)


def test_small_tables(make_documents):
    assert similar_documents(make_documents([])).collect() == []
    rows = similar_documents(make_documents(["a b", "a b", None], ids=[4, 4, 4])).collect()
    assert sorted(r.n_links for r in rows) == [0, 1, 1]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
