"""The mix against a plain calculation, and its laws on random tables."""

from __future__ import annotations

import random
import re

import pytest

from stridewise.llm.mixing import apply_mix, mix_sources


def shares(sizes: dict, ratio=1.5, most=2.0) -> dict:
    """Targets by handing out the budget again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, rest = dict.fromkeys(order, 0.0), set(order), ratio * sum(sizes.values())
    while rest > 1e-9 and open_:
        total, left = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += rest * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
        rest = left
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_every_source_meets_its_target(make_documents, seed):
    rng = random.Random(seed)
    sources = rng.choices(["hot", "b", "c", "é", None], [50, 20, 5, 10, 10], k=900)
    docs = make_documents(["w " * rng.randrange(60) for _ in sources], sources=sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == 900
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = shares(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 30
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))


def test_a_larger_budget_takes_all_that_a_smaller_takes(make_documents):
    docs = make_documents([f"w{i} x y" for i in range(300)], sources=["a", "b", "c"] * 100)
    small, large = ({r.doc_id: r.copies for r in mix_sources(docs, budget_ratio=b).collect()} for b in (0.4, 0.9))
    assert all(small[i] <= large[i] for i in small)


def test_odd_texts_and_tables(make_documents, odd_texts):
    docs = make_documents(odd_texts, sources=["a", None, "a", "b", "b", "a", None, "a", "b", "", "a"])
    rows = mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in enumerate(odd_texts)]
    assert mix_sources(docs.limit(0)).collect() == []
    same = make_documents(["a b"] * 5, ids=[1] * 5)
    assert {r.copies for r in mix_sources(same).collect()} <= {1, 2}


def test_applied_mix_repeats_rows(make_documents):
    docs = make_documents([f"w{i} " * 5 for i in range(60)], sources=["a", "b", None] * 20).withColumnRenamed("n_chars", "below").withColumnRenamed("lang", "rounds")
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    got = [r.doc_id for r in mixed.collect()]
    assert {i: got.count(i) for i in copies} == copies
