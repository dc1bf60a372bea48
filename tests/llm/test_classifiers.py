"""Both classifiers on held-out rows. The texts and insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stridewise.llm.labelled import labelled_sample
from stridewise.llm.quality import fit, learn_quality, score_quality
from stridewise.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ta", "vo", "wi", "zu", "be", "do", "fa")]


def labelled(spark, column, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {column} int")


def agreement(scores, truth, limit=0.5):
    return np.mean([(r.score >= limit) == truth[r.doc_id] for r in scores])


def test_pairs_of_terms_count_where_single_terms_do_not(spark, make_documents):
    rng, texts, toxic = random.Random(1), [], []
    for _ in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(WORDS, k=30) + ["Blorkish!"] * insult + ["quantlings"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(insult and group))
    docs, labels = make_documents(texts), labelled(spark, "toxic", toxic)
    model = learn_toxicity(docs, labels.where("doc_id < 2000"))
    held_out = docs.where("doc_id >= 2000")
    assert agreement(score_toxicity(held_out, model).collect(), toxic) > 0.97
    kept = {r.doc_id for r in drop_toxic(held_out, model, 0.5).collect()}
    assert np.mean([(i in kept) != toxic[i] for i in range(2000, 3000)]) > 0.97


def test_terms_that_tell_nothing_alone(spark, make_documents):
    """The label is 1 if exactly one of two made-up words is there; without vectors half of it is guessed."""
    rng, texts, toxic = random.Random(8), [], []
    for _ in range(3000):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(rng.choices(WORDS, k=12) + ["blorkish"] * one + ["quantlings"] * other))
        toxic.append(int(one != other))
    docs = make_documents(texts)
    model = learn_toxicity(docs, labelled(spark, "toxic", toxic).where("doc_id < 2000"))
    held_out = docs.where("doc_id >= 2000")
    assert agreement(score_toxicity(held_out, model).collect(), toxic) > 0.97
    model.vector[:] = 0
    assert agreement(score_toxicity(held_out, model).collect(), toxic) < 0.8


def test_quality_tells_shouting_and_symbols_from_prose(spark, make_documents):
    rng, texts, good = random.Random(2), [], []
    for i in range(900):
        words, kind = rng.choices(WORDS, k=rng.randrange(5, 80)), i % 3
        texts.append(" ".join([w.upper() + "!!" for w in words] if kind == 1 else [w + "%%" for w in words] if kind == 2 else words))
        good.append(int(kind == 0))
    docs = make_documents(texts)
    model = learn_quality(docs, labelled(spark, "quality", good).where("doc_id < 600"))
    assert agreement(score_quality(docs.where("doc_id >= 600"), model).collect(), good) > 0.98


def test_additive_model_learns_pairs():
    x = np.random.default_rng(4).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.93


@pytest.mark.parametrize("learn, score, column", [(learn_toxicity, score_toxicity, "toxic"), (learn_quality, score_quality, "quality")])
def test_odd_texts_and_labels(spark, make_documents, odd_texts, learn, score, column):
    docs = make_documents(odd_texts).withColumnRenamed("lang", "label").withColumnRenamed("n_chars", "score")
    n = len(odd_texts)
    labels = labelled(spark, column, [i % 2 for i in range(n)]).union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, x int"))
    for known in (labels, labels.limit(0), labels.where(f"{column} = 0")):
        rows = score(docs, learn(docs, known)).collect()
        assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
    model = learn(docs, labels)
    rows = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert rows[0] == rows[1] and rows[3] == rows[4]
    assert score(docs.limit(0), model).collect() == []


def test_samples_are_bounded(spark, make_documents):
    docs = make_documents(["x"] * 5000)
    assert 300 < labelled_sample(docs, labelled(spark, "toxic", [0] * 5000), "toxic", 500).count() < 700
