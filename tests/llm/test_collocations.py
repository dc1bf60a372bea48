"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from stridewise.llm.collocations import mine_collocations


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = {}
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in candidates.items():
        longer = [b for (other, *w), b in candidates.items() if other == lang and len(w) > len(words) and words in (w[:-1], w[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top]))


def corpus():
    """Made-up texts from few words, one of them very frequent, with punctuation, blanks and capitals."""
    rng = random.Random(5)
    words = ["the"] * 12 + ["of"] * 6 + ["New", "York", "new", "city", "né", "漢字", "x" * 300, "a"] + [f"w{i}" for i in range(20)]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\xa0", " - "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(200))) for _ in range(150)]
    texts += [None, "", "..,,", "the the the the", "in the city of the kings " * 30, "in the city of the kings " * 30]
    return [(rng.choice(["en", "de", None]), t) for t in texts]


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, word int").repartition(5)
    for budget in (1 << 20, 500):
        got = sorted(map(tuple, mine_collocations(docs, 4, 60, budget).collect()))
        assert got == brute_force(rows, 4, 60)


def test_no_phrases(spark):
    schema = "lang string, text string"
    assert mine_collocations(spark.createDataFrame([], schema)).collect() == []
    assert mine_collocations(spark.createDataFrame([("en", None), (None, "one two")], schema)).collect() == []
