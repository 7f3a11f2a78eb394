import random

import numpy as np
import pytest

from carewright.llm import shingle_join
from carewright.llm.components import components
from carewright.llm.shingle_join import Similarity


def shingle_set(text, n):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, rule):
    sets = {i: shingle_set(t, rule.words) for i, t in rows}
    component = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and rule.holds(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(text, rng, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("rule", [Similarity(3, 90), Similarity()])
def test_against_all_pairs(spark, rule, monkeypatch):
    monkeypatch.setattr(shingle_join, "PORTION", 7)
    monkeypatch.setattr(shingle_join, "BLOCK", 5)
    rng = random.Random(7)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 30, 120, 400]))) for _ in range(40)]
    texts = base + [edited(t, rng, rng.randrange(0, 1 + len(t.split()) // 25)) for t in base * 4]
    chain = [base[3]]
    for _ in range(12):
        chain.append(edited(chain[-1], rng, 1))
    texts += chain + [base[5]] * 30 + [None, "", " \t", "one", "ONE", "one two", "two one", "one one one one one one"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_texts(docs, rule).collect()}
    assert got == brute(rows, rule)


def test_bitmaps_bound_the_difference():
    rng = np.random.default_rng(3)
    for _ in range(200):
        pool = rng.integers(0, 2**63, 900).astype(np.uint64)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 800))) for _ in range(2))
        assert shingle_join.least_difference(shingle_join.bitmap(a), shingle_join.bitmap(b)) <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 90)] + [(200, 100), (300, 200), (7, 7)]
    random.Random(1).shuffle(links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()}
    assert got == {**{i: 10 for i in range(10, 91)}, 100: 100, 200: 100, 300: 100}
