import re
from collections import defaultdict

import numpy as np
import pytest

from carewright.llm import mixing


def brute_targets(size_of, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in size_of if s is not None), key=lambda s: s.encode()) + [None] * (None in size_of)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(size_of.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * size_of[s]}
        for s in full or free:
            target[s] = most * size_of[s] if full else level * weight[s]
            left -= target[s]
        free -= full or free
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(1, 60)), "hot" if i % 3 == 0 else f"s{i % 7}", 1) for i in range(900)]
    rows += [(2000 + i, "null source\x0bé", None, 1) for i in range(20)]
    rows += [(3000, None, "Z", 1), (3001, "", "Z", 1), (3002, "one", "tiny", 1), (3003, "long " * 20000, "big", 1), (3004, "x y", "big", 1)]
    return spark.createDataFrame(rows + [(7, "w w", "s0", 1)] * 3, "doc_id long, text string, source string, size int")


def test_sizes_targets_and_taken(docs):
    given, got = docs.collect(), mixing.mix(docs).collect()
    assert sorted((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in given) == sorted((r.doc_id, r["size"]) for r in got)
    source = {r.doc_id: r.source for r in given if r.doc_id != 7}
    size, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        s = source.get(r.doc_id, "s0")
        size[s] += r["size"] if r.doc_id != 7 else 0
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    known = [r for r in got if r.doc_id != 7]
    sizes = {source[r.doc_id]: r.source_size for r in known}
    target = brute_targets(sizes)
    for r in known:
        s = source[r.doc_id]
        assert r.target == pytest.approx(target[s])
        taken[s] += r.taken
        largest[s] = max(largest[s], r["size"])
    for s in set(sizes) - {"s0"}:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6, s


def test_reruns_and_order_agree(docs):
    first = sorted(map(tuple, mixing.mix(docs).collect()))
    assert first == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()))


def test_empty(spark, docs):
    assert mixing.mix(docs.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix(docs.where("doc_id = 3000")).collect()] == [0]


def test_targets_when_several_sources_stay_below_their_limit(spark):
    sizes = {"a": 100, "b": 900, "c": 800, "d": 50, "e": 1200, None: 700}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
    assert got == pytest.approx(brute_targets(sizes))
    assert sum(got.values()) == pytest.approx(1.5 * sum(sizes.values()))
