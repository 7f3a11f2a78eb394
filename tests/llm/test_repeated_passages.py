import random
from collections import Counter

import pytest

from carewright.llm import repeated_passages


def brute(texts, length):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("length, crowd, words", [(5, 20_000, 1 << 20), (12, 3, 50), (35, 20_000, 400), (80, 2, 1000)])
def test_against_all_windows(spark, monkeypatch, length, crowd, words):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "TREE_WORDS", words)
    rng = random.Random(length)
    some = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    passage, line = some(3 * length), some(length + 2)
    texts = [some(rng.randrange(1, 4 * length)) for _ in range(40)]
    texts += [some(rng.randrange(length)) + passage[rng.randrange(length) : rng.randrange(2 * length, 3 * length)] + some(rng.randrange(9)) for _ in range(40)]
    texts += [some(3) + line + some(2) + line for _ in range(15)] + [["the"] * length * 3, ["The"] * length, ["É x"] * (length - 1), texts[3], texts[3]]
    texts = [rng.choice([" ", "\n", " \t"]).join(t) for t in texts] + [None, "", " \n ", "Long " * 30_000]
    rows = [(None if i % 17 == 0 else i // 2, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, marks int").repartition(3)
    found = repeated_passages.without_repeats(docs, length).collect()
    expected = [(r[0], *b) for r, b in zip(rows, brute(texts, length))]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_no_rows(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
