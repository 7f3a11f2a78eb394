from itertools import combinations

import numpy as np
import pytest

from carewright.llm import packing, token_counts


def test_encoded_lengths(spark):
    rows = [(1, "Hello world"), (2, None), (3, ""), (4, "a  b\n\n c <|endoftext|> it's 12,5 \n"), (5, "word " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as tokens")
    got = {r.doc_id: r.tokens for r in token_counts.encoded_lengths(docs, ["doc_id"], token_counts.default_ranks()).collect()}
    encoding = token_counts._encoding(token_counts.default_ranks())
    assert got == {i: len(encoding.encode_ordinary(t or "")) for i, t in rows}
    assert encoding.decode(encoding.encode_ordinary(rows[3][1])) == rows[3][1]


def test_histogram_against_brute_force(spark):
    sizes = np.random.default_rng(0).integers(0, 5000, 400).tolist() + [0, 0, 70000] + [12] * 200
    histogram = token_counts.length_histogram(spark.createDataFrame([(x,) for x in sizes], "tokens long"))
    rows = {r.limit: r for r in histogram.collect()}
    assert set(rows) == set(sizes)
    for limit, r in rows.items():
        assert (r.documents, r.longer) == (sizes.count(limit), sum(x > limit for x in sizes))
        assert r.fitting_tokens == sum(x for x in sizes if x <= limit)
        assert r.truncated_tokens == sum(min(x, limit) for x in sizes)
        assert r.fitting_share == pytest.approx(sum(x <= limit for x in sizes) / len(sizes))
    for r in token_counts.totals_at(histogram, [0, 11, 3333, 10**6]).collect():
        assert r.truncated_tokens == sum(min(x, r.limit) for x in sizes)
    assert token_counts.quantile(histogram, 0.5) == sorted(sizes)[(len(sizes) + 1) // 2 - 1]


def test_bounds_are_optimal():
    rng = np.random.default_rng(1)
    for buckets in (1, 2, 3, 9):
        lengths, counts = np.unique(rng.integers(1, 60, 8)), rng.integers(1, 9, 8)
        counts = counts[: len(lengths)]
        padded = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
        most = min(buckets, len(lengths))
        best = min(padded([*c, lengths[-1]]) for c in combinations(lengths[:-1].tolist(), most - 1))
        assert padded(packing.best_bounds(lengths, counts, buckets)) == best


def test_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 100)
    rng = np.random.default_rng(2)
    rows = [(i, int(x)) for i, x in enumerate(rng.integers(1, 3000, 500))] + [(1000, 9000), (1001, 0), (1002, None), (None, 5), (1, 5), (1, 5)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, tokens long"), budget=6000, buckets=5).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)
    assert sorted(((r.doc_id, r.tokens) for r in got), key=key) == sorted(rows, key=key)
    batches = {}
    for r in got:
        if not r.tokens:
            assert r.batch is None
            continue
        assert r.tokens <= r.padded_length
        batches.setdefault(r.batch, []).append(r)
    assert all(sorted(r.place for r in b) == list(range(len(b))) for b in batches.values())
    assert all(len(b) == 1 or sum(r.padded_length for r in b) <= 6000 for b in batches.values())
    lengths = {b[0].padded_length for b in batches.values()}
    assert len(lengths) <= 5
    for length in lengths:
        partial = [b for b in batches.values() if b[0].padded_length == length and len(b) < max(1, 6000 // length)]
        assert len(partial) <= 1


def test_empty(spark):
    none = spark.createDataFrame([], "doc_id long, tokens long")
    assert packing.pack(none).count() == 0
    assert token_counts.length_histogram(none).count() == 0
