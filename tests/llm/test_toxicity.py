import random
from itertools import product

import numpy as np
import pyarrow as pa

from carewright.llm import toxicity
from carewright.llm.text import document_words


def test_weak_insults_far_apart_add_up(spark):
    # Made-up documents of invented words; the invented insults also occur in clean texts, so each is weak evidence.
    rng = random.Random(5)
    plain = ["".join(rng.choice(["ka", "lo", "mi", "te", "ru", "so"]) for _ in range(4)) for _ in range(400)]
    insults = ["grumpf", "znorkel", "bwacko", "druxig"]

    def text(gap):
        words = []
        while len(words) < 900:
            words += [*rng.choices(plain, k=rng.randint(*gap)), rng.choice(insults)]
        return " ".join(words)

    rare, often = (200, 400), (30, 50)
    rows = [(i, text(often if i % 4 == 0 else rare), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 160], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id"]).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i] == toxic for i, _, toxic in rows if i >= 160]) > 0.95


def test_evidence_is_rarely_high_by_chance():
    rng = np.random.default_rng(1)
    chance = [toxicity.evidence(-np.log(np.cumsum(rng.exponential(size=50)))) for _ in range(4000)]
    assert np.mean(np.array(chance) > 3) < np.exp(-3)
    assert toxicity.evidence(np.full(20, 1.0)) > toxicity.evidence(np.full(2, 1.0))


def test_words_with_similar_hashes_have_own_scores(spark):
    # Made-up words, of which two have the first 18 bits of their hashes in common: one is only in clean texts, one only in toxic ones.
    words = ["".join(x) for x in product("bdfgklmn", "aeiou", "rstv", "aeiou", "bdfg")]
    [(_, _, hashes)] = document_words(pa.array([" ".join(words)]), letters=True)
    order = np.argsort(hashes)
    near = int(np.flatnonzero(np.diff(hashes[order] >> np.uint64(46)) == 0)[0])
    clean, toxic = order[near], order[near + 1]
    rows = [(i, " ".join([words[toxic if i % 2 else clean], *words[i::40]] * 5), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scores = toxicity.scores_of(model, hashes[None, [clean, toxic]])
    assert scores[0] < -toxicity.DRIFT and scores[1] > 0


def test_segments_against_direct_search():
    def best_first(scores, start):
        """The run with the highest sum, then the same on both sides of it."""
        sums = {(a, b): scores[a : b + 1].sum() for a in range(len(scores)) for b in range(a, len(scores))}
        if not sums or max(sums.values()) <= 0:
            return []
        a, b = max(sums, key=lambda run: (round(sums[run], 9), run[0] - run[1]))
        return best_first(scores[:a], start) + [(start + a, start + b, round(float(sums[a, b]), 5))] + best_first(scores[b + 1 :], start + b + 1)

    rng = np.random.default_rng(4)
    for _ in range(150):
        scores = rng.normal(-0.2, 1, rng.integers(0, 25))
        assert [(a, b, round(s, 5)) for a, b, s in toxicity.maximal_segments(scores, 0.0)] == best_first(scores, 0)


def test_odd_rows_and_tables(spark):
    # Made-up texts, with an invented insult.
    texts = ["ka lo grumpf", "ka lo mi", "ka lo mi", None, "", "12 !", "mi " * 50_000, "grumpf " * 50_000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    for some_docs, some_labels in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        rows = toxicity.score(some_docs, toxicity.fit(some_docs, some_labels), ["doc_id"]).collect()
        assert len(rows) == some_docs.count()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
