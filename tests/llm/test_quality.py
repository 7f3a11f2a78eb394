import numpy as np

from carewright.llm import additive_model, quality


def test_model_finds_single_features_and_pairs():
    rng = np.random.default_rng(2)
    x = rng.random((6000, 5))
    y = ((x[:, 0] > 0.6) | ((x[:, 1] > 0.5) & (x[:, 3] > 0.5))).astype(float)
    model = additive_model.fit(x[:4000], y[:4000])
    assert (1, 3) in model.pairs
    assert np.mean((model.predict(x[4000:]) >= 0.5) == y[4000:]) > 0.97
    # A prediction is the sum of one table entry for each feature and pair, looked up one by one.
    side = additive_model.BINS // additive_model.COARSE
    for row in x[4000:4050]:
        bins = [int(np.sum(edges <= value)) for edges, value in zip(model.edges, row)]
        total = model.base + sum(table[b] for table, b in zip(model.tables, bins)) + sum(t[bins[i] // side, bins[j] // side] for (i, j), t in model.pairs.items())
        assert np.isclose(model.predict(row[None])[0], 1 / (1 + np.exp(-total)))


def test_best_cut_against_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(50):
        g, h = rng.normal(size=12), rng.random(12)
        gain = lambda part: g[part].sum() ** 2 / (h[part].sum() + additive_model.PENALTY)
        gains = [gain(slice(None, c)) + gain(slice(c, None)) - gain(slice(None)) for c in range(1, 12)]
        found = additive_model._split(g, h)
        assert np.isclose(found[0], max(gains)) and found[1] == 1 + int(np.argmax(gains))


def traits(text):
    """Traits of a text counted one by one."""
    data = (text or "").encode()
    letters = "".join(c if c.isalpha() or not c.isascii() else " " for c in (text or "").lower()).split()
    count = lambda chars: sum(chr(b) in chars for b in data if b < 128)
    size = max(len(data), 1)
    symbols = [b for b in data if 33 <= b <= 126 and not chr(b).isalnum() and chr(b) not in ",."]
    return [
        np.log1p(len(letters)), len(data) / max(len(letters), 1), sum(65 <= b <= 90 for b in data) / size, count("0123456789") / size, count("!") / size,
        count(".,") / size, len(symbols) / size, count("|") / size, sum(b >= 128 for b in data) / size, count("\n") / size,
        len(set(letters)) / max(len(letters), 1), max([letters.count(w) for w in set(letters)], default=0) / max(len(letters), 1),
    ]


def test_traits_and_odd_rows(spark):
    texts = ["One two, TWO.\nthree 3!", "é|à | b_c d-e", None, "", " \n", "12 34", "go " * 40_000 + "on", "go", "go"]
    docs = spark.createDataFrame([(i // 2, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, traits string, score double")
    found = [r.traits for r in quality.measure(docs.coalesce(1), ["doc_id"]).collect()]
    np.testing.assert_allclose(found, [traits(t) for t in texts], rtol=1e-5)

    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1), (0, 1)], "doc_id long, quality int")
    for some_docs, some_labels in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        measured = quality.measure(some_docs, ["doc_id"])
        rows = quality.score(measured, quality.fit(measured, some_labels), ["doc_id"]).collect()
        assert len(rows) == some_docs.count()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
