import numpy as np
import pytest

from carewright.llm import language_id

# Invented syllables, a set for each made-up language.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["ür", "ens", "acht"], "cc": ["zzo", "ppi", "gno"]}


def sentence(lang, rng, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(1)
    rows = [(sentence(lang, rng, 30), lang) for lang in SYLLABLES for _ in range(20)]
    return language_id.fit(spark.createDataFrame(rows + [(None, "aa"), ("", "bb"), ("x", None)], "text string, lang string"))


def test_held_out_texts_and_odd_rows(spark, model):
    rng = np.random.default_rng(2)
    rows = [(i, sentence(lang, rng, 12), lang, "mine") for i, lang in enumerate(list(SYLLABLES) * 10)]
    odd = [(100, None, None, None), (101, "", None, None), (102, "12 - 34", None, None), (None, "kalomi", None, "x"), (103, "kalomi " * 30000, "aa", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language_id.predict(docs, model, ["doc_id", "lang"]).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert got[None].lang_pred == got[103].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_mixed_text_is_ambiguous(spark, model):
    rng = np.random.default_rng(3)
    share = [" ".join([sentence("aa", rng, n), sentence("bb", rng, 40 - n)]) for n in range(0, 41)]
    rows = language_id.predict(spark.createDataFrame(list(enumerate(share)), "i int, text string"), model, ["i"]).orderBy("i").collect()
    flagged = [r.i for r in rows if r.ambiguous]
    assert flagged and 0 < min(flagged) and max(flagged) < 40


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit(empty)
    assert language_id.predict(empty, model, ["doc_id"]).count() == 0
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language_id.predict(some, model, ["doc_id"]).first().lang_pred == "und"
    one = language_id.fit(spark.createDataFrame([("abc", "only")], "text string, lang string"))
    assert language_id.predict(some, one, ["doc_id"]).first().lang_pred == "only"


@pytest.mark.parametrize("n", [2, 5, 12])
def test_codewords_differ(n):
    codes = language_id.codewords(n).astype(int)
    apart = (codes.shape[1] - codes @ codes.T) // 2
    assert apart[~np.eye(n, dtype=bool)].min() >= max(1, 2 ** (min(n, 5) - 2) // 1 if n <= 5 else 3)
    assert (abs(codes.sum(0)) < n).all()
