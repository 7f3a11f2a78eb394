import random

import corpus_pipeline


def test_each_stage_on_odd_rows(spark, tmp_path):
    # Made-up documents: invented words, one group of near copies, abuse made of one invented word.
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choice(["ka", "lo", "mi", "te", "ru"]) for _ in range(3)) for _ in range(n))
    base = say(80)
    rows = [(i, say(60), "aa", f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, base + f" end{i}", "aa", "s0") for i in range(5)]
    rows += [(200 + i, " ".join(w for x in say(20).split() for w in (x, "grumpf")), "aa", "s1") for i in range(20)]
    rows += [(300, None, None, None), (301, "", "aa", None), (302, "12 34", None, "s1"), (5, rows[5][1], "aa", "s2")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, source string, score double")
    labels = [(i, int(i >= 200)) for i in [*range(60), *range(200, 215)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    known = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    assert known.columns == docs.columns
    assert known.count() == len(rows) - 3
    clean = corpus_pipeline.without_toxic(spark, known, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == {*range(60), *range(100, 105)}
    single = corpus_pipeline.one_of_each(spark, clean, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.collect()) == [*range(60), 100]
    mixed = corpus_pipeline.mixed_sources(spark, single, str(tmp_path))
    assert mixed.columns == docs.columns
    assert 1.2 * 61 < mixed.count() < 1.8 * 61
    batches = corpus_pipeline.training_batches(spark, mixed, str(tmp_path))
    assert batches.count() == mixed.count()


def test_no_document_is_lost_for_lack_of_languages_or_own_ids(spark, tmp_path):
    # Made-up documents of invented words; rows share ids, or have none, and only some of their texts are copies.
    rng = random.Random(4)
    say = lambda n: " ".join("".join(rng.choice(["ka", "lo", "mi", "te", "ru"]) for _ in range(3)) for _ in range(n))
    a, b, c, d = (say(60) for _ in range(4))
    rows = [(1, a), (1, b), (1, a), (2, b + " end"), (None, c), (None, c), (None, d), (3, "12 34"), (4, None), (5, "lo " * 40_000), (6, "")]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    known = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    assert sorted(known.toPandas()["text"]) == sorted(t for _, t in rows if t and t != "12 34")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, known, str(tmp_path)).select("doc_id", "text").collect()]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(kept, key=key) == sorted([(1, a), (1, b), (None, c), (None, d), (5, "lo " * 40_000)], key=key)


def test_every_stage_on_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
