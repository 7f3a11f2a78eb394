"""Turn a raw corpus into training batches, stage by stage.

Every stage takes ``(spark, docs, folder)``, works on all documents that the one before it kept, and
is written to the shared folder before the next begins.  ``folder`` holds the Parquet tables that
a stage learns from.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.llm import language_id, mixing, packing, shingle_join, token_counts, toxicity
from carewright.llm.tables import sent_if_short
from carewright.storage import write_once


def _where(docs: DataFrame, judge: Callable[[DataFrame, list[str], str], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` for which ``judge``, called with the columns to keep and that of the text, meets a condition.

    Columns have other names meanwhile, so they can't clash with those that ``judge`` adds.
    """
    plain = [f"column_{i}" for i in range(len(docs.columns))]
    judged = judge(docs.toDF(*plain), plain, plain[docs.columns.index("text")])
    return judged.where(condition).select(plain).toDF(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: without text, or without a single letter.

    Where no document names its language there is none to tell apart, and all with letters stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _where(docs, lambda d, keep, text: language_id.predict(d, model, keep, text), f"lang_pred <> '{language_id.UNDETERMINED}'")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return _where(docs, lambda d, keep, text: toxicity.score(d, model, keep, text), "predicted = 0")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows that share an id or have none are told apart by their place in the order of ids, so they go
    only if their texts are copies.
    """
    key, keyed = "doc_id", docs
    odd = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if not write_once(odd, "repeated-ids").isEmpty():
        key = "__place"
        keyed = write_once(docs.orderBy(F.col("doc_id").asc_nulls_last(), "text").withColumn(key, F.monotonically_increasing_id()), "numbered")
    groups = shingle_join.similar_texts(keyed, key=key)
    copies = write_once(groups.where(F.col(key) != F.col("component_id")).select(key), "near-copies")
    return keyed.join(sent_if_short(copies), key, "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share of the words."""
    taken = mixing.mix(docs).where("size > 0 and taken <> size").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("times"))
    times = F.coalesce("__times", F.lit(1))
    repeats = write_once(taken.groupBy("doc_id").agg(F.max("times").alias("times")), "repeats").toDF("__id", "__times")
    dealt = docs.join(sent_if_short(repeats), F.col("doc_id") == F.col("__id"), "left").where(times > 0)
    return dealt.select(*docs.columns, F.explode(F.sequence(F.lit(1), times)).alias("__copy")).drop("__copy")


def training_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of a token budget, with the place of every document in them."""
    lengths = token_counts.encoded_lengths(docs, ["doc_id"], token_counts.default_ranks())
    return packing.pack(write_once(lengths, "lengths"))


STAGES = [
    ("language", known_languages),
    ("toxicity", without_toxic),
    ("near copies", one_of_each),
    ("mixture", mixed_sources),
    ("batches", training_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
