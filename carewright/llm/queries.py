"""Corpus jobs over a folder of Parquet tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.llm import language_id, mixing, near_vectors, packing, quality, repeated_passages, shingle_join, token_counts, toxicity, vector_graph, warc
from carewright.llm.tables import fold
from carewright.storage import write_once


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 3) == 1)
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.predict(docs, model, ["doc_id", "held_out"])


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its toxic passages, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = _table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id", "held_out"])


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = _table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    measured = write_once(quality.measure(docs, ["doc_id", "held_out"]), "traits")
    return quality.score(measured, quality.fit(measured, labels), ["doc_id", "held_out"])


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1 and 2 in turn, takes from each document."""
    return mixing.mix(_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that fit in, and are cut at, every context limit."""
    docs = _table(spark, folder, "documents").select("text")
    return token_counts.length_histogram(token_counts.encoded_lengths(docs, [], token_counts.default_ranks()))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training batch of every document, by its number of tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lengths = write_once(token_counts.encoded_lengths(docs, ["doc_id"], token_counts.default_ranks()), "lengths")
    return packing.pack(lengths)


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings: cosine of 0.95 or more."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), threshold=0.95)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back as one capture history.

    The table has no times; pages were captured in the order of their ids, a second apart.
    """
    pages = _table(spark, folder, "pages").withColumn("captured_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id")))
    return warc.capture_history(warc.write_archives(pages, "page_id", "url", "html", "captured_at"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth of them."""
    vectors = _table(spark, folder, "embeddings")
    return vector_graph.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: 90 % of their three-word shingles in common."""
    return shingle_join.similar_texts(_table(spark, folder, "documents"), shingle_join.Similarity(words=3, percent=90))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that stay of every document when passages of 35 words that occur elsewhere are removed."""
    kept = repeated_passages.without_repeats(_table(spark, folder, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
