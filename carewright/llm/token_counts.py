"""Exact histogram of encoded document lengths, and what it answers for any context limit."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewright.storage import write_once

# How byte-pair vocabularies of this kind cut text before merging; no match spans two pieces.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPAN = 1024  # lengths whose sums are carried on together


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def encoded_lengths(docs: DataFrame, keep: list[str], ranks: str, text: str = "text") -> DataFrame:
    """``keep`` columns of every row plus ``tokens``, the length of its whole text; 0 for null.

    ``ranks``: a rank file (a token in base64 and its rank on each line) at that path on every
    machine.  Strings that look like special tokens are ordinary text.
    """

    def count(batches):
        encode = _encoding(ranks).encode_to_numpy
        for batch in batches:
            n = np.fromiter((len(encode(t.as_py(), disallowed_special=())) if t.is_valid else 0 for t in batch.column(len(keep))), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n)], names=[*keep, "tokens"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), "tokens long"])
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(count, fields)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """For every length that occurs in ``tokens``, as a context limit:

    ``documents`` of exactly that length, ``longer`` documents, ``fitting_share`` of documents that
    fit in the limit, ``fitting_tokens`` they hold, and ``truncated_tokens`` that the whole corpus
    holds with longer documents cut at the limit.

    Sums run over blocks of lengths first and then over the blocks, so no task needs them all.
    """
    counts = write_once(lengths.groupBy("tokens").agg(F.count("*").alias("documents")), "length-counts")
    counts = counts.withColumn("block", F.floor(F.col("tokens") / SPAN))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("tokens")).alias("t"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    blocks = blocks.select("block", before("d").alias("d0"), before("t").alias("t0"), F.sum("d").over(Window.partitionBy()).alias("all"))
    upto = Window.partitionBy("block").orderBy("tokens")
    fit = F.col("d0") + F.sum("documents").over(upto)
    held = F.col("t0") + F.sum(F.col("documents") * F.col("tokens")).over(upto)
    summed = counts.join(blocks, "block").withColumns({"fit": fit, "fitting_tokens": held}).withColumn("longer", F.col("all") - F.col("fit"))
    return summed.select(
        F.col("tokens").alias("limit"),
        "documents",
        "longer",
        (F.col("fit") / F.col("all")).alias("fitting_share"),
        "fitting_tokens",
        (F.col("fitting_tokens") + F.col("longer") * F.col("tokens")).alias("truncated_tokens"),
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``longer``, ``fitting_tokens`` and ``truncated_tokens`` for any limits, whether they occur or not.

    Between two lengths that occur only the cut of the longer documents grows.
    """
    wanted = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "at long")
    below = wanted.join(histogram, F.col("limit") <= F.col("at"), "left").groupBy("at").agg(F.max(F.struct("limit", "longer", "fitting_tokens")).alias("h"))
    everything = histogram.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"))
    longer = F.coalesce("h.longer", "n")
    held = F.coalesce("h.fitting_tokens", F.lit(0))
    return below.join(everything).select(F.col("at").alias("limit"), longer.alias("longer"), held.alias("fitting_tokens"), (held + longer * F.col("at")).alias("truncated_tokens"))


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("fitting_share") >= share).agg(F.min("limit")).first()[0]
