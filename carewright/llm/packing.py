"""Pack documents of similar length into batches of a token budget, with least padding.

All documents of a batch are padded to the upper bound of their length bucket.  The bounds come
from dynamic programming over the histogram of all lengths, so no other choice of as many
buckets pads less.  Within a bucket every batch but the last is full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewright.storage import write_once

EXACT = 1024  # lengths up to here are cells of their own
FINENESS = 64  # cells for each doubling beyond
SHARD = 20_000  # documents numbered together


def _cell(length: str):
    """Histogram cell of a length: the length itself, then ever wider ranges.

    Their number grows with the logarithm of the longest document, so the histogram stays small.
    """
    above = F.floor(F.log2(F.greatest(F.col(length), F.lit(1)) / EXACT) * FINENESS) + 1
    return F.when(F.col(length) <= EXACT, F.col(length)).when(F.col(length) > EXACT, EXACT + above).cast("long")


def best_bounds(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that need the least padding.

    ``longest`` and ``counts``: greatest length and number of documents of each cell, ascending.
    """
    n = len(longest)
    seen = np.append(0, np.cumsum(counts)).astype(float)
    cost = np.append(0.0, longest * seen[1:])  # padded tokens of the first cells in one bucket
    choices = []
    for _ in range(min(buckets, n) - 1):
        best, choice = cost.copy(), np.zeros(n + 1, int)
        for end in range(1, n + 1):
            options = cost[:end] + longest[end - 1] * (seen[end] - seen[:end])
            choice[end] = int(options.argmin())
            best[end] = options[choice[end]]
        cost = best
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(longest[end - 1]))
        end = int(choice[end])
    if end > 0:
        bounds.append(int(longest[end - 1]))
    return sorted(bounds)


def pack(lengths: DataFrame, key: str = "doc_id", length: str = "tokens", budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """One row per document: ``key``, its length, ``padded_length``, ``batch`` and ``place`` in it.

    ``batch`` is text, ``<padded length>-<number>``.  The documents of a batch, padded, hold at most
    ``budget`` tokens; one that is longer than the budget forms a batch of its own.  Documents
    without tokens, or of unknown length, need no training step: their batch is null.  Rows are
    dealt to batches by a hash, so each mixes all sources, and reruns agree; rows that repeat a
    key have places of their own.
    """
    held = lengths.select(key, length, F.coalesce(_cell(length), F.lit(0).cast("long")).alias("cell"))
    cells = held.where("cell > 0").groupBy("cell").agg(F.max(length).alias("longest"), F.count("*").alias("n")).orderBy("cell").toPandas()
    bounds = best_bounds(cells["longest"].to_numpy(np.int64), cells["n"].to_numpy(np.int64), buckets) if len(cells) else []
    padded = F.coalesce(*[F.when(F.col(length) <= b, F.lit(b)) for b in bounds], F.lit(None)) if bounds else F.lit(None)
    shards = 1 + int(cells["n"].sum()) // SHARD
    order = F.xxhash64(F.lit(42), key)
    dealt = held.withColumns({"padded_length": F.when(F.col("cell") > 0, padded).cast("long"), "order": order, "shard": F.pmod(order, F.lit(shards))})
    known = write_once(dealt, "dealt")
    # Documents are numbered shard by shard; each shard starts where those before it end.
    sizes = known.where("padded_length is not null").groupBy("padded_length", "shard").agg(F.count("*").alias("n"))
    start = F.coalesce(F.sum("n").over(Window.partitionBy("padded_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = known.where("padded_length is not null").join(sizes.select("padded_length", "shard", start.alias("start")), ["padded_length", "shard"])
    within = F.row_number().over(Window.partitionBy("padded_length", "shard").orderBy("order", key, length)) - 1
    full = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    number = F.col("start") + within
    placed = numbered.withColumn("number", number).select(
        key, length, "padded_length", F.concat_ws("-", "padded_length", F.floor(F.col("number") / full)).alias("batch"), (F.col("number") % full).alias("place")
    )
    empty = known.where("padded_length is null").select(key, length, "padded_length", F.lit(None).cast("string").alias("batch"), F.lit(None).cast("long").alias("place"))
    return placed.union(empty)
