"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.storage import write_once


def roots(parent: np.ndarray) -> np.ndarray:
    """Follow parents to the top; every parent is at most its child."""
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def join_all(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` for all i; each set's root is its smallest member."""
    while True:
        parent = roots(parent)
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def _forest(links: DataFrame) -> DataFrame:
    """Replace the links that share a partition by as few that connect the same nodes."""

    def shrink(batches):
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            a = np.concatenate([a, batch.column(0).to_numpy()])
            b = np.concatenate([b, batch.column(1).to_numpy()])
            nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
            parent = join_all(np.arange(len(nodes)), at[: len(a)], at[len(a) :])
            child = np.flatnonzero(parent != np.arange(len(nodes)))
            a, b = nodes[child], nodes[parent[child]]
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return links.mapInArrow(shrink, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; the component is its smallest id.

    Each round hangs all neighbours of a node on the smallest of them, in turn those above and
    those below it, until nothing changes (the alternating star method).  A node with very many
    neighbours is handled by an aggregate and a join, never by one task.
    """
    links = write_once(_forest(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a <> b")), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = write_once(small.where("a <> b").distinct(), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
