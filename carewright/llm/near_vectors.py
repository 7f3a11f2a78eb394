"""All pairs of vectors with a high cosine, by products of 8-bit tiles.

The vectors are dealt to blocks and every pair of blocks is a tile, a task of its own.  A tile
first multiplies vectors rounded to 8-bit integers.  Each vector's rounding error is known
exactly, which bounds how far such a product can be from the true cosine, so only pairs
that may reach the threshold are computed again in double precision.  Pairs never leave their
tile: it returns how many links each vector has, and just enough of them to connect what
belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.llm.components import components, join_all
from carewright.storage import write_once

BLOCK = 6_000  # vectors
STRIP = 256  # rows of a tile multiplied at a time


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the step of each row, and the length of each row's rounding error."""
    step = np.abs(unit).max(1) / 127
    rounded = np.rint(unit / step[:, None]).astype(np.int8)
    return rounded, step, np.linalg.norm(unit - rounded * step[:, None], axis=1)


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float, same: bool):
    """Index pairs of unit rows of ``x`` and ``y`` with a cosine of at least ``threshold``.

    Yields them strip by strip.  ``same``: the tile is a block with itself, so each pair comes once.

    With x = a + e and y = b + f, where a and b are the rounded rows, the true product differs
    from that of a and b by e.y + a.f, which is at most |e| + (1 + |e|) |f|.
    """
    (qx, sx, ex), (qy, sy, ey) = quantise(x), quantise(y)
    right = qy.astype(np.float32).T  # sums of products of 8-bit integers are exact in it up to 1,000 dimensions
    kind = np.float32 if x.shape[1] <= 1000 else np.float64
    for at in range(0, len(x), STRIP):
        rows = slice(at, at + STRIP)
        rough = (qx[rows].astype(kind) @ right.astype(kind, copy=False)) * sx[rows, None].astype(kind)
        # The smallest rough product with which a column may still reach the threshold; the last term covers float32.
        least = (threshold - ex[rows].max() - (1 + ex[rows].max()) * ey - 1e-5) / sy
        i, j = np.nonzero(rough >= least.astype(kind))
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 18):
            a, b = i[part : part + (1 << 18)], j[part : part + (1 << 18)]
            true = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            yield a[true], b[true]


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str):
    """Whether a vector has components, all of them finite, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` other vectors have a cosine of ``threshold`` or more; ``component_id`` is the smallest
    key that links lead to, itself included, and ``kept`` whether that is the vector's own.  Vectors
    that are null, empty, zero or not finite have no links, nor have vectors of different
    dimensions with each other.  Equal vectors are compared once, whatever their number.  Rows that
    repeat a key with the same vector are one vector; each comes back with the same result.
    """
    given = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    rows = write_once(given.where(usable("v") & F.col("id").isNotNull()).distinct(), "vectors")
    groups = write_once(rows.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    blocks = 1 + groups.count() // BLOCK
    own = F.pmod(F.xxhash64("first", "v"), F.lit(blocks)).cast("int")
    # Block b takes part in the tiles (b, c) for every c: as rows where b <= c, as columns elsewhere.
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = groups.withColumn("own", own).select("*", F.size("v").alias("dimensions"), other.alias("other"))
    tiled = dealt.select("dimensions", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "first", "copies", "v")

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        i, j, own = (tile.column(c).to_numpy() for c in ("i", "j", "own"))
        x, first, copies = _unit(tile.column("v").chunk(0)), tile.column("first").to_numpy(), tile.column("copies").to_numpy()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        same = bool(i[0] == j[0])
        links, parent = np.zeros(len(first), np.int64), np.arange(len(first))
        for a, b in tile_links(x[left], x[right], threshold, same):
            a, b = left[a], right[b]
            links += np.bincount(a, copies[b], len(links)).astype(np.int64) + np.bincount(b, copies[a], len(links)).astype(np.int64)
            parent = join_all(parent, a, b)
        found = np.flatnonzero((links > 0) | (parent != np.arange(len(parent))))
        return pa.table({"first": first[found], "n": links[found], "to": first[parent[found]]})

    found = write_once(tiled.groupBy("dimensions", "i", "j").applyInArrow(compare, "first long, n long, to long"), "vector-links")
    linked = found.groupBy("first").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("first").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "first")
    groups = groups.join(linked, "first", "left").join(joined, "first", "left")
    result = groups.select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    known = given.withColumn("ok", usable("v")).join(result.withColumn("ok", F.lit(True)), ["v", "ok"], "left")
    component = F.coalesce("component_id", "id")
    return known.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
