"""Approximate nearest neighbours by inner product, on a pruned directed graph for each shard.

A vector's neighbours are proposed by searching the graph built so far.  Of the proposals only
diverse ones keep an edge: one is dropped if another kept neighbour is clearly closer to it than
the vector itself.  A query walks the graph from its centre, always from the best vectors
seen, until the best ``beam`` of them have all been visited.

Searches of many vectors advance together, a few array operations a step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewright.llm.near_vectors import usable
from carewright.storage import write_once

SHARD = 12_000  # vectors of a graph
QUERIES = 20_000  # searched in a graph by one task
DEGREE = 32
BUILD_BEAM = 64
SLACK = 1.2  # how much closer another neighbour must be for an edge to be dropped
STEP = 256  # searches that advance together
FAR = np.float32(np.inf)


def search(x: np.ndarray, edges: np.ndarray, start: int, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` with the largest products with each row of ``q``: indices and minus the products.

    Nearest first; -1 and infinity where fewer than ``beam`` were reached.
    """
    n, width = len(q), 4
    seen = np.zeros((n, len(x) + 1), bool)
    seen[:, [start, -1]] = True  # index -1 is no vector
    ids = np.full((n, beam), -1)
    cost = np.full((n, beam), FAR)
    ids[:, 0], cost[:, 0] = start, -(q @ x[start])
    open_ = np.zeros((n, beam), bool)
    open_[:, 0] = True
    active = np.arange(n)
    while len(active):
        rank = np.argsort(~open_[active], axis=1, kind="stable")[:, :width]
        now = np.take_along_axis(open_[active], rank, 1)
        from_ = np.where(now, np.take_along_axis(ids[active], rank, 1), -1)
        open_[active[:, None], rank] = False
        new = np.where(from_[:, :, None] >= 0, edges[from_], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        found = -np.matmul(x[new], q[active][:, :, None])[:, :, 0]
        found[new < 0] = FAR
        all_ids, all_cost = np.hstack([ids[active], new]), np.hstack([cost[active], found])
        all_open = np.hstack([open_[active], new >= 0])
        best = np.argsort(all_cost, axis=1, kind="stable")[:, :beam]
        ids[active], cost[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_cost, best, 1)
        open_[active] = np.take_along_axis(all_open, best, 1)
        active = active[open_[active].any(1)]
    return ids, cost


def prune(x: np.ndarray, centre: np.ndarray, pool: np.ndarray, slack: float) -> np.ndarray:
    """Keep at most ``DEGREE`` diverse neighbours of each centre from its pool; -1 fills up."""
    pool = np.sort(np.where(pool == centre[:, None], -1, pool), axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
    points = x[pool]
    squares = (points**2).sum(2)
    own = x[centre]
    away = np.maximum(squares + (own**2).sum(1)[:, None] - 2 * np.matmul(points, own[:, :, None])[:, :, 0], 0)
    away[pool < 0] = FAR
    between = np.maximum(squares[:, :, None] + squares[:, None] - 2 * np.matmul(points, points.transpose(0, 2, 1)), 0)
    kept, alive, rows = np.full((len(centre), DEGREE), -1), away.copy(), np.arange(len(centre))
    for k in range(DEGREE):
        best = alive.argmin(1)
        there = alive[rows, best] < FAR
        if not there.any():
            break
        kept[there, k] = pool[there, best[there]]
        alive[rows, best] = FAR
        alive[(slack**2 * between[rows, best] <= away) & there[:, None]] = FAR
    return kept


def build(x: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges (rows x ``DEGREE``, -1 for none) and the vector nearest to the centre."""
    n, rng = len(x), np.random.default_rng(seed)
    start = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    edges = np.full((n, DEGREE), -1)
    if n <= DEGREE + 1:
        for i in range(n):
            edges[i, : n - 1] = np.delete(np.arange(n), i)
        return edges, start
    edges[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    turn = rng.permutation(n)
    for at in range(0, n, STEP):
        some = turn[at : at + STEP]
        near, _ = search(x, edges, start, x[some], BUILD_BEAM)
        edges[some] = prune(x, some, np.hstack([near, edges[some]]), SLACK)
        # Every new edge is offered in the other direction too.
        to, back = edges[some].ravel(), np.repeat(some, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        offers = np.full((len(nodes), count.max()), -1)
        offers[np.repeat(np.arange(len(nodes)), count), np.arange(len(to)) - np.repeat(first, count)] = back
        for part in range(0, len(nodes), STEP):
            cut = slice(part, part + STEP)
            edges[nodes[cut]] = prune(x, nodes[cut], np.hstack([edges[nodes[cut]], offers[cut]]), SLACK)
    return edges, start


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lifted(x: np.ndarray) -> np.ndarray:
    """One more component, so that all rows are equally long and products order them as distances do."""
    squares = (x**2).sum(1)
    return np.hstack([x, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def index(vectors: DataFrame, key: str, vector: str, copies: int) -> DataFrame:
    """The graphs: a row for each different vector, with its shard, place, edges and smallest keys.

    Of equal vectors the ``copies`` smallest keys are listed, which is all that a search for fewer
    neighbours can return.  They are picked in portions first, so a vector that a large part of
    the rows share never meets in one task.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(usable("v") & F.col("id").isNotNull())
    smallest = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, copies)
    portions = rows.groupBy("v", F.pmod(F.xxhash64("id"), F.lit(256)).alias("portion")).agg(smallest(F.collect_set("id")).alias("ids"))
    distinct = write_once(portions.groupBy("v").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")), "distinct-vectors")
    shards = 1 + distinct.count() // SHARD
    dealt = distinct.select(F.size("v").alias("dimensions"), F.pmod(F.xxhash64("v"), F.lit(shards)).alias("shard"), "v", "ids")

    def link(shard: pa.Table) -> pa.Table:
        edges, start = build(_lifted(_matrix(shard.column("v"))))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(edges.ravel().astype(np.int32)), DEGREE).cast(pa.list_(pa.int32()))
        place = np.arange(len(edges))
        return shard.append_column("place", pa.array(place)).append_column("centre", pa.array(place == start)).append_column("edges", lists)

    kind = rows.schema["v"].dataType.simpleString()
    schema = f"dimensions int, shard long, v {kind}, ids array<long>, place long, centre boolean, edges array<int>"
    return write_once(dealt.groupBy("dimensions", "shard").applyInArrow(link, schema), "vector-graphs")


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, beam: int = 200) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    Nearest is the largest inner product, in double precision on the vectors as given; of equal
    ones the smaller key comes first.  A query is never its own neighbour.  Vectors that are null,
    empty, zero or not finite take no part, and those of other dimensions can't be neighbours.
    """
    graphs = index(vectors, key, vector, k + 1)
    asked = queries.select(F.col(key).alias("query_id"), F.col(vector).alias("q")).where(usable("q") & F.col("query_id").isNotNull()).distinct()
    asked = write_once(asked, "queries")
    parts = 1 + asked.count() // QUERIES
    places = write_once(graphs.select("dimensions", "shard").distinct(), "shards")
    left = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("dimensions", "shard", "part")
    right = asked.select(F.size("q").alias("dimensions"), F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"), "query_id", "q")
    right = right.join(places, "dimensions").groupBy("dimensions", "shard", "part")

    def walk(graph: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if graph.num_rows and asked.num_rows:
            graph = graph.sort_by("place")
            x, q = _matrix(graph.column("v")), _matrix(asked.column("q"))
            edges = _matrix(graph.column("edges")).astype(np.int64)
            ids, names = graph.column("ids").to_pylist(), asked.column("query_id").to_pylist()
            start = int(graph.column("centre").to_numpy().argmax())
            lifted, plain = _lifted(x), np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32)
            for at in range(0, len(q), STEP):
                found, _ = search(lifted, edges, start, plain[at : at + STEP], max(beam, k + 1))
                exact = np.einsum("ijk,ik->ij", x[found], q[at : at + STEP])
                exact[found < 0] = -np.inf
                for name, near, scores in zip(names[at : at + STEP], found, exact):
                    best = np.argsort(-scores, kind="stable")
                    best = best[scores[best] >= scores[best[min(k, len(best) - 1)]]]  # ties at the end stay
                    pairs = [(-scores[b], i) for b in best if near[b] >= 0 for i in ids[near[b]] if i != name]
                    for score, i in sorted(pairs)[:k]:
                        out["query_id"].append(name), out["vec_id"].append(i), out["score"].append(-score)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    found = left.cogroup(right).applyInArrow(walk, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
