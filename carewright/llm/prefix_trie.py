"""Trie of conversations that begin alike: which turns are shared, by how many, and what that saves.

Every distinct sequence of first turns is a node; the root is the empty sequence.  Conversations
are dealt to shards by ranges of their ids.  A shard keeps a bitset of conversations for each
(position, turn).  Going down from the root, a node's bitset is intersected with those of the
turns that its conversations take next: every non-empty result is a child, its bits are counted,
and what stops here makes up the node's end list.

Shards then add up: nodes of equal turns have equal keys, whatever shard they come from.  The
smallest conversation of a node owns it, so sums over a subtree are taken in the shards and each
node counts once.  No group of conversations, however alike, has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.storage import write_once

SHARD = 1024  # conversations whose bitsets are kept together
SHARD_TURNS = 200_000  # the same for their turns; a longer conversation has a shard of its own


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row for each node.  ``ends``: the conversations that stop at a node, in pieces.

    ``nodes``: ``key``, ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens``.  ``ends``: ``key``, ``conv_ids`` (ascending); the
    pieces of a node don't overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def bitset_trie(turns: list[list[bytes]]) -> Iterator[tuple[int, int, bytes, int, int]]:
    """Nodes of some conversations in depth-first order: parent's number, depth, key, members, ends.

    Members and ends are bitsets: bit i stands for ``turns[i]``.
    """
    postings: dict[tuple[int, bytes], int] = {}
    stops: dict[int, int] = {}
    for i, steps in enumerate(turns):
        for at in enumerate(steps):
            postings[at] = postings.get(at, 0) | 1 << i
        stops[len(steps)] = stops.get(len(steps), 0) | 1 << i
    open_ = [(-1, 0, b"", (1 << len(turns)) - 1)]
    number = 0
    while open_:
        parent, depth, key, members = open_.pop()
        ends = members & stops.get(depth, 0)
        yield parent, depth, key, members, ends
        rest = members ^ ends
        while rest:
            some = (rest & -rest).bit_length() - 1
            step = turns[some][depth]
            child = members & postings[depth, step]
            rest ^= child
            open_.append((number, depth + 1, hashlib.blake2b(key + step, digest_size=16).digest(), child))
        number += 1


def _bits(members: int) -> list[int]:
    """Numbers of the bits that are set, ascending."""
    data = np.frombuffer(members.to_bytes((members.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


_PART = "shard long, number int, parent int, last int, depth int, key binary, first long, n_convs long, size long, ends array<long>"


def _shard_rows(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> pa.RecordBatch:
    rows = []
    for parent, depth, key, members, ends in bitset_trie(turns):
        first = (members & -members).bit_length() - 1
        size = sizes[first][depth - 1] if depth else 0
        rows.append([ids[0], len(rows), parent, 0, depth, key, ids[first], members.bit_count(), size, [ids[i] for i in _bits(ends)]])
    for row in reversed(rows):  # the last node below each
        row[3] = max(row[3], row[1])
        if row[2] >= 0:
            rows[row[2]][3] = max(rows[row[2]][3], row[3])
    types = [pa.int64(), *[pa.int32()] * 4, pa.binary(), *[pa.int64()] * 3, pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in _PART.split(", ")])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of the shards of a partition that is sorted by conversation and place."""
    ids: list[int] = []
    turns: list[list[bytes]] = []
    sizes: list[list[int]] = []
    held = 0
    for batch in batches:
        for conversation, step, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not ids or ids[-1] != conversation:
                if len(ids) == SHARD or held >= SHARD_TURNS:
                    yield _shard_rows(ids, turns, sizes)
                    ids, turns, sizes, held = [], [], [], 0
                ids.append(conversation)
                turns.append([])
                sizes.append([])
            if step is not None:
                turns[-1].append(step)
                sizes[-1].append(size)
                held += 1
    if ids:
        yield _shard_rows(ids, turns, sizes)


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of whole shards, from rows sorted by shard and number."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        shards = held.column("shard").to_numpy()
        whole = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
        if whole:
            yield from _subtree_rows(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield from _subtree_rows(held)


def _subtree_rows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    column = lambda name: rows.column(name).to_numpy()
    shards = column("shard")
    start = np.searchsorted(shards, shards)  # where each row's shard begins
    last, parent, owned = start + column("last"), start + column("parent"), column("owned")
    inner = column("parent") >= 0

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.where(owned, values, 0)))
        return total[last + 1] - total[np.arange(len(last))]

    children = np.bincount(parent[inner & owned], minlength=len(last))
    owner = column("conv_id")
    columns = {
        "key": rows.column("key").combine_chunks(),
        "parent_conv_id": pa.array(owner[parent], pa.int64(), mask=~(inner & owned)),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(below(column("leaf").astype(np.int64)), pa.int64()),
        "saved_tokens": pa.array(below(column("saved")), pa.int64()),
    }
    yield from pa.table(columns).to_batches()


def prefix_trie(turns: DataFrame, conversation: str = "conv_id", place: str = "turn", role: str = "role", text: str = "text") -> PrefixTrie:
    """The trie of all conversations.

    Turns are equal if role and text are; null counts as empty.  A conversation's turns follow
    each other by ``place``, those with the same one by a hash of their content.  A row without a place is
    no turn; a conversation that has no others belongs to the root alone.  Rows without a conversation
    are left out, and no rows give no nodes.  ``saved_tokens`` sums over a subtree, for each node, the
    characters of its last text times the conversations that needn't repeat it.
    """
    said, words = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    step = F.unhex(F.md5(F.concat_ws(":", F.length(said), said, words)))
    there = F.col(place).isNotNull()
    steps = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"), F.col(place).alias("place"), F.when(there, step).alias("step"), F.length(words).cast("long").alias("size")
    )
    dealt = steps.repartitionByRange("conversation").sortWithinPartitions("conversation", "place", "step")
    parts = write_once(dealt.select("conversation", "step", "size").mapInArrow(_build, _PART), "trie-shards")

    merged = parts.groupBy("key").agg(
        F.min(F.struct("first", "shard", "number")).alias("owner"),
        F.max("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.size("ends")).alias("n_ends"),
        F.max("size").alias("size"),
    )
    owned = (F.col("owner.shard") == F.col("shard")) & (F.col("owner.number") == F.col("number"))
    known = parts.select("key", "shard", "number", "parent", "last").join(merged, "key").select(
        "key", "shard", "number", "parent", "last",
        F.col("owner.first").alias("conv_id"),
        owned.alias("owned"),
        (F.col("n_ends") == F.col("n_convs")).alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    sums = known.repartition("shard").sortWithinPartitions("shard", "number").mapInArrow(
        _sum_subtrees, "key binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
    )
    totals = sums.groupBy("key").agg(F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    nodes = merged.select("key", F.col("owner.first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "n_convs").join(totals, "key")
    order = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return PrefixTrie(nodes.select(order), parts.where(F.size("ends") > 0).select("key", F.col("ends").alias("conv_ids")))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, from rows sorted by key and first id, one piece at a time."""
    key, running = None, hashlib.sha256()
    for batch in batches:
        keys, digests = [], []
        for k, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k != key:
                if key is not None:
                    keys.append(key)
                    digests.append(running.hexdigest())
                key, running = k, hashlib.sha256()
            else:
                running.update(b",")
            running.update(",".join(map(str, ids)).encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [running.hexdigest()]})


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``: hash of the comma-separated ids of the conversations that stop there."""
    pieces = trie.ends.repartition("key").sortWithinPartitions("key", F.get("conv_ids", 0))
    digests = pieces.mapInArrow(_hash_lists, "key binary, ends_sha256 string")
    none = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, "key", "left").drop("key").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
