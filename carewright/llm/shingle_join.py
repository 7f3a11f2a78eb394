"""Join of texts whose sets of word n-grams (shingles) have a high Jaccard similarity.

Texts are dealt to tiles.  A tile holds texts of one band of set sizes that also agree on a few
minimum hashes; similar texts share at least one tile, but for a chance below one in a billion
for each pair.  Within a tile two texts are compared in two steps: hashed bitmaps of their
sets bound from above how much can be in common, and only pairs that this leaves open have
their sorted shingles intersected exactly.

Groups of thousands of near copies would make a pair for every two of them.  So each text is
first compared with one other of its tiles only, the one most like everything around it, which in
a group of edited copies is their original.  What is connected then needs no more comparisons.
The second pass compares the bitmaps of all that are still apart inside its tasks, and only
pairs that these leave open come out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.llm.components import components
from carewright.llm.tables import sent_if_short
from carewright.llm.text import document_words, mix
from carewright.storage import write_once

ROWS = 4  # minimum hashes that a tile's texts share
MISS = 1e-9  # chance that a pair right at the threshold shares no tile
PORTION = 400  # texts compared with the same one in a task
BLOCK = 2_000  # texts on each side of a comparison of bitmaps in a task
BLOCK_BYTES = 32 << 20  # the same for the size of their bitmaps
PAIRS = 1 << 20  # pairs looked at in one array operation


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; similar from ``percent`` per cent of the union in common."""

    words: int = 5
    percent: int = 80

    @property
    def tiles(self) -> int:
        return int(np.ceil(np.log(MISS) / np.log(1 - (self.percent / 100) ** ROWS)))

    def holds(self, common: int, a: int, b: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)


def shingles(offsets: np.ndarray, words: np.ndarray, n: int) -> list[np.ndarray]:
    """Each document's sorted distinct shingles; all its words form one if there are fewer than ``n``."""
    lengths = np.diff(offsets)
    whole = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        whole[: len(words) - k] = mix(whole[: len(words) - k] + words[k:] + np.uint64(k + 1))
    out = []
    for start, size in zip(offsets[:-1].tolist(), lengths.tolist()):
        if size >= n:
            some = np.sort(whole[start : start + size - n + 1])
            out.append(some[np.append(True, some[1:] != some[:-1])])
        elif size:
            short = np.uint64(size)
            for w in words[start : start + size]:
                short = mix(np.array([short * np.uint64(31) + w]))[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def minima(items: np.ndarray, steps: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Smallest value of ``step * item + salt`` over all items, for each step and salt."""
    low = np.full(len(steps), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(items), 4096):
        np.minimum(low, (items[at : at + 4096] * steps[:, None] + salts[:, None]).min(1), out=low)
    return low


def bitmap(items: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set: bit i tells whether an odd number of items hash to i.

    About one bit for each item, in a power of two of 64-bit words, so that maps of different
    sizes can be folded onto each other.
    """
    bits = 64 << max(0, int(np.ceil(np.log2(max(len(items), 1) / 64))))
    odd = np.bincount((items >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many items at least are in one of two sets only, from their bitmaps.

    An item of both leaves the parity of their combined bitmap alone; any other flips one bit.
    """
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def profiles(docs: DataFrame, rule: Similarity, key: str, text: str) -> DataFrame:
    """``id``, set size ``n``, set digest ``same``, minimum hashes ``least`` and ``bits`` of every row."""
    count = rule.tiles * ROWS
    steps = mix(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    salts = mix(np.arange(1000, 1000 + count, dtype=np.uint64)).astype(np.uint32)

    def measure(batches):
        for batch in batches:
            n, same, least, bits = [], [], [], []
            for _, at, words in document_words(batch.column(1)):
                for items in shingles(at, words, rule.words):
                    n.append(len(items))
                    digest = np.array([items.sum(), np.bitwise_xor.reduce(mix(items + np.uint64(7))), len(items)], np.uint64)
                    same.append(digest.tobytes())
                    if len(items):
                        lows = minima(items.astype(np.uint32), steps, salts).astype(np.uint64).reshape(-1, ROWS)
                        for k in range(1, ROWS):
                            lows[:, 0] = mix(lows[:, 0]) + lows[:, k]
                        least.append(mix(lows[:, 0] + np.arange(rule.tiles, dtype=np.uint64)).view(np.int64))
                        bits.append(bitmap(items).tobytes())
                    else:
                        least.append([])
                        bits.append(b"")
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(least, pa.list_(pa.int64())), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "same", "least", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, "id long, n long, same binary, least array<long>, bits binary")


def _may_hold(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Drop pairs ``(a, b)`` whose bitmaps differ in too many bits to be similar."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("bits").alias(f"bits{c}"))

    def bound(batches):
        for batch in batches:
            na, nb = batch.column("na").to_numpy(), batch.column("nb").to_numpy()
            maps = zip(batch.column("bitsa").to_pylist(), batch.column("bitsb").to_pylist())
            apart = np.fromiter((least_difference(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in maps), np.int64, len(na))
            common = (na + nb - apart) // 2
            keep = pa.array(100 * common >= rule.percent * (na + nb - common))
            yield batch.select(["a", "b"]).filter(keep)

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(bound, "a long, b long")


def _similar(pairs: DataFrame, docs: DataFrame, rule: Similarity, key: str, text: str) -> DataFrame:
    """The pairs ``(a, b)`` that are similar, by exact intersection of their sorted shingles.

    Only texts that occur in a pair are read again.  Each ``a`` meets its partners in portions, so
    that one with very many is spread over tasks.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / PORTION).alias("portions"))
    dealt = write_once(pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("portions")).alias("portion")), "pairs")
    firsts = dealt.select("a", "portion").distinct().select(F.col("a").alias("id"), "a", "portion", F.lit(0).alias("side"))
    places = write_once(firsts.union(dealt.select(F.col("b").alias("id"), "a", "portion", F.lit(1).alias("side"))), "places")
    ids = write_once(places.select("id").distinct(), "pair-ids")

    def cut(batches):
        for batch in batches:
            sets = [s.tobytes() for _, at, words in document_words(batch.column(1)) for s in shingles(at, words, rule.words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "items"])

    def intersect(batches):
        group, firsts = None, []
        for batch in batches:
            a, b, out = [], [], []
            for x, portion, side, i, items in zip(*(c.to_pylist() for c in batch.columns)):
                if (x, portion) != group:
                    group, firsts = (x, portion), []
                items = np.frombuffer(items, np.uint64)
                if side == 0:
                    firsts.append(items)
                elif any(rule.holds(len(np.intersect1d(f, items, assume_unique=True)), len(f), len(items)) for f in firsts):
                    out.append((x, i))
            a, b = zip(*out) if out else ([], [])
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(sent_if_short(ids), "id", "left_semi")
    sets = rows.mapInArrow(cut, "id long, items binary")
    meeting = sets.join(sent_if_short(places), "id").select("a", "portion", "side", "id", "items")
    ordered = meeting.repartition("a", "portion").sortWithinPartitions("a", "portion", "side")
    return write_once(ordered.mapInArrow(intersect, "a long, b long").distinct(), "similar")


def _open_pairs(ids, n, part, upper, outside, row, column, start, end, bits: pa.Array, rule: Similarity):
    """Pairs of rows and columns of the same tile, in different parts, that bitmaps don't rule out.

    Every text's tile reaches from ``start`` to ``end``.  Yields the ids, the smaller one first.
    """
    bits = bits.cast(pa.large_binary())
    _, offsets, data = bits.buffers()
    at = np.frombuffer(offsets, np.int64)[bits.offset : bits.offset + len(bits) + 1] // 8
    maps, width = np.frombuffer(data, np.uint64, len(data) // 8), np.diff(at)
    rows = np.flatnonzero(row)
    ends = np.cumsum((end - start)[rows])
    for some in np.split(rows, np.searchsorted(ends, np.arange(PAIRS, ends[-1] if len(ends) else 0, PAIRS))):
        many = (end - start)[some]
        x = np.repeat(some, many)
        y = np.arange(len(x)) + np.repeat(start[some] - np.cumsum(many) + many, many)
        # Two that are both outside of the main part come up twice; two of the upper band also share a tile of their own.
        keep = column[y] & (part[x] != part[y]) & ~(upper[x] & upper[y]) & (~outside[y] | (ids[x] < ids[y]))
        keep &= 100 * np.minimum(n[x], n[y]) >= rule.percent * np.maximum(n[x], n[y])
        x, y = x[keep], y[keep]
        swap = width[x] < width[y]
        x, y = np.where(swap, y, x), np.where(swap, x, y)
        shapes = width[x] << 32 | width[y]
        for shape in np.unique(shapes):
            wide, narrow = int(shape) >> 32, int(shape) & 0xFFFFFFFF
            alike = np.flatnonzero(shapes == shape)
            for k in range(0, len(alike), max(1, 4 * PAIRS // wide)):
                i, j = x[alike[k : k + max(1, 4 * PAIRS // wide)]], y[alike[k : k + max(1, 4 * PAIRS // wide)]]
                folded = maps[at[i][:, None] + np.arange(wide)].reshape(len(i), -1, narrow)
                apart = np.bitwise_count(np.bitwise_xor.reduce(folded, axis=1) ^ maps[at[j][:, None] + np.arange(narrow)]).sum(1, dtype=np.int64)
                common = (n[i] + n[j] - apart) // 2
                near = 100 * common >= rule.percent * (n[i] + n[j] - common)
                yield np.minimum(ids[i], ids[j])[near], np.maximum(ids[i], ids[j])[near]


def _still_apart(placed: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs ``(a, b)`` in different parts of a tile that may be similar by their bitmaps.

    Any such pair has a text outside of the tile's largest part.  These are the rows of a grid whose
    columns are all texts of the tile; a large tile's grid is cut into blocks, each a task's work.
    """
    parts = placed.groupBy("tile", "part").agg(F.count("*").alias("size"), F.sum("n").alias("items"))
    most = F.max(F.struct("size", "part", "items"))
    mains = parts.groupBy("tile").agg(most.alias("most"), F.sum("size").alias("size"), F.sum("items").alias("items"), F.count("*").alias("parts"))
    blocks = lambda size, items: (1 + F.greatest(F.floor(size / BLOCK), F.floor(items / 4 / BLOCK_BYTES))).cast("int")
    mains = mains.where("parts > 1").select(
        "tile",
        F.col("most.part").alias("main"),
        blocks(F.col("size") - F.col("most.size"), F.col("items") - F.col("most.items")).alias("down"),
        blocks(F.col("size"), F.col("items")).alias("across"),
    )
    place = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    mixed = placed.join(mains, "tile").withColumn("outside", F.col("part") != F.col("main")).withColumn("r", place("down")).withColumn("c", place("across"))
    as_row = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda j: cell(F.col("r"), j))
    as_column = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: cell(i, F.col("c")))
    cells = F.explode(F.when(F.col("outside"), F.array_union(as_row, as_column)).otherwise(as_column)).alias("cell")
    dealt = mixed.join(sets.select("id", "bits"), "id").select("tile", cells, "id", "n", "part", "upper", "outside", "r", "c", "bits")
    dealt = dealt.select(
        "tile", "cell.i", "cell.j", "id", "n", "part", "upper", "outside", (F.col("outside") & (F.col("r") == F.col("cell.i"))).alias("row"), (F.col("c") == F.col("cell.j")).alias("column"), "bits"
    )

    def compare(batches):
        def found(block: pa.RecordBatch, edges: np.ndarray):
            start, end = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
            columns = [block.column(c).to_numpy(zero_copy_only=False) for c in ("id", "n", "part", "upper", "outside", "row", "column")]
            for a, b in _open_pairs(*columns, start, end, block.column("bits"), rule):
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

        left = None
        for batch in batches:
            if left is not None:
                batch = pa.Table.from_batches([left, batch]).combine_chunks().to_batches()[0]
            if not len(batch):
                continue
            keys = [batch.column(c).to_numpy() for c in ("tile", "i", "j")]
            edges = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            last = int(edges[-1]) if len(edges) else 0
            if last:
                yield from found(batch.slice(0, last), np.append(0, edges))
            left = batch.slice(last)
        if left is not None:
            yield from found(left, np.array([0, len(left)]))

    ordered = dealt.repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def similar_texts(docs: DataFrame, rule: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``.

    The component is the smallest key that can be reached over similar texts, the text's own
    included.  Texts without words, and null ones, have no shingles and are similar to nothing.
    Equal sets are compared once.  Rows that repeat a key count as one text with several
    versions: what is similar to any of them is linked to all.  A null key has a null component.
    """
    known = write_once(profiles(docs, rule, key, text), "profiles")
    filled = known.where("n > 0 and id is not null")
    one = F.min_by(F.struct("n", "least", "bits"), "id").alias("set")
    equal = write_once(filled.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), one), "equal-sets")
    sets = equal.select("id", "set.*")
    first_of = equal.where("copies > 1").select("same", F.col("id").alias("a"))
    twins = filled.select("same", F.col("id").alias("b")).join(first_of, "same").where("a <> b").select("a", "b")

    # Similar sets differ in size by at most a band, so each enters the tiles of its band and the next.
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / rule.percent)) + 1e-9)
    entry = sets.select("id", "n", F.explode("least").alias("hash"), band.alias("band"))
    entry = entry.select("id", "n", "hash", "band", F.explode(F.array(F.lit(False), F.lit(True))).alias("upper"))
    entry = entry.select("id", "n", "upper", F.xxhash64("hash", F.col("band") + F.col("upper").cast("int")).alias("tile"))
    shared = entry.groupBy("tile").agg(F.count("*").alias("members"), F.min("upper").alias("idle")).where("members > 1 and not idle")
    tiles = write_once(entry.join(shared, "tile").select("tile", "id", "n", "upper", "members"), "tiles")

    # The text that shares most hashes with others leads its tiles.
    weights = tiles.groupBy("id").agg(F.sum("members").alias("weight"))
    leads = tiles.join(weights, "id").groupBy("tile").agg(F.max(F.struct("weight", (-F.col("id")).alias("below"))).alias("lead"))
    votes = tiles.join(leads, "tile").select("id", "lead.weight", (-F.col("lead.below")).alias("lead")).where("id <> lead")
    votes = votes.groupBy("id", "lead").agg(F.count("*").alias("votes"), F.max("weight").alias("weight"))
    closest = votes.groupBy("id").agg(F.max_by("lead", F.struct("votes", "weight", -F.col("lead"))).alias("a")).select("a", F.col("id").alias("b"))
    first = _similar(_may_hold(write_once(closest, "closest"), sets, rule), docs, rule, key, text)

    placed = tiles.join(components(first), "id", "left").select("tile", "id", "n", "upper", F.coalesce("component", "id").alias("part"))
    rest = write_once(_still_apart(write_once(placed, "placed"), sets, rule), "still-apart")
    second = _similar(rest, docs, rule, key, text)

    joined = components(first.union(second).union(twins)).withColumnRenamed("id", "of")
    result = known.join(joined, F.col("id") == F.col("of"), "left")
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
