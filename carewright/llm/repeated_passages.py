"""Find and remove passages that occur more than once in a corpus, word for word.

A passage counts from ``length`` words.  It is repeated if two suffixes of the corpus begin with it,
that is if their paths in a suffix tree part no sooner than at that depth.  The tree of a whole corpus
fits on no machine, so suffixes are split into groups by their first words, and each group's subtree is
built on its own:

* Suffixes are taken at anchors.  The anchor of a window of ``length`` words is the run of eight words in it
  with the smallest hash, so equal windows have equal anchors.  Windows in a row that share one make a segment.
* Anchors that occur once are leaves and go at once.  Segments with equal words are counted, not repeated.
* What is left of a group gets a subtree; all leaves below a node of depth ``length`` are repeated.
* A group that is too large for a task is split by longer first words, here those of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.llm.text import mix
from carewright.storage import write_once

ANCHOR = 8  # words by which suffixes are grouped
CROWD = 20_000  # different segments that one subtree is built over at most
TREE_WORDS = 1 << 20  # words worked on at a time, unless one group has more
BITS = 62  # windows of a segment at most, one bit each


def hashed_words(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, which are split at blanks and the characters 0x09 to 0x0D."""
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each one on."""
    join = lambda a, b: mix(a * np.uint64(3) + b * np.uint64(0x9E3779B97F4A7C15))
    out, k = words, 1
    while k < n:
        step = min(k, n - k)
        out = join(out[:-step], out[step:])
        k += step
    return out


def segments(words: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments of a text: hash of the anchor, hash of all words, first window, and number of windows."""
    size = min(ANCHOR, length)
    windows = runs(words, length)
    anchors = runs(words, size)
    near = np.lib.stride_tricks.sliding_window_view(anchors, length - size + 1)
    at = near.argmin(1) + np.arange(len(windows))
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    most = min(BITS, length)  # so the first and the last window hold all words
    count = np.diff(np.append(first, len(windows)))
    if len(count) and count.max() > most:
        parts = -(-count // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + nth * most
        count = np.diff(np.append(first, len(windows)))
    content = mix(windows[first] * np.uint64(5) + windows[first + count - 1] + count.astype(np.uint64))
    return anchors[at[first]].view(np.int64), content.view(np.int64), first.astype(np.int32), count.astype(np.int32)


def deep_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """Number of the suffix tree's node at a depth, for the suffix from each word on.

    The tree is descended in edges that double in length; suffixes are below the same node if they were so
    before and their next words lead to the same one.
    """
    node, k = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while k < depth:
        step = min(k, depth - k)
        node = np.unique(node[:-step] * len(words) + node[step:], return_inverse=True)[1].astype(np.int64)
        k += step
    return node


def repeated_windows(texts: list[np.ndarray], copies: np.ndarray, length: int) -> np.ndarray:
    """For each segment, a bit for every window whose words begin elsewhere too."""
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    start = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    node = deep_nodes(np.concatenate(texts), length)[start[of] + nth]
    again = np.bincount(node, weights=copies[of])[node] > 1
    return np.bitwise_or.reduceat(again.astype(np.int64) << nth, np.cumsum(counts) - counts)


def _find(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashed_words(text.as_py())
                if len(words) >= length:
                    found.append(segments(words, length))
                    ids.append(np.full(len(found[-1][0]), key, np.int64))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, np.concatenate(ids))], names=["anchor", "content", "at", "n", "text_key"])

    return find


def _fetch(length: int) -> Callable:
    """Words of the segments that are asked for."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                words = hashed_words(text.as_py()).view(np.int64)
                rows += [(w["anchor"], w["content"], w["copies"], w["texts"], words[w["at"] : w["at"] + w["n"] + length - 1]) for w in wanted]
            if rows:
                columns = list(zip(*rows))
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum([len(w) for w in columns[4]])).astype(np.int32), np.concatenate(columns[4]))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), lists], names=["anchor", "content", "copies", "texts", "words"])

    return fetch


def _trees(length: int) -> Callable:
    """Subtrees of whole groups, from rows sorted by anchor."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        anchor, content, copies, words = zip(*rows)
        repeated = repeated_windows(words, np.array(copies), length)
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(repeated)], names=["anchor", "content", "repeated"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            lists = batch.column(3)
            values, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, (anchor, content, copies) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if held > TREE_WORDS and rows[-1][0] != anchor:
                    yield solve(rows)
                    rows, held = [], 0
                rows.append((anchor, content, copies, values[at[i] : at[i + 1]].copy()))
                held += int(at[i + 1] - at[i])
        if rows:
            yield solve(rows)

    return trees


def _windows(length: int) -> Callable:
    """Every window of some segments by itself."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, copies, words in zip(*(c.to_pylist() for c in batch.columns)):
                found = runs(np.array(words, np.int64).view(np.uint64), length).view(np.int64)
                same = lambda value: np.full(len(found), value, np.int64)
                columns = [found, same(anchor), same(content), same(copies), np.int64(1) << np.arange(len(found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "anchor", "content", "copies", "bit"])

    return windows


def _remove(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, marks in zip(batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode().split()
                covers = np.zeros(len(words) + 1, np.int32)
                for mark in marks or ():
                    bits = mark["repeated"]
                    starts = np.array([mark["at"] + i for i in range(bits.bit_length()) if bits >> i & 1])
                    covers[starts] += 1
                    covers[starts + length] -= 1
                keep = np.cumsum(covers[:-1]) == 0
                texts.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode())
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    return remove


def without_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the passages of ``length`` words or more that occur anywhere else.

    Returns ``key``, ``n_words``, ``n_removed`` and the words ``kept``, joined by blanks.  All occurrences of a
    passage go, also those within one document; what counts is the corpus as given, not what is left of
    it.  Null texts have no words.  Ids are only carried along: they may be null or repeated.
    """
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text), F.length(text)).alias("text_key"))
    all_ = write_once(plain.select("text_key", "text").mapInArrow(_find(length), "anchor long, content long, at int, n int, text_key long"), "segments")

    shared = write_once(all_.groupBy("anchor").agg(F.count("*").alias("total")).where("total > 1").select("anchor"), "shared-anchors")
    found = write_once(all_.join(shared, "anchor"), "shared-segments")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "at", "n")).alias("one"))
    distinct = write_once(distinct, "different-segments")
    texts = distinct.groupBy("anchor").agg(F.count("*").alias("texts"))
    groups = write_once(distinct.join(texts, "anchor"), "groups")

    # Where all segments of an anchor are the same, all their windows are repeated.
    alike = groups.where("texts = 1").select("anchor", "content", F.expr("shiftleft(1L, one.n) - 1").alias("repeated"))
    asked = groups.where("texts > 1").groupBy(F.col("one.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("anchor", "content", "copies", "texts", F.col("one.at").alias("at"), F.col("one.n").alias("n"))).alias("wanted")
    )
    asked = write_once(asked, "asked-segments")
    one_each = plain.select("text_key", "text").join(asked, "text_key").select("text", "wanted")
    told = write_once(one_each.mapInArrow(_fetch(length), "anchor long, content long, copies long, texts long, words array<long>"), "segment-words").drop_duplicates(["anchor", "content"])

    small = told.where(F.col("texts") <= CROWD).select("anchor", "content", "copies", "words")
    by_tree = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_trees(length), "anchor long, content long, repeated long")
    split = told.where(F.col("texts") > CROWD).select("anchor", "content", "copies", "words")
    single = split.mapInArrow(_windows(length), "window long, anchor long, content long, copies long, bit long")
    again = single.groupBy("window").agg(F.sum("copies").alias("total")).where("total > 1").select("window")
    by_window = single.join(again, "window").groupBy("anchor", "content").agg(F.bit_or("bit").alias("repeated"))

    repeated = write_once(alike.union(by_tree.where("repeated <> 0")).union(by_window), "repeated")
    marks = found.join(repeated, ["anchor", "content"]).groupBy("text_key").agg(F.collect_set(F.struct("at", "repeated")).alias("marks"))
    marked = plain.join(marks, "text_key", "left").select("id", "text", "marks")
    kind = docs.schema[key].dataType.simpleString()
    return marked.mapInArrow(_remove(length), f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", key)
