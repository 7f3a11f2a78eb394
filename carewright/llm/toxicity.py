"""Toxic passages as maximum-scoring segments of a text.

Every word has a score: how much likelier it, or its stem, is in toxic than in clean documents,
smoothed by a Dirichlet prior that follows the corpus, less a fixed drift, so that ordinary
text falls and a run of abuse rises.  One linear scan finds a text's segments of maximal sum.
How many segments of such a sum clean text has by chance is counted on labelled documents, and
beyond the sums seen there it decays exponentially.  A document's evidence is how unlikely its
best segments are together, so many weak insults far apart count as much as one outburst; a
logistic curve fitted on labelled documents turns that into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.llm.tables import bounded_labels
from carewright.llm.text import document_words
from carewright.storage import write_once

GATHERED = 1 << 20  # words counted at a time
PRIOR = 0.03  # prior belief that both classes use words alike, as a share of the corpus
CERTAINTY = 2.5  # standard errors that a word's log odds must clear
DRIFT = 1.0
STEMS = (4, 6)  # bytes at a word's start that count as a token too, for inflected words
STEP = 0.125  # width of the cells in which segments are counted by their sum
SEEN = 5  # segments of clean text from which on their number is trusted


def _log_moments(r: int) -> list[float]:
    """Logs of the mean of exp(t * sum of the ``r`` highest surprises) in clean text, for t in ``TILTS``.

    Numbers of segments expected by chance are the arrival times of a Poisson process of rate 1,
    and a surprise is minus the log of one.  Given the r-th, those before it are uniform.
    """
    return [math.lgamma(r * (1 - t)) - math.lgamma(r) - (r - 1) * math.log(1 - t) for t in TILTS]


TILTS = np.append(np.arange(64) / 64, [0.99, 0.995, 0.999])
SIZES = [1]  # numbers of best segments that are tried together; no text has more than the last
while SIZES[-1] < 1 << 31:
    SIZES.append(max(SIZES[-1] + 1, SIZES[-1] * 5 // 4))
LOG_MOMENTS = np.array([_log_moments(r) for r in SIZES])
SIZES = np.array(SIZES)


@dataclass
class ToxicityModel:
    words: np.ndarray  # hashes of the words and stems that tell the classes apart, ascending, and the greatest hash
    scores: np.ndarray  # theirs; all other words have the neutral score
    rate: float  # of decay of the number of segments beyond the sums in ``expected``
    expected: np.ndarray  # log of the segments per word of clean text with a sum of 0, STEP, 2 * STEP... or more
    slope: float
    offset: float


def word_counts(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """``(word, clean, toxic)``: how often clean and toxic documents use each word and stem, by its 64-bit hash."""

    def counted(hashes, sides):
        words, at = np.unique(np.concatenate(hashes), return_inverse=True)
        toxic = np.bincount(at, np.concatenate(sides), len(words)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "clean": np.bincount(at, minlength=len(words)) - toxic, "toxic": toxic})

    def count(batches):
        hashes, sides, size = [], [], 0
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for row, at, words in document_words(batch.column(0), letters=True, stems=STEMS):
                hashes.append(words.ravel())
                sides.append(np.tile(np.repeat(toxic[row : row + len(at) - 1], np.diff(at)), len(words)))
                size += words.size
                if size >= GATHERED:
                    yield counted(hashes, sides)
                    hashes, sides, size = [], [], 0
        if size:
            yield counted(hashes, sides)

    rows = labelled.select(F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("toxic"))
    found = rows.mapInArrow(count, "word long, clean long, toxic long")
    return found.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def word_scores(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Score of every word from ``counts`` (2 x words; clean, toxic) and those of all words together.

    The log odds ratio shrinks towards 0 by its standard error, so a word seen only a few times
    says nothing, whichever documents it was in.
    """
    smooth = counts + PRIOR * counts.sum(0) + 1e-9
    odds = np.log(smooth) - np.log(np.maximum((totals + PRIOR * totals.sum())[:, None] - smooth, 1e-9))
    ratio, error = odds[1] - odds[0], np.sqrt((1 / smooth).sum(0))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - CERTAINTY * error, 0) - DRIFT


def telling_words(counts: DataFrame, totals: np.ndarray) -> DataFrame:
    """``(word, clean, score)`` of the words whose score isn't neutral, a short list."""

    def judge(batches):
        for batch in batches:
            scores = word_scores(np.stack([batch.column(c).to_numpy() for c in (1, 2)]).astype(float), totals)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=["word", "clean", "score"]).filter(pa.array(scores != -DRIFT))

    return counts.select("word", "clean", "toxic").mapInArrow(judge, "word long, clean long, score double")


def scores_of(model: ToxicityModel, hashes: np.ndarray) -> np.ndarray:
    """Score of each word: the highest of its own and its stems' (rows of ``hashes``)."""
    at = np.searchsorted(model.words, hashes)
    return np.where(model.words[at] == hashes, model.scores[at], np.float32(-DRIFT)).max(0)


def decay_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive x at which the mean of exp(x * score) over ordinary words is 1."""
    mean = lambda x: float(np.log(np.maximum(share @ np.exp(np.minimum(x * scores, 600)), 1e-300)))
    if not (scores[share > 0] > 0).any() or share @ scores >= 0:
        return 1.0
    low, high = 0.0, 1.0
    while mean(high) < 0 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 0 else (low, middle)
    return max(high, 1e-3)


def maximal_segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """All disjoint segments of maximal sum, of at least ``least``: first item, last item, sum.

    One pass from left to right: each positive item either opens a candidate or is merged with
    earlier ones whenever that gives a larger sum (the linear-time algorithm of Ruzzo and Tompa).
    """
    total = np.append(0.0, np.cumsum(scores, dtype=np.float64))
    first, last, low, high, before = [], [], [], [], []
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, total[i], total[i + 1]
        j = len(low) - 1
        while True:
            while j >= 0 and low[j] >= left:
                j = before[j]
            if j < 0 or high[j] >= right:
                break
            start, left, j_next = first[j], low[j], before[j]
            del first[j:], last[j:], low[j:], high[j:], before[j:]
            j = j_next
        first.append(start), last.append(i), low.append(left), high.append(right), before.append(j)
    return [(a, b, float(h - lo)) for a, b, lo, h in zip(first, last, low, high) if h - lo >= least]


def surprises(model: ToxicityModel, sums: np.ndarray, words: int) -> np.ndarray:
    """Minus the log of how many segments as good chance would give a text of that length, for each sum."""
    last = len(model.expected) - 1
    seen = model.expected[np.minimum(sums / STEP, last).astype(np.intp)]
    return model.rate * np.maximum(0, sums - last * STEP) - seen - math.log(max(words, 1))


def evidence(found: np.ndarray) -> float:
    """Minus the log of the chance that the best segments of a clean text are as surprising together, 0 at least.

    ``found``: the surprise of every segment.  Each number of best ones is judged by the sum
    of their surprises (Chernoff's bound), less a charge for the numbers tried before; the best counts.
    """
    sizes = int(np.searchsorted(SIZES, len(found), side="right"))
    if sizes == 0:
        return 0.0
    total = np.cumsum(np.sort(found)[::-1])[SIZES[:sizes] - 1]
    bounds = (total[:, None] * TILTS - LOG_MOMENTS[:sizes]).max(1) - 2 * np.log(1 + np.arange(sizes))
    return max(0.0, float(bounds.max()))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve; a light penalty keeps separable data finite."""
    if len(x) == 0:
        return 0.0, -2.0
    a = np.stack([x, np.ones(len(x))])
    w = np.array([0.0, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ a, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p) + 1e-9)) @ a.T + 0.01 * np.eye(2), a @ (p - y) + 0.01 * w)
        w = w - np.clip(step, -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_labels: int = 200_000) -> ToxicityModel:
    """Learn from the labelled rows of ``docs``, of which ``max_labels`` are used at most.

    That bound keeps the list of labels small enough to send to every executor, so texts are
    never shuffled.
    """
    known = bounded_labels(labels.select(key, label), key, label, max_labels).withColumnRenamed(label, "__label")
    rows = docs.select(key, text).join(F.broadcast(known), key)
    counts = write_once(word_counts(rows, text, "__label"), "word-counts")
    totals = np.array([n or 0 for n in counts.agg(F.sum("clean"), F.sum("toxic")).first()], float)
    telling = telling_words(counts, totals).toPandas()
    words, scores, clean = telling["word"].to_numpy(np.int64).view(np.uint64), telling["score"].to_numpy(float), telling["clean"].to_numpy(float)
    share = np.append(clean, totals[0] - clean.sum() + 1e-9)
    rate = decay_rate(np.append(scores, -DRIFT), share / share.sum())
    order = np.argsort(words)
    last = np.uint64(0xFFFFFFFFFFFFFFFF)  # so that every hash has a place in the list
    model = ToxicityModel(np.append(words[order], last), np.append(scores[order], -DRIFT).astype(np.float32), rate, np.zeros(1), 1.0, 0.0)
    model.expected = segments_expected(rows.where("__label <= 0"), model, text)
    seen = _scan(rows, model, ["__label"], text, np.inf).select("__label", "evidence").toPandas()
    model.slope, model.offset = fit_logistic(seen["evidence"].to_numpy(float), (seen["__label"] > 0).to_numpy(float))
    return model


def _segments(column: pa.Array, model: ToxicityModel):
    """Row, number of words and maximal segments of every text."""
    for row, at, hashes in document_words(column, letters=True, stems=STEMS):
        scores = scores_of(model, hashes)
        for k in range(len(at) - 1):
            yield row + k, int(at[k + 1] - at[k]), maximal_segments(scores[at[k] : at[k + 1]], 0.0)


def segments_expected(clean: DataFrame, model: ToxicityModel, text: str) -> np.ndarray:
    """The model's ``expected``, counted on clean documents."""

    def count(batches):
        for batch in batches:
            cells, total = [], 0
            for _, words, segments in _segments(batch.column(0), model):
                total += words
                cells += [int(s / STEP) for _, _, s in segments]
            cell, n = np.unique(np.array(cells, np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": np.append(-1, cell), "n": np.append(total, n)})

    found = clean.select(F.col(text).alias("text")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    words = max(int(found["n"][found["cell"] < 0].sum()), 1)
    found = found[found["cell"] >= 0]
    as_good = np.bincount(found["cell"].astype(int), found["n"].astype(int), minlength=1)[::-1].cumsum()[::-1]
    return np.log(np.maximum(as_good[: max(1, int((as_good >= SEEN).sum()))], 1) / words)


def _scan(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str, surprise: float) -> DataFrame:
    passage = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("evidence", pa.float64())]))

    def scan(batches):
        for batch in batches:
            total, found = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for row, words, segments in _segments(batch.column(len(keep)), model):
                if segments:
                    each = surprises(model, np.array([s for _, _, s in segments]), words)
                    total[row] = evidence(each)
                    found[row] = [{"first_word": a, "last_word": b, "evidence": e} for (a, b, _), e in zip(segments, each.tolist()) if e >= surprise]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total), pa.array(found, passage)], names=[*keep, "evidence", "passages"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    schema = f"{fields}, evidence double, passages array<struct<first_word: int, last_word: int, evidence: double>>"
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(scan, schema)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", chance: float = 0.01) -> DataFrame:
    """``keep`` columns of every row plus ``score`` (0 to 1), ``predicted`` and ``passages``.

    All segments add to the score, also those too weak to be listed.
    ``passages``: every segment of which chance would give fewer than ``chance`` in a text of
    that length, by its first and last word (runs of letters, from 0).  Whole texts are scanned.
    A null, empty or wordless text gives no evidence and so the lowest score.
    """
    found = _scan(docs, model, keep, text, -float(np.log(chance)))
    p = 1 / (1 + F.exp(-(model.slope * F.col("evidence") + model.offset)))
    return found.select(*keep, p.alias("score"), (p >= 0.5).cast("int").alias("predicted"), "passages")
