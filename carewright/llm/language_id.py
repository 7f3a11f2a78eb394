"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a linear classifier over hashed byte
n-grams tells the languages whose bit is 1 from those whose bit is 0.  A text's predicted bits
seldom all agree with one codeword, so the nearest one is chosen, each bit weighing by how
well its classifier separates the languages; a text nearly as close to a second codeword is
flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewright.llm.text import blocks, only_letters, utf8

UNDETERMINED = "und"
GRAMS = (2, 4)  # bytes
BUCKETS = 1 << 16
SMOOTHING = 0.5
SHARPNESS = 4.0  # how fast loss falls as a bit's margin grows


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # bits x buckets of log odds
    scale: np.ndarray  # bits: mean margin of the languages' own text
    trust: np.ndarray  # bits: share of the separation, sums to 1


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash buckets of the n-grams that end at each byte, one row for each length."""
    wide = np.concatenate([np.full(3, 32, np.uint8), only_letters(data)]).astype(np.uint32)
    code, out = np.zeros(len(data), np.uint32), []
    for back in range(max(GRAMS)):
        code = code | (wide[3 - back : 3 - back + len(data)] << np.uint32(8 * back))
        if back + 1 in GRAMS:
            out.append((((code + np.uint32(back)) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.intp))
    return np.stack(out)


def gram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``(lang, bucket, n)``: how often each n-gram bucket occurs in each language's texts."""

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, at, data, _ in blocks(*utf8(batch.column(0))):
                grams = _grams(data)
                for k in range(len(at) - 1):
                    total = found.setdefault(langs[row + k], np.zeros(BUCKETS, np.int64))
                    total += np.bincount(grams[:, at[k] : at[k + 1]].ravel(), minlength=BUCKETS)
        for name, total in found.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(bucket), pa.string()), "bucket": bucket, "n": total[bucket]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    return known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(n: int) -> np.ndarray:
    """Codewords of -1 and 1 for ``n`` languages, far apart; no bit is the same for all.

    Up to 5 languages use every way to split them in two, more use about 12 bits for each
    doubling, drawn with a fixed seed; the draw with the most distant nearest pair is kept.
    """
    if n <= 5:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1).astype(np.int8)
    rng, bits = np.random.default_rng(0), int(12 * np.ceil(np.log2(n)))
    best, apart = None, -1
    for _ in range(50):
        draw = rng.choice(np.array([-1, 1], np.int8), (n, bits))
        draw = draw[:, abs(draw.sum(0, dtype=int)) < n]
        near = (draw.shape[1] - np.max(draw.astype(int) @ draw.T - np.eye(n, dtype=int) * 10**6)) // 2
        if near > apart:
            best, apart = draw, near
    return best


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a language.

    The counts are summed on the executors; the driver gets at most one number for each
    language and bucket.
    """
    counts = gram_counts(docs, text, lang).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BUCKETS), SMOOTHING)
    table[np.searchsorted(names, counts["lang"]) if len(names) else [], counts["bucket"].astype(int)] += counts["n"]
    share = table / table.sum(1, keepdims=True) if len(names) else table
    codes = codewords(len(names))
    if codes.shape[1] == 0:
        return LanguageModel(names, codes, np.zeros((0, BUCKETS), np.float32), np.ones(0), np.ones(0))
    ones = (codes == 1).T.astype(float)
    yes, no = ones @ share / ones.sum(1, keepdims=True), (1 - ones) @ share / (1 - ones).sum(1, keepdims=True)
    weights = np.log(yes) - np.log(no)
    margins = (share @ weights.T) * codes  # of each language's own text, positive where right
    scale = np.maximum(margins.mean(0), 1e-9)
    trust = np.maximum(margins.min(0), 1e-3 * scale)
    return LanguageModel(names, codes, weights.astype(np.float32), scale, trust / trust.sum())


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword, its share of the belief, and that of the runner-up.

    ``margins``: documents x bits.
    """
    z = SHARPNESS * (margins / model.scale)[:, None, :] * model.codes[None]
    loss = (np.logaddexp(0, -z) * model.trust).sum(2)
    belief = np.exp(-SHARPNESS * (loss - loss.min(1, keepdims=True)))
    belief /= belief.sum(1, keepdims=True)
    ranked = np.sort(belief, axis=1)
    best = loss.argmin(1)
    return best, ranked[:, -1], ranked[:, -2] if belief.shape[1] > 1 else np.zeros(len(best))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text", min_lead: float = 0.2) -> DataFrame:
    """``keep`` columns of every row plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    ``ambiguous``: the best language leads the second by less than ``min_lead``.  A text that is
    null or has no letter is ``und`` with score 0 and not ambiguous, as is every text when no
    language was learned.  Whole texts are read, however long.
    """

    by_bucket = np.ascontiguousarray(model.weights.T)  # all bits of a bucket side by side

    def score(batches):
        for batch in batches:
            n = batch.num_rows
            total, size = np.zeros((n, len(model.weights))), np.zeros(n)
            for row, at, data, _ in blocks(*utf8(batch.column("__text"))):
                grams = _grams(data)
                rows = slice(row, row + len(at) - 1)
                size[rows] += np.diff(at) * len(GRAMS)
                some = np.flatnonzero(np.diff(at))
                if len(some) and len(model.weights):
                    margins = sum(by_bucket.take(g, axis=0) for g in grams)
                    total[row + some] += np.add.reduceat(margins, at[some], axis=0, dtype=np.float64)
            known = batch.column("__letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, first, second = np.zeros(n, int), np.zeros(n), np.zeros(n)
            if known.any():
                best[known], first[known], second[known] = decode(model, total[known] / size[known, None])
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in range(len(keep))), pa.array(names, pa.string()), pa.array(first), pa.array(known & (first - second < min_lead))],
                names=[*keep, "lang_pred", "score", "ambiguous"],
            )

    letters: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.col(text).alias("__text"), letters.alias("__letters"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return rows.mapInArrow(score, f"{fields}, lang_pred string, score double, ambiguous boolean")
