"""Document quality from measurable traits of the text, by an additive model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.llm import additive_model
from carewright.llm.additive_model import AdditiveModel
from carewright.llm.tables import bounded_labels
from carewright.llm.text import blocks, document_words, sums, utf8

TRAITS = [
    "words", "bytes_per_word", "capitals", "digits", "exclamations", "stops", "symbols", "bars",
    "non_ascii", "lines", "distinct_words", "most_frequent_word",
]


def _classes(data: np.ndarray) -> list[np.ndarray]:
    within = lambda lo, hi: data - np.uint8(lo) < hi - lo + 1
    stop = (data == ord(".")) | (data == ord(","))
    symbol = within(33, 47) | within(58, 64) | within(91, 96) | within(123, 126)
    return [within(65, 90), within(48, 57), data == ord("!"), stop, symbol & ~stop, data == ord("|"), data >= 128, data == 10]


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row plus ``traits``, an array in the order of ``TRAITS``.

    Counts of characters are shares of the text's bytes, counts of words shares of its words,
    over the whole text.  A null or empty text measures 0 throughout.
    """

    def rows(batches):
        for batch in batches:
            column, n = batch.column(len(keep)), batch.num_rows
            out = np.zeros((n, len(TRAITS)), np.float32)
            chars, size = np.zeros((n, 8)), np.diff(utf8(column)[0]).astype(float)
            for row, at, data, _ in blocks(*utf8(column)):
                for k, hit in enumerate(_classes(data)):
                    chars[row : row + len(at) - 1, k] += sums(hit, at)
            words = np.zeros(n)
            for row, at, hashes in document_words(column, letters=True):
                words[row : row + len(at) - 1] = np.diff(at)
                for k in range(len(at) - 1):
                    if at[k + 1] > at[k]:
                        ordered = np.sort(hashes[at[k] : at[k + 1]])
                        runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
                        out[row + k, 10:] = len(runs) / len(ordered), runs.max() / len(ordered)
            out[:, 0], out[:, 1] = np.log1p(words), size / np.maximum(words, 1)
            out[:, 2:10] = chars / np.maximum(size, 1)[:, None]
            traits = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), len(TRAITS)).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], traits], names=[*keep, "traits"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(rows, f"{fields}, traits array<float>")


def fit(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", max_labels: int = 50_000) -> AdditiveModel:
    """Learn from the rows of ``measured`` that have a label, ``max_labels`` at most.

    Only their dozen traits each reach the driver.
    """
    known = bounded_labels(labels.select(key, label), key, label, max_labels).withColumnRenamed(label, "__label")
    rows = measured.select(key, "traits").join(F.broadcast(known), key).orderBy(key, "traits").toPandas()
    x = np.stack(rows["traits"]) if len(rows) else np.zeros((0, len(TRAITS)))
    return additive_model.fit(x, (rows["__label"].to_numpy(float) > 0).astype(float))


def score(measured: DataFrame, model: AdditiveModel, keep: list[str], threshold: float = 0.3) -> DataFrame:
    """``keep`` columns of every row plus ``score`` (0 to 1, higher is better) and ``predicted``."""

    def rows(batches):
        for batch in batches:
            traits = batch.column(len(keep)).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(TRAITS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.predict(traits))], names=[*keep, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measured.select(*keep).schema)
    scored = measured.select(*keep, "traits").mapInArrow(rows, f"{fields}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
