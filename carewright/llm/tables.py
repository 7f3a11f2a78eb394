"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 1_000_000  # rows of a few numbers each, tens of MB


def fold(column: str, folds: int) -> Column:
    """Number of the fold, 0 to ``folds`` - 1, that an id falls in (CRC-32 of its digits)."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def sent_if_short(table: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows to be sent to every executor if it is short enough.

    Joined with wide rows, it then leaves them where they are.  Beyond ``SHORT`` rows the join is an
    ordinary shuffled one.
    """
    return F.broadcast(table) if table.count() <= SHORT else table


def bounded_labels(labels: DataFrame, id_column: str, label: str, max_rows: int) -> DataFrame:
    """Training labels ``(id, label)``, one for each id, about ``max_rows`` at most.

    Beyond that number ids are kept by their hash, so every run learns from the same rows.
    Rows without an id or a label teach nothing; of conflicting labels of an id the highest counts.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    share = max_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))
    return known.groupBy(id_column).agg(F.max(label).alias(label))
