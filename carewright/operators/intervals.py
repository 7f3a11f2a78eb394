"""Interval operators: band (range) joins and gaps-and-islands collapse.

Both are written to stay linear when one patient holds a large share of the rows:

* :func:`band_join` turns "``t`` within ``[lo, hi]``" into an equi join on ``(keys, bucket)``:
  right rows fall in exactly one time bucket, left rows enumerate the few buckets their window
  covers.  No per-patient cross product is formed; each matching pair is produced once.
* :func:`collapse_intervals` compares intervals within ``(keys, month of start)`` only, so a hot key is
  spread over many tasks; between months it carries one latest end and one island start for each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 of a ``timestamp_ntz`` (time-zone independent)."""
    return F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    lo: str,
    hi: str,
    t: str,
    bucket_ms: int,
    how: str = "inner",
    row_key: list[str] | None = None,
) -> DataFrame:
    """Pairs of rows with equal ``keys`` and ``right[t]`` in ``[left[lo], left[hi]]``.

    A null ``lo``, ``hi`` or ``t`` never matches.  ``how`` is ``inner`` or ``left`` (left rows
    without a partner kept once, right columns null; ``row_key`` names the left row's unique,
    non-null key columns).  Column names of the two sides other
    than ``keys`` must be distinct.
    """
    lcols = [c for c in left.columns]
    rcols = [c for c in right.columns if c not in keys]
    r = right.where(F.col(t).isNotNull()).withColumn("_bucket", F.floor(epoch_ms(F.col(t)) / bucket_ms))
    bounded = left.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    bounded = bounded.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(epoch_ms(F.col(lo)) / bucket_ms), F.floor(epoch_ms(F.col(hi)) / bucket_ms))),
    )
    in_window = (F.col(t) >= F.col(lo)) & (F.col(t) <= F.col(hi))
    pairs = bounded.join(r, keys + ["_bucket"]).where(in_window).select(*lcols, *rcols)
    if how == "inner":
        return pairs
    if how != "left":
        raise ValueError(how)
    if not row_key:
        raise ValueError("a left band join needs row_key")
    matched = pairs.select(*row_key).distinct()
    unmatched = left.join(matched, row_key, "left_anti")
    for c in rcols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return pairs.unionByName(unmatched)


def _carried(months: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``column`` of each ``(keys, month)`` replaced by its greatest value in earlier months."""
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    return months.select(*keys, "_month", F.max(column).over(earlier).alias(column))


def collapse_intervals(
    df: DataFrame, keys: list[str], start: str, end: str, count_col: str = "interval_count"
) -> DataFrame:
    """Merge closed intervals per key that overlap or meet (next start at most 1 ms after the
    latest end so far).  Returns ``keys, start, end, count_col`` (intervals merged into each island).
    """
    spans = df.select(*keys, start, end, F.trunc(F.to_date(F.col(start)), "month").alias("_month"))
    spans = spans.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    month = [*keys, "_month"]
    latest = _carried(spans.groupBy(*month).agg(F.max(end).alias("_latest")), keys, "_latest")

    inside = Window.partitionBy(*month).orderBy(start, end)
    before = F.greatest("_latest", F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    opens = before.isNull() | (F.col(start) > F.timestamp_add("MILLISECOND", F.lit(1), before))
    marked = spans.join(latest, month).withColumn("_opens", F.when(opens, F.col(start)))
    marked = marked.withColumn("_island", F.max("_opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = [F.min(start).alias(start), F.max(end).alias(end)]
    pieces = marked.groupBy(*month, "_island").agg(*merged, F.count("*").alias(count_col))

    # A month's first piece may continue the island that was last opened before.
    opened = _carried(pieces.groupBy(*month).agg(F.max("_island").alias("_opened")), keys, "_opened")
    islands = pieces.join(opened, month).withColumn("_island", F.coalesce("_island", "_opened"))
    return islands.groupBy(*keys, "_island").agg(*merged, F.sum(count_col).alias(count_col)).drop("_island")
