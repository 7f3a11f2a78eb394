"""Mix sources to target weights by hash thresholds, without sorting or shuffling texts.

Each document has a fixed pseudo-random position.  A source gives all its documents whose
position lies below a threshold once more than the others.  The threshold is found from a
histogram of sizes over coarse ranges of positions: whole ranges that fit are taken, and only
the one range in which the budget ends is split again, until it holds a single position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewright.storage import write_once

LEVEL_BITS = 9  # ranges of a histogram: 512
LEVELS = 7  # all 63 bits of a position, so the last range always holds a single one

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order (null last) weigh ``weights`` in turn and divide ``share`` times
    the total size.  No target exceeds ``max_repeats`` times its source's size; what is cut off
    goes to the others by weight, again and again until none is above.

    All sources that end at their limit have a smaller ratio of limit to weight than the rest.  So
    with the sources in that order, it is enough to find the first that its fair share of what
    is left does not fill.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    open_ = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    # Counting an unfilled source as full lowers the level of all behind it, so the first has the highest.
    filled = level.withColumn("fill", F.max(open_).over(everything))
    target = F.least("limit", F.coalesce(F.col("fill") * F.col("weight"), F.col("limit")))
    return filled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts words with repeats, in whole copies of the document.  A source's total comes
    as near its target as whole documents allow: within half the size of the one at the threshold.
    Rows that share a key share their position, so they are taken or left together.  Null is a
    source like any other; documents without words are never taken.
    """
    position = F.shiftrightunsigned(F.xxhash64(key), 1)
    sized = write_once(docs.select(key, F.col(source).alias("source"), word_count(text).alias("size"), position.alias("position")), "sizes")
    targets = write_once(source_targets(sized, weights, share, max_repeats), "targets")
    # All copies but the last are of the whole source; the threshold decides who is in the last.
    copies = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budgets = targets.select("source", (F.col("target") - copies * F.col("source_size")).alias("budget"))
    ends = targets.withColumn("copies", copies).join(thresholds(sized, budgets), F.col("source").eqNullSafe(F.col("of")), "left")
    ends = ends.select(F.col("source").alias("of"), "source_size", "target", "copies", "threshold")
    repeats = F.col("copies") + F.coalesce(F.col("position") < F.col("threshold"), F.lit(False)).cast("long")
    mixed = sized.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    return mixed.select(key, "size", "source_size", "target", (F.col("size") * repeats).alias("taken"))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(of, threshold)``: documents of source ``of`` below that position add up to its budget."""
    open_ = budgets.select(F.col("source").alias("of"), "budget", F.lit(0).cast("long").alias("prefix"))
    settled = []
    for level in range(LEVELS):
        shift = 63 - LEVEL_BITS * (level + 1)
        ranges = (
            sized.where("size > 0")
            .join(open_, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("position", shift + LEVEL_BITS) == F.col("prefix")))
            .groupBy("of", "budget", F.shiftright("position", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("position").alias("low"), F.max("position").alias("high"))
        )
        before = F.sum("size").over(Window.partitionBy("of").orderBy("bucket")) - F.col("size")
        # The budget ends in the last range that begins within it.
        edge = ranges.withColumn("before", before).where("before <= budget").groupBy("of", "budget")
        edge = edge.agg(F.max(F.struct("bucket", "before", "size", "low", "high")).alias("at")).select("of", "budget", "at.*")
        left = F.col("budget") - F.col("before")
        found = write_once(
            edge.select(
                "of",
                left.alias("budget"),
                F.col("bucket").alias("prefix"),
                F.when(left >= F.col("size"), F.col("high") + 1)
                .when(F.col("low") == F.col("high"), F.col("low") + (left > F.col("size") / 2).cast("long"))
                .alias("threshold"),
            ),
            "thresholds",
        )
        settled.append(found.where("threshold is not null").select("of", "threshold"))
        open_ = found.where("threshold is null").select("of", "budget", "prefix")
        if open_.isEmpty():
            break
    return reduce(DataFrame.union, settled)
