"""Which value sets a resource's codes fall in, by a join with the terminology table.

Codes are matched once, when a typed table is written; cohorts then only compare the names of
value sets.  Neither side has to be small: a terminology of any size is joined like other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_keys(terminology: DataFrame) -> DataFrame:
    """``(key, name)``: every ``'system|code'`` with the value sets that list it.

    A code without a system equals no coding, so it is in no set here.
    """
    known = terminology.where(F.col("system").isNotNull() & (F.col("system") != ""))
    return known.select(F.concat("system", F.lit("|"), "code").alias("key"), "name").distinct()


def with_sets(table: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with ``<column>_sets`` for each column of coding keys: names of the value sets they fall in.

    Rows are told apart by ``patient_id`` and ``id``, which may be null.
    """

    def tagged(column: str) -> Column:
        nested = "array<array" in table.schema[column].dataType.simpleString()
        flat = F.flatten(column) if nested else F.col(column)
        return F.transform(flat, lambda key: F.struct(F.lit(column).alias("column"), key.alias("key")))

    codes = table.select(F.col("patient_id").alias("_patient"), F.col("id").alias("_id"), F.explode(F.concat(*map(tagged, columns))).alias("c"))
    found = (
        codes.select("_patient", "_id", "c.*")
        .join(keys, "key")
        .groupBy("_patient", "_id")
        .agg(*[F.array_sort(F.collect_set(F.when(F.col("column") == c, F.col("name")))).alias(f"{c}_sets") for c in columns])
    )
    same = (F.col("patient_id") == F.col("_patient")) & F.col("id").eqNullSafe(F.col("_id"))
    none = F.array().cast("array<string>")
    return table.join(found, same, "left").select(*table.columns, *[F.coalesce(f"{c}_sets", none).alias(f"{c}_sets") for c in columns])
