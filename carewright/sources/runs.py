"""Requested measure runs: which measure, for which measurement period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft

SUPPORTED = {
    "cervicalcancerscreening": "cervical",
    "statinatdischarge": "statin",
    "frailtyexclusion": "frailty",
    "hospitalizationwindows": "hospitalization",
}


def read_measure_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("run_id", "measure", "period_start", "period_end", "requested_at")


def validate_runs(runs: DataFrame) -> DataFrame:
    """One row per distinct ``run_id`` with the measure key, the period as closed UTC
    millisecond bounds, and a status: ``unsupported``, ``invalid`` or ``pending``.

    A date start means its first millisecond, a date end its last; a dateTime end is exclusive.
    """
    key = F.lower(F.trim("measure"))
    kind = F.create_map(*[x for k, v in SUPPORTED.items() for x in (F.lit(k), F.lit(v))])[key]
    end_text = F.trim("period_end")
    start = ft.point(F.col("period_start"))["start_utc"]
    end = F.when(end_text.contains("T"), F.timestamp_add("MILLISECOND", F.lit(-1), ft.point(end_text)["start_utc"])).otherwise(
        ft.point(end_text)["end_utc"]
    )
    df = runs.dropDuplicates(["run_id"]).select("run_id", kind.alias("kind"), start.alias("mp_start"), end.alias("mp_end"))
    status = (
        F.when(F.col("kind").isNull(), F.lit("unsupported"))
        .when(F.col("mp_start").isNull() | F.col("mp_end").isNull() | (F.col("mp_start") > F.col("mp_end")), F.lit("invalid"))
        .otherwise(F.lit("pending"))
    )
    return df.withColumn("status", status)
