"""Screening of a folder of patient files, each by itself, with text files as the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import cervical, ingest
from carewright.plans.reporting import render_results
from carewright.sources.bundles import kept_leaves, parse_bundles, with_ownership
from carewright.sources.folders import read_files
from carewright.storage import fresh_folder, write_once
from carewright.store import ClinicalStore


def screen_patient_folder(spark: SparkSession, patients: str, valuesets: str, output: str, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Cervical screening for every file below ``patients``, as if it were the patient's only one.

    ``valuesets`` holds value-set files.  ``output`` is a new folder: ``results`` gets each file's named results as
    text, below a line with the file's path, and ``rejected`` those that hold no readable patient, with
    the reason.  Returns the path, the patient and the populations of each file that is not rejected.
    """
    received = read_files(spark, patients).select(F.col("path").alias("bundle_id"), F.col("modified").alias("received_at"), F.col("text").alias("json"))
    files = write_once(with_ownership(parse_bundles(received)), "patient-files")
    # The file is part of the patient's key, so files of one patient never meet.
    own = F.struct("bundle_id", F.col("patient_id").alias("patient")).alias("patient_id")
    kept = kept_leaves(files)
    kept = kept.select(own, *[c for c in kept.columns if c != "patient_id"])
    sets = read_files(spark, valuesets).select(F.col("path").alias("file_name"), F.col("text").alias("json"))
    store = ClinicalStore(spark, None, sets, kept=kept, current_path=f"{fresh_folder(spark, 'patient-tables')}/current")

    screened = write_once(cervical.cervical_screening(store, mp), "cervical-screening")
    lines = render_results(store, screened).select(F.concat_ws("\n", "patient_id.bundle_id", "text").alias("text"))
    lines.write.text(f"{output.rstrip('/')}/results")
    rejected = ingest.rejects(files).where("reason <> 'several_patients'")
    rejected.select(F.concat_ws("\t", "bundle_id", "reason")).write.text(f"{output.rstrip('/')}/rejected")
    flags = ["initial_population", "denominator", "denominator_exclusion", "numerator"]
    return screened.select("patient_id.bundle_id", F.col("patient_id.patient").alias("patient_id"), *flags)
