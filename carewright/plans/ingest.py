"""File-level jobs: ingest, ownership, rejects, flattening, re-assembly and the merge audit.

All per-file facts come from ``ClinicalStore.files``, computed inside each file's row.  Exact
repeated rows of the landing table are removed on these small per-file or per-leaf results
(``dropDuplicates`` on the key), never by shuffling the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.sources.bundles import position_text
from carewright.store import ClinicalStore


def bundle_ingest(store: ClinicalStore) -> DataFrame:
    """One row per kept resource with the file whose version won."""
    return store.current.select("patient_id", "resource_type", "resource_id", "bundle_id", "received_at")


def bundle_owners(store: ClinicalStore) -> DataFrame:
    return (
        store.files.where("valid")
        .select(
            "bundle_id",
            F.col("owner_id").alias("patient_id"),
            F.col("patient_resources").cast("int").alias("patient_resources"),
            F.size("leaves").cast("int").alias("resource_count"),
            F.col("depth").cast("int").alias("depth"),
        )
        .dropDuplicates(["bundle_id"])
    )


def rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be evaluated (bad JSON, no Patient) or need review (several Patients)."""
    reason = (
        F.when(~F.col("valid"), F.lit("bad_json"))
        .when(F.col("patient_resources") == 0, F.lit("no_patient"))
        .when(F.col("patient_count") > 1, F.lit("several_patients"))
    )
    count = F.when(F.col("valid") & (F.col("patient_resources") > 0), F.col("patient_count")).otherwise(F.lit(0))
    return files.select("bundle_id", reason.alias("reason"), count.cast("int").alias("patient_count")).where(F.col("reason").isNotNull())


def bundle_rejects(store: ClinicalStore) -> DataFrame:
    return rejects(store.files).dropDuplicates(["bundle_id"])


def flatten_resources(store: ClinicalStore) -> DataFrame:
    """Every leaf resource of every readable file, with its dot-separated position."""
    return (
        store.files.where("valid")
        .select("bundle_id", F.explode("leaves").alias("l"))
        .select(
            "bundle_id",
            position_text(F.col("l.pos")).alias("position"),
            F.col("l.resource_type").alias("resource_type"),
            F.col("l.resource_id").alias("resource_id"),
        )
        .dropDuplicates(["bundle_id", "position"])
    )


def assemble_patient_bundles(store: ClinicalStore) -> DataFrame:
    """One flat ``collection`` Bundle per patient from the winning resource versions,
    Patient first, then by resource type and id."""
    order = F.struct(
        (F.col("resource_type") != "Patient").alias("not_patient"),
        F.col("resource_type"),
        F.col("resource_id"),
        F.col("json"),
    )
    grouped = store.current.groupBy("patient_id").agg(F.array_sort(F.collect_list(order)).alias("items"))
    entries = F.array_join(F.transform("items", lambda x: F.concat(F.lit('{"resource":'), x["json"], F.lit("}"))), ",")
    return grouped.select(
        "patient_id",
        F.size("items").cast("int").alias("resource_count"),
        F.concat(F.lit('{"resourceType":"Bundle","type":"collection","entry":['), entries, F.lit("]}")).alias("json"),
    )


def resource_version_audit(store: ClinicalStore) -> DataFrame:
    """Resources delivered in several files: how many files and versions, who won, and whether
    a file with a newer ``meta.lastUpdated`` lost to one that merely arrived later."""
    keys = ["patient_id", "resource_type", "resource_id"]
    versions = store.kept.select(
        *keys,
        "bundle_id",
        "received_at",
        ft.point(F.col("last_updated"))["start_utc"].alias("lu"),
        F.xxhash64(F.to_json(F.try_parse_json("json"))).alias("content"),
    )
    winners = store.current.select(
        *keys,
        F.col("bundle_id").alias("winning_bundle_id"),
        F.col("received_at").alias("win_received"),
        ft.point(F.col("last_updated"))["start_utc"].alias("win_lu"),
    )
    newer_lost = (F.col("lu") > F.col("win_lu")) & (F.col("received_at") < F.col("win_received"))
    return (
        versions.join(winners, keys)
        .groupBy(*keys, "winning_bundle_id")
        .agg(
            F.count_distinct("bundle_id").cast("int").alias("file_count"),
            F.count_distinct("content").cast("int").alias("version_count"),
            F.coalesce(F.max(newer_lost), F.lit(False)).alias("out_of_order"),
        )
        .where(F.col("file_count") >= 2)
        .select(*keys, "file_count", "version_count", "winning_bundle_id", "out_of_order")
    )
