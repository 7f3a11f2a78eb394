"""Typed tables and per-resource normalizations: the inputs every cohort reads.

These are the shapes written to the warehouse by the ingest job (one table per resource type
keyed by ``(patient_id, id)``) plus the reference-resolving steps shared by the measures.
Reference joins are equi joins on ``(patient_id, id)``; ids are only unique within a patient.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewright.operators import resources as R
from carewright.operators.intervals import collapse_intervals
from carewright.plans import common
from carewright.store import ClinicalStore

CODED_ELEMENT = {
    "Encounter": "type_codes",
    "Observation": "codes",
    "Condition": "codes",
    "Procedure": "codes",
    "ServiceRequest": "codes",
    "MedicationRequest": "codes",
    "MedicationDispense": "codes",
    "Medication": "codes",
    "AllergyIntolerance": "codes",
    "Coverage": "codes",
    "DeviceRequest": "codes",
    "DeviceUseStatement": "codes",
    "Location": "codes",
}


def _store_table(store: ClinicalStore, resource_type: str) -> DataFrame:
    return {
        "Encounter": store.encounter,
        "Observation": store.observation,
        "Condition": store.condition,
        "Procedure": store.procedure,
        "ServiceRequest": store.service_request,
        "MedicationRequest": store.medication_request,
        "MedicationDispense": store.medication_dispense,
        "Medication": store.medication,
        "AllergyIntolerance": store.allergy,
        "Coverage": store.coverage,
        "DeviceRequest": store.device_request,
        "DeviceUseStatement": store.device_use,
        "Location": store.location,
    }[resource_type]


def _interval_cols(ivl: Column, prefix: str = "") -> list[Column]:
    return [
        ivl["start_utc"].alias(f"{prefix}start_utc"),
        ivl["end_utc"].alias(f"{prefix}end_utc"),
        ivl["start_day"].alias(f"{prefix}start_day"),
        ivl["end_day"].alias(f"{prefix}end_day"),
    ]


def patient_table(store: ClinicalStore) -> DataFrame:
    return common.patient_table(store)


def encounter_table(store: ClinicalStore) -> DataFrame:
    e = store.encounter
    return e.select(
        "patient_id",
        F.col("id").alias("encounter_id"),
        "status",
        "type_codes",
        *_interval_cols(F.col("period")),
        "discharge_codes",
        F.transform("diagnosis", lambda d: d["ref"]).alias("diagnosis_refs"),
        F.transform("location", lambda loc: loc["ref"]).alias("location_refs"),
    )


def observation_table(store: ClinicalStore) -> DataFrame:
    return store.observation.select(
        "patient_id",
        F.col("id").alias("observation_id"),
        "status",
        "codes",
        F.col("effective.kind").alias("effective_kind"),
        F.col("effective.interval.start_utc").alias("effective_start"),
        F.col("effective.interval.end_utc").alias("effective_end"),
        F.col("issued.start_utc").alias("issued"),
        "has_value",
        "value_decimal",
        "value_unit",
    )


def _times(df: DataFrame, resource_type: str, element: str, kind: Column, ivl: Column) -> DataFrame:
    return df.select(
        "patient_id",
        F.lit(resource_type).alias("resource_type"),
        F.col("id").alias("resource_id"),
        F.lit(element).alias("element"),
        kind.alias("kind"),
        *_interval_cols(ivl),
    ).where(F.col("kind").isNotNull())


def resource_times(store: ClinicalStore) -> DataFrame:
    """Every present date or time element of the current resources as a closed UTC interval."""

    def simple(df: DataFrame, rtype: str, element: str, col: str, kind: str) -> DataFrame:
        return _times(df, rtype, element, F.when(F.col(col).isNotNull(), F.lit(kind)), F.col(col))

    def chosen(df: DataFrame, rtype: str, element: str, col: str) -> DataFrame:
        return _times(df, rtype, element, F.col(f"{col}.kind"), F.col(f"{col}.interval"))

    parts = [
        simple(store.encounter, "Encounter", "period", "period", "Period"),
        chosen(store.observation, "Observation", "effective", "effective"),
        simple(store.observation, "Observation", "issued", "issued", "instant"),
        chosen(store.condition, "Condition", "onset", "onset"),
        chosen(store.condition, "Condition", "abatement", "abatement"),
        simple(store.condition, "Condition", "recordedDate", "recorded", "dateTime"),
        chosen(store.procedure, "Procedure", "performed", "performed"),
        simple(store.service_request, "ServiceRequest", "authoredOn", "authored", "dateTime"),
        simple(store.medication_request, "MedicationRequest", "authoredOn", "authored", "dateTime"),
        simple(store.device_request, "DeviceRequest", "authoredOn", "authored", "dateTime"),
        simple(store.medication_dispense, "MedicationDispense", "whenHandedOver", "handed_over", "dateTime"),
        chosen(store.allergy, "AllergyIntolerance", "onset", "onset"),
        simple(store.coverage, "Coverage", "period", "period", "Period"),
        chosen(store.device_use, "DeviceUseStatement", "timing", "timing"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valueset_membership(store: ClinicalStore) -> DataFrame:
    """Every current resource tagged with each value set one of its codings falls in."""
    parts = [
        _store_table(store, rtype).select(
            "patient_id", F.lit(rtype).alias("resource_type"), F.col("id").alias("resource_id"), F.explode(f"{column}_sets").alias("valueset")
        )
        for rtype, column in CODED_ELEMENT.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unmapped_codes(store: ClinicalStore) -> DataFrame:
    """Codes in the data that no value set lists, how much data has them, and sets that list them for another system."""
    given = reduce(DataFrame.unionByName, [R.codings(store.current, *element) for element in R.CODE_ELEMENT.items()])
    devices = R.codings(store.current, "Device", "type").select("patient_id", F.col("resource_id").alias("device_id"), "system", "code")
    uses = store.device_use.select("patient_id", F.lit("DeviceUseStatement").alias("resource_type"), F.col("id").alias("resource_id"), "device_id")
    given = given.unionByName(uses.join(devices, ["patient_id", "device_id"]).drop("device_id")).distinct()

    listed = store.terminology.where("system is not null").select("system", "code", F.lit(True).alias("listed")).distinct()
    known = F.coalesce("listed", F.lit(False))
    resource = Window.partitionBy("patient_id", "resource_type", "resource_id")
    marked = given.join(listed, ["system", "code"], "left").withColumn("matched", F.max(known).over(resource))
    counts = marked.where(~known).groupBy("resource_type", "system", "code").agg(
        F.count("*").alias("resource_count"), F.count_distinct("patient_id").alias("patient_count"), F.count_if(~F.col("matched")).alias("unmatched_count")
    )
    sets = store.terminology.where("system is not null").groupBy("code").agg(F.collect_set(F.struct("system", "name")).alias("sets"))
    elsewhere = F.filter("sets", lambda s: ~s["system"].eqNullSafe(F.col("system")))
    names = F.array_sort(F.array_distinct(F.transform(elsewhere, lambda s: s["name"])))
    return counts.join(sets, "code", "left").select(
        "resource_type", "system", "code", "resource_count", "patient_count", "unmatched_count",
        F.coalesce(names, F.array().cast("array<string>")).alias("other_system_sets"),
    )


def condition_prevalence(store: ClinicalStore) -> DataFrame:
    c = store.condition
    error = F.coalesce(F.col("onset.kind") == "string", F.lit(False))
    ab_kind = F.col("abatement.kind")
    abatement_boolean = F.coalesce(ab_kind == "boolean", F.lit(False))
    bool_true = abatement_boolean & F.coalesce(F.col("abatement_boolean"), F.lit(False))
    onset_start = F.when(~error, F.col("onset.interval.start_utc"))
    onset_end = F.when(~error, F.col("onset.interval.end_utc"))
    ab_start = F.when(bool_true, onset_end).when(~abatement_boolean, F.col("abatement.interval.start_utc"))
    ab_end = F.when(bool_true, F.timestamp_add("MILLISECOND", F.lit(-1), F.col("recorded.start_utc"))).when(
        ~abatement_boolean, F.col("abatement.interval.end_utc")
    )
    no_abatement = ab_kind.isNull() | (abatement_boolean & ~bool_true)
    return c.select(
        "patient_id",
        F.col("id").alias("condition_id"),
        onset_start.alias("onset_start"),
        onset_end.alias("onset_end"),
        F.when(~error, ab_start).alias("abatement_start"),
        F.when(~error, ab_end).alias("abatement_end"),
        onset_start.alias("prevalence_start"),
        F.when(~error, ab_end).alias("prevalence_end"),
        no_abatement.alias("end_unknown"),
        error.alias("error"),
    )


def _last_segment(ref: Column) -> Column:
    """Id after the last '/', null when the reference has no '/'."""
    return F.when(F.instr(ref, "/") > 0, F.substring_index(ref, "/", -1))


def encounter_diagnoses(store: ClinicalStore) -> DataFrame:
    entries = store.encounter.select(
        "patient_id", F.col("id").alias("encounter_id"), F.posexplode("diagnosis").alias("position", "d")
    ).select(
        "patient_id",
        "encounter_id",
        F.col("position").cast("int").alias("position"),
        F.col("d.rank").alias("rank"),
        F.col("d.ref").alias("condition_ref"),
        _last_segment(F.col("d.ref")).alias("target"),
    )
    conds = store.condition.select("patient_id", F.col("id").alias("target"), F.col("id").alias("condition_id"))
    return entries.join(conds, ["patient_id", "target"], "left").select(
        "patient_id", "encounter_id", "position", "rank", "condition_ref", "condition_id"
    )


def _first_rank() -> Column:
    return F.filter("diagnosis", lambda d: F.coalesce(d["rank"] == 1, F.lit(False)))


def principal_target() -> Column:
    """Id of the condition that an encounter's only rank-1 diagnosis refers to."""
    return F.when(F.size(_first_rank()) == 1, _last_segment(F.get(_first_rank(), 0)["ref"]))


def principal_diagnosis(store: ClinicalStore) -> DataFrame:
    """Each encounter's single rank-1 diagnosis resolved to its condition and codes."""
    enc = store.encounter.select(
        "patient_id",
        F.col("id").alias("encounter_id"),
        F.size(_first_rank()).cast("int").alias("rank1_count"),
        principal_target().alias("target"),
    )
    conds = store.condition.select("patient_id", F.col("id").alias("target"), F.col("id").alias("condition_id"), "codes")
    return enc.join(conds, ["patient_id", "target"], "left").select(
        "patient_id",
        "encounter_id",
        "rank1_count",
        "condition_id",
        F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
        (F.col("rank1_count") > 1).alias("error"),
    )


def medication_codes(store: ClinicalStore) -> DataFrame:
    req = store.medication_request.select(
        "patient_id",
        F.col("id").alias("request_id"),
        "has_inline_medication",
        F.col("codes").alias("inline_codes"),
        _last_segment(F.col("medication_ref")).alias("target"),
    )
    meds = store.medication.select("patient_id", F.col("id").alias("target"), F.col("codes").alias("ref_codes"))
    joined = req.join(meds, ["patient_id", "target"], "left")
    inline = F.col("has_inline_medication")
    referenced = ~inline & F.col("ref_codes").isNotNull()
    return joined.select(
        "patient_id",
        "request_id",
        F.when(inline, F.col("inline_codes")).when(referenced, F.col("ref_codes")).otherwise(F.array().cast("array<string>")).alias("codes"),
        F.when(inline, F.lit("inline")).when(referenced, F.lit("reference")).otherwise(F.lit("none")).alias("source"),
    )


def resource_provenance(store: ClinicalStore) -> DataFrame:
    """Targeted resources with the Provenance that targets them; several is flagged."""
    targets = store.provenance.select(
        "patient_id", F.col("id").alias("provenance_id"), F.col("recorded.start_utc").alias("recorded"),
        F.explode(F.array_distinct("targets")).alias("target"),
    )
    resources = store.current.select(
        "patient_id", "resource_type", "resource_id", F.concat("resource_type", F.lit("/"), "resource_id").alias("target")
    )
    grouped = (
        resources.join(targets, ["patient_id", "target"])
        .groupBy("patient_id", "resource_type", "resource_id")
        .agg(
            F.count_distinct("provenance_id").cast("int").alias("provenance_count"),
            F.min(F.struct("provenance_id", "recorded")).alias("p"),
        )
    )
    single = F.col("provenance_count") == 1
    return grouped.select(
        "patient_id",
        "resource_type",
        "resource_id",
        "provenance_count",
        F.when(single, F.col("p.provenance_id")).alias("provenance_id"),
        F.when(single, F.col("p.recorded")).alias("recorded"),
    )


def patient_ages(store: ClinicalStore, as_of=None) -> DataFrame:
    return common.patient_ages(store, as_of)


def encounter_islands(store: ClinicalStore) -> DataFrame:
    """Finished encounter periods per patient merged into continuous episodes."""
    spans = store.encounter.where(
        (F.col("status") == "finished")
        & F.col("period.start_utc").isNotNull()
        & F.col("period.end_utc").isNotNull()
        & (F.col("period.start_utc") <= F.col("period.end_utc"))
    ).select("patient_id", F.col("period.start_utc").alias("start"), F.col("period.end_utc").alias("end"))
    islands = collapse_intervals(spans, ["patient_id"], "start", "end", count_col="encounter_count")
    return islands.select(
        "patient_id",
        F.col("start").alias("island_start"),
        F.col("end").alias("island_end"),
        F.col("encounter_count").cast("int").alias("encounter_count"),
        F.floor(F.timestamp_diff("MILLISECOND", F.col("start"), F.col("end")) / 86_400_000).cast("int").alias("days"),
    )
