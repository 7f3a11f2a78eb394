"""Typed resource tables from the current (merged) resources.

Each builder parses the winning JSON of one resource type with its explicit schema and adds
normalized columns: coding keys (``'system|code'`` strings, in source order) and closed UTC
intervals for every time element (see ``functions.fhirtime``).  All tables are keyed by
``(patient_id, id)``: resource ids are only unique within a patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.schemas import JSON_OPTIONS, RESOURCE_SCHEMAS


def coding_keys(concept: Column) -> Column:
    """``'system|code'`` for every coding of a Concept, in source order; empty when absent."""
    return F.transform(
        F.coalesce(concept["coding"], F.array()),
        lambda c: F.concat(F.coalesce(c["system"], F.lit("")), F.lit("|"), F.coalesce(c["code"], F.lit(""))),
    )


def concepts_keys(concepts: Column) -> Column:
    """Coding keys of every concept of an array of Concepts, flattened in source order."""
    return F.flatten(F.transform(F.coalesce(concepts, F.array()), coding_keys))


# The element that tells what a resource is about; device uses have that of their device.
CODE_ELEMENT = {
    "Encounter": "type",
    "Observation": "code",
    "Condition": "code",
    "Procedure": "code",
    "ServiceRequest": "code",
    "MedicationRequest": "medicationCodeableConcept",
    "MedicationDispense": "medicationCodeableConcept",
    "Medication": "code",
    "AllergyIntolerance": "code",
    "Coverage": "type",
    "DeviceRequest": "codeCodeableConcept",
    "Location": "type",
}


def codings(current: DataFrame, resource_type: str, element: str) -> DataFrame:
    """``(patient_id, resource_type, resource_id, system, code)`` for every coding with a code, as given."""
    parsed = parse_type(current, resource_type)
    concept = F.col("r")[element]
    several = "array" == parsed.schema["r"].dataType[element].dataType.typeName()
    all_ = F.flatten(F.transform(concept, lambda c: F.coalesce(c["coding"], F.array()))) if several else concept["coding"]
    return parsed.select("patient_id", F.lit(resource_type).alias("resource_type"), F.col("id").alias("resource_id"), F.explode(all_).alias("c")).select(
        "patient_id", "resource_type", "resource_id", "c.system", "c.code"
    ).where("code is not null")


def parse_type(current: DataFrame, resource_type: str) -> DataFrame:
    """``(patient_id, id, bundle_id, received_at, r)`` with ``r`` the parsed resource struct."""
    schema = RESOURCE_SCHEMAS[resource_type]
    return current.where(F.col("resource_type") == resource_type).select(
        "patient_id",
        F.col("resource_id").alias("id"),
        "bundle_id",
        "received_at",
        F.from_json("json", schema, JSON_OPTIONS).alias("r"),
    )


def _present(c: Column) -> Column:
    return c.isNotNull()


def _text_present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def patients(current: DataFrame) -> DataFrame:
    r = F.col("r")
    bd = F.trim(r["birthDate"])
    precision = (
        F.when(bd.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.lit("day"))
        .when(bd.rlike(r"^\d{4}-\d{2}$"), F.lit("month"))
        .when(bd.rlike(r"^\d{4}$"), F.lit("year"))
    )
    birth = ft.point(bd)["start_day"]
    return parse_type(current, "Patient").select(
        "patient_id",
        "id",
        r["gender"].alias("gender"),
        birth.alias("birth_date"),
        F.when(birth.isNotNull(), precision).alias("birth_precision"),
        F.coalesce(r["extension"], F.array()).alias("extension"),
    )


def encounters(current: DataFrame) -> DataFrame:
    r = F.col("r")
    locations = F.transform(
        F.coalesce(r["location"], F.array()),
        lambda loc: F.struct(loc["location"]["reference"].alias("ref"), ft.period(loc["period"]).alias("period")),
    )
    diagnoses = F.transform(
        F.coalesce(r["diagnosis"], F.array()),
        lambda d: F.struct(d["condition"]["reference"].alias("ref"), d["rank"].alias("rank")),
    )
    return parse_type(current, "Encounter").select(
        "patient_id",
        "id",
        r["status"].alias("status"),
        concepts_keys(r["type"]).alias("type_codes"),
        ft.period(r["period"]).alias("period"),
        coding_keys(r["hospitalization"]["dischargeDisposition"]).alias("discharge_codes"),
        diagnoses.alias("diagnosis"),
        locations.alias("location"),
    )


_OBS_VALUES = (
    "valueCodeableConcept",
    "valueString",
    "valueBoolean",
    "valueInteger",
    "valueRange",
    "valueRatio",
    "valueSampledData",
    "valueTime",
    "valueDateTime",
    "valuePeriod",
)


def observations(current: DataFrame) -> DataFrame:
    r = F.col("r")
    effective = ft.choice(
        [
            ("dateTime", _present(r["effectiveDateTime"]), ft.point(r["effectiveDateTime"])),
            ("Period", _present(r["effectivePeriod"]), ft.period(r["effectivePeriod"])),
            ("instant", _present(r["effectiveInstant"]), ft.point(r["effectiveInstant"])),
            ("Timing", _present(r["effectiveTiming"]), ft.null_interval()),
        ]
    )
    has_value = F.lit(False)
    for name in _OBS_VALUES:
        has_value = has_value | F.coalesce(_text_present(r[name]), F.lit(False))
    has_value = has_value | r["valueQuantity"].isNotNull()
    return parse_type(current, "Observation").select(
        "patient_id",
        "id",
        r["status"].alias("status"),
        coding_keys(r["code"]).alias("codes"),
        effective.alias("effective"),
        ft.present_point(r["issued"]).alias("issued"),
        has_value.alias("has_value"),
        r["valueQuantity"]["value"].alias("value_decimal"),
        r["valueQuantity"]["unit"].alias("value_unit"),
    )


def _with_birth(df: DataFrame, patient_table: DataFrame) -> DataFrame:
    births = patient_table.select("patient_id", "birth_date")
    return df.join(births, "patient_id", "left")


def _onset_choice(r: Column, prefix: str, birth: Column, with_boolean: bool = False) -> Column:
    alternatives = [
        ("dateTime", _present(r[f"{prefix}DateTime"]), ft.point(r[f"{prefix}DateTime"])),
        ("Period", _present(r[f"{prefix}Period"]), ft.period(r[f"{prefix}Period"])),
        ("Age", _present(r[f"{prefix}Age"]), ft.age_interval(r[f"{prefix}Age"], birth)),
        ("Range", _present(r[f"{prefix}Range"]), ft.range_interval(r[f"{prefix}Range"]["low"], r[f"{prefix}Range"]["high"], birth)),
        ("string", _present(r[f"{prefix}String"]), ft.null_interval()),
    ]
    if with_boolean:
        alternatives.append(("boolean", _present(r[f"{prefix}Boolean"]), ft.null_interval()))
    return ft.choice(alternatives)


def conditions(current: DataFrame, patient_table: DataFrame) -> DataFrame:
    r = F.col("r")
    birth = F.col("birth_date")
    return _with_birth(parse_type(current, "Condition"), patient_table).select(
        "patient_id",
        "id",
        coding_keys(r["code"]).alias("codes"),
        coding_keys(r["clinicalStatus"]).alias("clinical_status"),
        _onset_choice(r, "onset", birth).alias("onset"),
        _onset_choice(r, "abatement", birth, with_boolean=True).alias("abatement"),
        r["abatementBoolean"].alias("abatement_boolean"),
        ft.present_point(r["recordedDate"]).alias("recorded"),
    )


def procedures(current: DataFrame, patient_table: DataFrame) -> DataFrame:
    r = F.col("r")
    birth = F.col("birth_date")
    performed = ft.choice(
        [
            ("dateTime", _present(r["performedDateTime"]), ft.point(r["performedDateTime"])),
            ("Period", _present(r["performedPeriod"]), ft.period(r["performedPeriod"])),
            ("string", _present(r["performedString"]), ft.null_interval()),
            ("Age", _present(r["performedAge"]), ft.age_interval(r["performedAge"], birth)),
            ("Range", _present(r["performedRange"]), ft.range_interval(r["performedRange"]["low"], r["performedRange"]["high"], birth)),
        ]
    )
    return _with_birth(parse_type(current, "Procedure"), patient_table).select(
        "patient_id",
        "id",
        r["status"].alias("status"),
        coding_keys(r["code"]).alias("codes"),
        performed.alias("performed"),
    )


def _authored(r: Column) -> Column:
    return ft.present_point(r["authoredOn"])


def service_requests(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "ServiceRequest").select(
        "patient_id",
        "id",
        r["status"].alias("status"),
        r["intent"].alias("intent"),
        coding_keys(r["code"]).alias("codes"),
        _authored(r).alias("authored"),
    )


def medication_requests(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "MedicationRequest").select(
        "patient_id",
        "id",
        r["status"].alias("status"),
        r["intent"].alias("intent"),
        r["medicationCodeableConcept"].isNotNull().alias("has_inline_medication"),
        coding_keys(r["medicationCodeableConcept"]).alias("codes"),
        r["medicationReference"]["reference"].alias("medication_ref"),
        F.transform(F.coalesce(r["category"], F.array()), coding_keys).alias("category"),
        F.transform(F.coalesce(r["reasonCode"], F.array()), coding_keys).alias("reason_code"),
        F.coalesce(r["doNotPerform"], F.lit(False)).alias("do_not_perform"),
        _authored(r).alias("authored"),
    )


def medication_dispenses(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "MedicationDispense").select(
        "patient_id",
        "id",
        coding_keys(r["medicationCodeableConcept"]).alias("codes"),
        ft.present_point(r["whenHandedOver"]).alias("handed_over"),
    )


def medications(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "Medication").select("patient_id", "id", coding_keys(r["code"]).alias("codes"))


def allergies(current: DataFrame, patient_table: DataFrame) -> DataFrame:
    r = F.col("r")
    birth = F.col("birth_date")
    return _with_birth(parse_type(current, "AllergyIntolerance"), patient_table).select(
        "patient_id",
        "id",
        coding_keys(r["code"]).alias("codes"),
        r["clinicalStatus"].isNotNull().alias("has_clinical_status"),
        coding_keys(r["clinicalStatus"]).alias("clinical_status"),
        coding_keys(r["verificationStatus"]).alias("verification_status"),
        _onset_choice(r, "onset", birth).alias("onset"),
    )


def coverages(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "Coverage").select(
        "patient_id",
        "id",
        coding_keys(r["type"]).alias("codes"),
        F.when(r["period"].isNotNull(), ft.period(r["period"])).alias("period"),
    )


def device_requests(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "DeviceRequest").select(
        "patient_id", "id", coding_keys(r["codeCodeableConcept"]).alias("codes"), _authored(r).alias("authored")
    )


def devices(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "Device").select("patient_id", "id", coding_keys(r["type"]).alias("codes"))


def device_use_statements(current: DataFrame, device_table: DataFrame) -> DataFrame:
    """Device uses carry the type of the Device they reference (same patient) as their code."""
    r = F.col("r")
    timing = ft.choice(
        [
            ("dateTime", _present(r["timingDateTime"]), ft.point(r["timingDateTime"])),
            ("Period", _present(r["timingPeriod"]), ft.period(r["timingPeriod"])),
            ("Timing", _present(r["timingTiming"]), ft.null_interval()),
        ]
    )
    uses = parse_type(current, "DeviceUseStatement").select(
        "patient_id",
        "id",
        F.substring_index(r["device"]["reference"], "/", -1).alias("device_id"),
        F.instr(r["device"]["reference"], "/").alias("_slash"),
        timing.alias("timing"),
    )
    dev = device_table.select("patient_id", F.col("id").alias("device_id"), F.col("codes").alias("device_codes"))
    return (
        uses.join(dev, ["patient_id", "device_id"], "left")
        .select(
            "patient_id",
            "id",
            "device_id",
            F.coalesce("device_codes", F.array().cast("array<string>")).alias("codes"),
            "timing",
        )
    )


def locations(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "Location").select("patient_id", "id", concepts_keys(r["type"]).alias("codes"))


def provenances(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return parse_type(current, "Provenance").select(
        "patient_id",
        "id",
        F.transform(F.coalesce(r["target"], F.array()), lambda t: t["reference"]).alias("targets"),
        ft.present_point(r["recorded"]).alias("recorded"),
    )
