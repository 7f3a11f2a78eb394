"""Statin prescribed at discharge after ischemic stroke (encounter grain).

Denominator: adult non-elective inpatient stays in the period with an ischemic stroke as the
principal diagnosis.  Exclusions: discharge to acute care, against advice, expired or to
hospice, or comfort measures during the hospitalization.  Numerator: a statin ordered for
discharge during the stay.  Exceptions: a documented reason for not giving it, a statin
allergy, or an LDL-c below 70 mg/dL around the stay.  Flags are raw, not nested.

Most definitions refine the same few stays, so they take the result of ``stroke_encounters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.operators.intervals import band_join
from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import common
from carewright.plans.hospitalization import hospitalization_with_observation
from carewright.plans.tables import principal_target
from carewright.storage import write_once
from carewright.store import ClinicalStore

DAY_MS = 86_400_000
STROKE_SETS = ("HemorrhagicStroke", "IschemicStroke")
# Sorted names of the dispositions that exclude a stay.
EXCLUDING_DISPOSITIONS = (
    "DischargeToAcuteCareFacility",
    "DischargedToHealthCareFacilityForHospiceCare",
    "DischargedToHomeForHospiceCare",
    "LeftAgainstMedicalAdvice",
    "PatientExpired",
)
CATEGORY_SYSTEM = "http://terminology.hl7.org/CodeSystem/medicationrequest-category"
DISCHARGE_CATEGORIES = (f"{CATEGORY_SYSTEM}|community", f"{CATEGORY_SYSTEM}|discharge")
ALLERGY_ACTIVE = "http://terminology.hl7.org/CodeSystem/allergyintolerance-clinical|active"
VERIFICATION = "http://terminology.hl7.org/CodeSystem/allergyintolerance-verification"
ALLERGY_VERIFIED = (f"{VERIFICATION}|unconfirmed", f"{VERIFICATION}|confirmed")


def stroke_encounters(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Non-elective stays of the period whose only rank-1 diagnosis is a stroke.

    Stays are chosen before their diagnoses are looked up.
    """
    length = F.datediff("period.end_day", "period.start_day")
    enc = store.encounter.where(
        store.in_sets("type_codes", "NonElectiveInpatientEncounter")
        & F.col("period.start_utc").isNotNull()
        & F.col("period.end_utc").between(mp.start_lit(), mp.end_lit())
        & (length <= 120)
    ).select(
        "patient_id",
        F.col("id").alias("encounter_id"),
        F.col("period.start_day").alias("start_day"),
        F.col("period.end_day").alias("end_day"),
        F.col("period.start_utc").alias("start_utc"),
        F.col("period.end_utc").alias("end_utc"),
        F.col("discharge_codes_sets").alias("discharge_sets"),
        principal_target().alias("target"),
    )
    strokes = store.condition.where(store.in_sets("codes", *STROKE_SETS)).select(
        "patient_id", F.col("id").alias("target"), store.in_sets("codes", "IschemicStroke").alias("ischemic")
    )
    births = store.patient.select("patient_id", "birth_date")
    age = ft.whole_years(F.col("birth_date"), F.col("start_day"))
    return (
        enc.join(strokes, ["patient_id", "target"])
        .join(births, "patient_id", "left")
        .select(
            "patient_id",
            "encounter_id",
            "ischemic",
            age.alias("age_at_admission"),
            F.coalesce(age >= 18, F.lit(False)).alias("adult"),
            "start_day",
            "end_day",
            "start_utc",
            "end_utc",
            "discharge_sets",
        )
    )


def _denominator(stroke: DataFrame) -> DataFrame:
    return stroke.where(F.col("adult") & F.col("ischemic"))


def ischemic_stroke_denominator(stroke: DataFrame) -> DataFrame:
    return _denominator(stroke).select("patient_id", "encounter_id", F.col("end_utc").alias("discharge_time"))


def stroke_discharge_disposition(stroke: DataFrame) -> DataFrame:
    names = F.array_sort(F.array_intersect("discharge_sets", F.array(*map(F.lit, EXCLUDING_DISPOSITIONS))))
    return (
        _denominator(stroke)
        .select("patient_id", "encounter_id", names.alias("dispositions"))
        .where(F.size("dispositions") > 0)
    )


def day_of_or_day_after(stroke: DataFrame) -> DataFrame:
    """Open window from the midnight starting the admission day to two days later (local)."""
    return _denominator(stroke).select(
        "patient_id",
        "encounter_id",
        F.col("start_day").cast("timestamp_ntz").alias("low_exclusive"),
        F.date_add("start_day", 2).cast("timestamp_ntz").alias("high_exclusive"),
    )


def comfort_interventions(store: ClinicalStore) -> DataFrame:
    orders = store.service_request.where(
        store.in_sets("codes", "ComfortMeasures") & (F.col("intent") == "order")
    ).select("patient_id", F.lit("ServiceRequest").alias("resource_type"), F.col("id").alias("resource_id"), F.col("authored.start_utc").alias("event_time"))
    done = store.procedure.where(
        store.in_sets("codes", "ComfortMeasures") & (F.col("status") == "completed")
    ).select(
        "patient_id",
        F.lit("Procedure").alias("resource_type"),
        F.col("id").alias("resource_id"),
        F.when(F.col("performed.kind") == "dateTime", F.col("performed.interval.start_utc")).alias("event_time"),
    )
    return orders.unionByName(done)


def comfort_during_hospitalization(store: ClinicalStore, stroke: DataFrame) -> DataFrame:
    den = _denominator(stroke).select("patient_id", "encounter_id")
    hosp = hospitalization_with_observation(store).select("patient_id", "encounter_id", "hosp_start", "hosp_end")
    stays = den.join(hosp, ["patient_id", "encounter_id"])
    events = comfort_interventions(store).select("patient_id", F.col("resource_id").alias("cid"), F.col("resource_type").alias("ctype"), "event_time")
    pairs = band_join(stays, events, ["patient_id"], "hosp_start", "hosp_end", "event_time", 7 * DAY_MS)
    return pairs.groupBy("patient_id", "encounter_id").agg(F.count("*").cast("int").alias("comfort_count"))


def _statin_orders(store: ClinicalStore) -> DataFrame:
    return store.medication_request.where(
        F.col("has_inline_medication")
        & store.in_sets("codes", "StatinGrouper")
        & F.exists("category", lambda c: F.arrays_overlap(c, F.array(*[F.lit(k) for k in DISCHARGE_CATEGORIES])))
        & (F.col("intent") == "order")
    )


def statin_at_discharge_orders(store: ClinicalStore) -> DataFrame:
    return _statin_orders(store).where(F.col("status").isin("active", "completed")).select(
        "patient_id",
        F.col("id").alias("request_id"),
        F.col("authored.start_day").alias("authored_day"),
        F.col("do_not_perform").alias("do_not_perform"),
    )


def statin_not_given(store: ClinicalStore) -> DataFrame:
    return _statin_orders(store).where(
        (F.col("status") == "completed")
        & F.col("do_not_perform")
        & store.in_sets("reason_code", "MedicalReason", "PatientRefusal")
    ).select("patient_id", F.col("id").alias("request_id"), F.col("authored.start_day").alias("authored_day"))


def statin_allergy(store: ClinicalStore) -> DataFrame:
    return store.allergy.where(
        store.in_sets("codes", "StatinAllergen")
        & (~F.col("has_clinical_status") | F.array_contains("clinical_status", ALLERGY_ACTIVE))
        & F.arrays_overlap("verification_status", F.array(*[F.lit(k) for k in ALLERGY_VERIFIED]))
    ).select("patient_id", F.col("id").alias("allergy_id"), F.col("onset.interval.start_utc").alias("onset_start"))


def low_ldl_encounters(store: ClinicalStore, stroke: DataFrame) -> DataFrame:
    den = _denominator(stroke).select(
        "patient_id", "encounter_id", F.timestamp_add("DAY", F.lit(-30), "start_utc").alias("lo"), F.col("end_utc").alias("hi")
    )
    ldl = store.observation.where(
        store.in_sets("codes", "LDLc")
        & F.col("status").isin("final", "amended")
        & (F.col("value_unit") == "mg/dL")
        & F.col("value_decimal").isNotNull()
    ).select("patient_id", F.col("issued.start_utc").alias("issued"), "value_decimal")
    pairs = band_join(den, ldl, ["patient_id"], "lo", "hi", "issued", 30 * DAY_MS)
    return (
        pairs.groupBy("patient_id", "encounter_id")
        .agg(F.max("value_decimal").alias("max_ldl"))
        .where(F.col("max_ldl") < 70)
        .select("patient_id", "encounter_id", F.col("max_ldl").cast("decimal(28,8)").alias("max_ldl"))
    )


def _during_stay_days(den: DataFrame, orders: DataFrame) -> DataFrame:
    """Stays with an order authored within [start_day, end_day] (local days)."""
    stays = den.select(
        "patient_id", "encounter_id", F.col("start_day").cast("timestamp_ntz").alias("lo"), F.col("end_day").cast("timestamp_ntz").alias("hi")
    )
    o = orders.select("patient_id", F.col("authored_day").cast("timestamp_ntz").alias("t"))
    return band_join(stays, o, ["patient_id"], "lo", "hi", "t", 30 * DAY_MS).select("patient_id", "encounter_id").distinct()


def statin_numerator(store: ClinicalStore, stroke: DataFrame) -> DataFrame:
    return _during_stay_days(_denominator(stroke), statin_at_discharge_orders(store))


def statin_exception(store: ClinicalStore, stroke: DataFrame) -> DataFrame:
    den = _denominator(stroke)
    keys = ["patient_id", "encounter_id"]
    not_given = _during_stay_days(den, statin_not_given(store)).withColumn("not_given", F.lit(True))
    # An allergy counts when its onset is on or before discharge: the earliest onset decides.
    first_allergy = statin_allergy(store).groupBy("patient_id").agg(F.min("onset_start").alias("first_onset"))
    low = low_ldl_encounters(store, stroke).select(*keys, F.lit(True).alias("low_ldl"))
    out = (
        den.select(*keys, "end_utc")
        .join(not_given, keys, "left")
        .join(first_allergy, "patient_id", "left")
        .join(low, keys, "left")
        .select(
            *keys,
            F.coalesce("not_given", F.lit(False)).alias("not_given"),
            F.coalesce(F.col("first_onset") <= F.col("end_utc"), F.lit(False)).alias("allergy"),
            F.coalesce("low_ldl", F.lit(False)).alias("low_ldl"),
        )
    )
    return out.where(F.col("not_given") | F.col("allergy") | F.col("low_ldl"))


def statin_initial_population(store: ClinicalStore, stroke: DataFrame, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    adults = stroke.where("adult").select("patient_id")
    pts = common.flag_per_patient(store.patient.select("patient_id", "birth_date"), adults, "adult_stroke")
    age = ft.whole_years(F.col("birth_date"), mp.first_day())
    ip = F.coalesce(age >= 18, F.lit(False)) | F.col("adult_stroke")
    return pts.select("patient_id", ip.alias("initial_population"))


def statin_discharge(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """All population flags per adult stroke encounter.

    The stroke encounters, a small part of all, are written once and read by every definition.
    """
    keys = ["patient_id", "encounter_id"]
    stroke = write_once(stroke_encounters(store, mp), "stroke-encounters")
    enc = stroke.where("adult").select(*keys, F.col("ischemic").alias("denominator"))
    excl = (
        stroke_discharge_disposition(stroke)
        .select(*keys)
        .unionByName(comfort_during_hospitalization(store, stroke).select(*keys))
        .distinct()
        .withColumn("x", F.lit(True))
    )
    num = statin_numerator(store, stroke).withColumn("n", F.lit(True))
    exc = statin_exception(store, stroke).select(*keys).withColumn("e", F.lit(True))
    ip = statin_initial_population(store, stroke, mp)
    sex = common.sde_sex(store).select("patient_id", F.col("sex_code").alias("sde_sex"))
    return (
        enc.join(excl, keys, "left")
        .join(num, keys, "left")
        .join(exc, keys, "left")
        .join(ip, "patient_id", "left")
        .join(sex, "patient_id", "left")
        .select(
            *keys,
            F.coalesce("initial_population", F.lit(False)).alias("initial_population"),
            "denominator",
            F.coalesce("x", F.lit(False)).alias("denominator_exclusion"),
            F.coalesce("n", F.lit(False)).alias("numerator"),
            F.coalesce("e", F.lit(False)).alias("denominator_exception"),
            "sde_sex",
        )
    )
