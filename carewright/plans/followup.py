"""What follows from cervical screening results: reports to submit, women to invite, and why tests didn't count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import cervical, common
from carewright.store import ClinicalStore

MEASURE = "http://terminology.example.org/fhir/Measure/CervicalCancerScreening"
POPULATION_SYSTEM = "http://terminology.hl7.org/CodeSystem/measure-population"
POPULATIONS = ("initial-population", "denominator", "denominator-exclusion", "numerator")


def _without_screening(store: ClinicalStore, mp: Period) -> DataFrame:
    """Patients of the denominator who are neither excluded nor screened."""
    open_ = F.col("denominator") & ~F.col("denominator_exclusion") & ~F.col("numerator")
    return cervical.cervical_flags(store, mp).where(open_).select("patient_id")


def cervical_care_gaps(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Women to invite: still without screening at the end of the period.

    ``cotest_missing``: only an HPV test within a day of a Pap test is lacking.
    """
    paps = cervical.pap_with_results(store).groupBy("patient_id").agg(F.max("effective_end").alias("last_pap_end"))
    visits = common.qualifying_visits(store, mp).groupBy("patient_id").agg(F.max("period.end_day").alias("last_visit_day"))
    age = ft.whole_years(F.col("birth_date"), mp.first_day())
    gaps = _without_screening(store, mp).join(store.patient.select("patient_id", age.alias("age")), "patient_id").join(paps, "patient_id", "left")
    gaps = common.flag_per_patient(gaps, cervical.pap_within_5_years(store, mp), "cotest_missing")
    return gaps.join(visits, "patient_id").select("patient_id", "age", "last_pap_end", "cotest_missing", "last_visit_day")


def screening_near_misses(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Tests, hysterectomies and diagnoses of women to invite, with everything that kept each from counting."""

    def judged(rows: DataFrame, resource_type: str, time: Column, faults: dict[str, Column]) -> DataFrame:
        all_ = {**faults, "no_time": time.isNull(), "too_late": time >= mp.end_lit()}
        reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in all_.items()])))
        return rows.select("patient_id", F.lit(resource_type).alias("resource_type"), F.col("id").alias("resource_id"), time.alias("event_time"), reasons.alias("reasons"))

    lacks = lambda condition: ~F.coalesce(condition, F.lit(False))
    end = F.col("effective.interval.end_utc")
    paps = judged(
        store.observation.where(store.in_sets("codes", "PapTest")),
        "Observation",
        end,
        {"status": lacks(F.col("status").isin(*cervical.REPORTABLE)), "no_value": ~F.col("has_value"), "too_early": end < mp.years_before_end(3)},
    )
    operations = judged(
        store.procedure.where(store.in_sets("codes", "HysterectomyNoResidualCervix")),
        "Procedure",
        F.col("performed.interval.end_utc"),
        {"status": lacks(F.col("status") == "completed")},
    )
    code = cervical.ABSENT_CERVIX.rpartition("|")[2]
    diagnoses = judged(
        store.condition.where(F.exists("codes", lambda c: F.endswith(c, F.lit(f"|{code}")))),
        "Condition",
        F.when(lacks(F.col("onset.kind") == "string"), F.col("onset.interval.start_utc")),
        {"status": ~F.array_contains("clinical_status", cervical.ACTIVE_CONDITION), "system": ~F.array_contains("codes", cervical.ABSENT_CERVIX)},
    )
    return paps.unionByName(operations).unionByName(diagnoses).join(_without_screening(store, mp), "patient_id", "left_semi")


def _evidence(store: ClinicalStore, mp: Period) -> DataFrame:
    """``(patient_id, reference)`` of all resources that a patient's result rests on."""
    cotests = cervical.cotests(store, mp)
    found = [
        ("Encounter", common.qualifying_encounters(store, mp), "encounter_id"),
        ("Observation", cervical.pap_within_3_years(store, mp), "observation_id"),
        ("Observation", cotests, "observation_id"),
        ("Observation", cotests, "hpv_id"),
        ("Condition", cervical.absence_of_cervix(store, mp), "condition_id"),
        ("Procedure", cervical.surgical_absence_of_cervix(store, mp), "procedure_id"),
    ]
    refs = [rows.select("patient_id", F.concat(F.lit(f"{kind}/"), F.col(column)).alias("reference")) for kind, rows, column in found]
    hospice = common.hospice_care(store, mp).select("patient_id", F.concat_ws("/", "resource_type", "resource_id").alias("reference"))
    return reduce(DataFrame.unionByName, refs, hospice)


def measure_reports(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """A FHIR MeasureReport for every patient of the initial population, with the resources behind the result."""
    excluded, screened = F.col("denominator_exclusion"), F.col("numerator")
    populations = F.array_compact(F.array(
        F.lit("denominator"),
        F.when(excluded, F.lit("denominator-exclusion")),
        F.lit("initial-population"),
        F.when(~excluded & screened, F.lit("numerator")),
    ))
    evidence = _evidence(store, mp).groupBy("patient_id").agg(F.array_sort(F.collect_set("reference")).alias("evidence"))
    rows = cervical.cervical_flags(store, mp).where("initial_population").join(evidence, "patient_id", "left").select(
        "patient_id", populations.alias("populations"), F.coalesce("evidence", F.array().cast("array<string>")).alias("evidence")
    )

    def population(code: str) -> Column:
        coding = F.struct(F.lit(POPULATION_SYSTEM).alias("system"), F.lit(code).alias("code"))
        return F.struct(F.struct(F.array(coding).alias("coding")).alias("code"), F.array_contains("populations", code).cast("int").alias("count"))

    report = F.struct(
        F.lit("MeasureReport").alias("resourceType"),
        F.lit("complete").alias("status"),
        F.lit("individual").alias("type"),
        F.lit(MEASURE).alias("measure"),
        F.struct(F.concat(F.lit("Patient/"), "patient_id").alias("reference")).alias("subject"),
        F.struct(mp.first_day().cast("string").alias("start"), mp.last_day().cast("string").alias("end")).alias("period"),
        F.array(F.struct(F.array(*map(population, POPULATIONS)).alias("population"))).alias("group"),
        F.when(F.size("evidence") > 0, F.transform("evidence", lambda e: F.struct(e.alias("reference")))).alias("evaluatedResource"),
    )
    return rows.withColumn("json", F.to_json(report))
