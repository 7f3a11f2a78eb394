"""Cohorts and supplemental data shared by several measures.

Every function takes a :class:`~carewright.store.ClinicalStore` and, where dates matter, a
:class:`~carewright.period.MeasurementPeriod`, and returns a DataFrame.  Value-set filters
compare the names of the sets that every resource was tagged with, a map-side filter with no join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.period import DEFAULT_PERIOD, Period, date_lit
from carewright.store import ClinicalStore

SEX_SYSTEM = "http://hl7.org/fhir/v3/AdministrativeGender"
RACE_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
ETHNICITY_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity"
# Sets whose finished visits make a patient eligible for adult outpatient measures.
OUTPATIENT_VISIT_SETS = (
    "OfficeVisit",
    "AnnualWellnessVisit",
    "PreventiveCareEstablished18Up",
    "PreventiveCareInitial18Up",
    "HomeHealthcareServices",
)
# Discharge dispositions to hospice under the US-edition SNOMED system.
HOSPICE_DISPOSITIONS = (
    "http://snomed.info/sct/731000124108|428361000124107",
    "http://snomed.info/sct/731000124108|428371000124100",
)


def flag_per_patient(patients: DataFrame, hits: DataFrame, name: str) -> DataFrame:
    """``patients`` plus a never-null boolean ``name``: the patient has a row in ``hits``."""
    keys = hits.select("patient_id").distinct().withColumn(name, F.lit(True))
    return patients.join(keys, "patient_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def with_found(patients: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """``patients`` plus ``found``: what each definition found for a patient, as sorted distinct ``(definition, item)``.

    Each table of ``found`` has the columns ``patient_id`` and ``item``; a null item is kept.  All of them meet in one
    aggregate, so a task sorts its patients once, not once for every definition.
    """
    own = [c for c in patients.columns if c != "patient_id"]
    rows = [df.select("patient_id", F.struct(F.lit(name).alias("definition"), F.col("item").cast("string").alias("item")).alias("found")) for name, df in found.items()]
    rows.append(patients.select("patient_id", F.struct(F.lit(True).alias("listed"), *own).alias("patient")))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    gathered = together.groupBy("patient_id").agg(F.first("patient", ignorenulls=True).alias("patient"), F.array_sort(F.collect_set("found")).alias("found"))
    return gathered.where("patient is not null").select("patient_id", *[F.col("patient")[c].alias(c) for c in own], "found")


def items_of(name: str) -> Column:
    """The items of one definition, without null, from ``found``."""
    return F.transform(F.filter("found", lambda f: (f["definition"] == name) & f["item"].isNotNull()), lambda f: f["item"])


def any_of(*names: str) -> Column:
    """Whether one of the definitions found anything, from ``found``."""
    return F.exists("found", lambda f: f["definition"].isin(*names))


def patient_table(store: ClinicalStore) -> DataFrame:
    return store.patient.select("patient_id", "gender", "birth_date", "birth_precision")


def patient_ages(store: ClinicalStore, as_of: dt.date | None = None) -> DataFrame:
    """Whole calendar years, months and days from birth to ``as_of`` (default MP start)."""
    day = date_lit(as_of) if as_of else DEFAULT_PERIOD.first_day()
    b = F.col("birth_date")
    return store.patient.select(
        "patient_id",
        ft.whole_years(b, day).alias("age_years"),
        ft.whole_months(b, day).alias("age_months"),
        F.datediff(day, b).cast("int").alias("age_days"),
    )


def encounters_in_sets(store: ClinicalStore, *sets: str) -> DataFrame:
    return store.encounter.where(store.in_sets("type_codes", *sets))


def qualifying_visits(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Finished outpatient-type visits lying within the period by day."""
    return encounters_in_sets(store, *OUTPATIENT_VISIT_SETS).where((F.col("status") == "finished") & mp.contains_days(F.col("period")))


def qualifying_encounters(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return qualifying_visits(store, mp).select("patient_id", F.col("id").alias("encounter_id"))


def hospice_care(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Resources that show hospice care in the period: discharge, order or performed procedure."""
    discharged = encounters_in_sets(store, "EncounterInpatient").where(
        (F.col("status") == "finished")
        & F.get("discharge_codes", 0).isin(*HOSPICE_DISPOSITIONS)
        & mp.days_between(F.col("period.end_day"))
    )
    ordered = store.service_request.where(
        store.in_sets("codes", "HospiceCareAmbulatory") & (F.col("intent") == "order") & mp.days_between(F.col("authored.start_day"))
    )
    performed = store.procedure.where(
        store.in_sets("codes", "HospiceCareAmbulatory") & (F.col("status") == "completed") & mp.overlaps(F.col("performed.interval"))
    )
    found = {"Encounter": discharged, "ServiceRequest": ordered, "Procedure": performed}
    return reduce(DataFrame.unionByName, [df.select("patient_id", F.lit(t).alias("resource_type"), F.col("id").alias("resource_id")) for t, df in found.items()])


def hospice_patients(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return hospice_care(store, mp).select("patient_id")


def has_hospice(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return flag_per_patient(store.patient.select("patient_id"), hospice_patients(store, mp), "has_hospice")


def sex_code() -> Column:
    """Administrative code of a patient's gender."""
    return F.when(F.col("gender") == "male", F.lit("M")).when(F.col("gender") == "female", F.lit("F"))


def sde_sex(store: ClinicalStore) -> DataFrame:
    code = sex_code()
    return store.patient.select(
        "patient_id",
        code.alias("sex_code"),
        F.when(code.isNotNull(), F.lit(SEX_SYSTEM)).alias("sex_system"),
    )


def _extension_codings(store: ClinicalStore, url: str) -> DataFrame:
    ext = F.filter("extension", lambda e: F.coalesce(e["url"] == url, F.lit(False)))
    subs = F.flatten(F.transform(ext, lambda e: F.coalesce(e["extension"], F.array())))
    codings = F.transform(
        F.filter(subs, lambda s: s["url"].isin("ombCategory", "detailed") & s["valueCoding"].isNotNull()),
        lambda s: F.struct(s["valueCoding"]["system"].alias("system"), s["valueCoding"]["code"].alias("code")),
    )
    return store.patient.select("patient_id", F.explode(F.array_distinct(codings)).alias("c")).select(
        "patient_id", "c.system", "c.code"
    )


def sde_race(store: ClinicalStore) -> DataFrame:
    return _extension_codings(store, RACE_URL)


def sde_ethnicity(store: ClinicalStore) -> DataFrame:
    return _extension_codings(store, ETHNICITY_URL)


def sde_payer(store: ClinicalStore) -> DataFrame:
    """Distinct payer type and coverage period per patient; no date filter."""
    return (
        store.coverage.where(store.in_sets("codes", "Payer"))
        .select(
            "patient_id",
            F.get("codes", 0).alias("payer_code"),
            F.col("period.start_utc").alias("period_start"),
            F.col("period.end_utc").alias("period_end"),
        )
        .distinct()
    )
