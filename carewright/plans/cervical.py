"""Cervical cancer screening: women 23-64 screened by a Pap test in three years, or a Pap
with an HPV co-test in five years (age 30+), excluding hospice and absence of the cervix.

Definitions are raw and independent, as the measure states them: the numerator is not
conditioned on the denominator.  Nesting happens only in the population summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.operators.intervals import band_join
from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import common
from carewright.store import ClinicalStore

DAY_MS = 86_400_000
REPORTABLE = ("final", "amended", "corrected", "preliminary")
# Congenital absence of cervix, under the US-edition SNOMED system.
ABSENT_CERVIX = "http://snomed.info/sct/731000124108|37687000"
ACTIVE_CONDITION = "http://terminology.hl7.org/CodeSystem/condition-clinical|active"


def _lab_results(store: ClinicalStore, valueset: str) -> DataFrame:
    return store.observation.where(
        store.in_sets("codes", valueset) & F.col("status").isin(*REPORTABLE) & F.col("has_value")
    )


def pap_with_results(store: ClinicalStore) -> DataFrame:
    return _lab_results(store, "PapTest").select(
        "patient_id",
        F.col("id").alias("observation_id"),
        F.col("effective.interval.start_utc").alias("effective_start"),
        F.col("effective.interval.end_utc").alias("effective_end"),
    )


def _ends_in_lookback(mp: Period, years: int):
    lo, hi = mp.years_before_end(years), mp.end_lit()
    end = F.col("effective.interval.end_utc")
    return (end >= lo) & (end < hi)


def pap_within_3_years(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return (
        _lab_results(store, "PapTest")
        .where(_ends_in_lookback(mp, 3))
        .select("patient_id", F.col("id").alias("observation_id"), F.col("effective.interval.end_utc").alias("effective_end"))
    )


def pap_within_5_years(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paps at age 30+ (at the test's local day) ending within five years before MP end."""
    paps = _lab_results(store, "PapTest").where(_ends_in_lookback(mp, 5))
    births = store.patient.select("patient_id", "birth_date")
    age = ft.whole_years(F.col("birth_date"), F.col("effective.interval.start_day"))
    return paps.join(births, "patient_id").where(age >= 30).select(
        "patient_id", F.col("id").alias("observation_id"), F.col("effective.interval.start_utc").alias("start_utc")
    )


def cotests(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Pairs of a five-year Pap and an HPV test starting within 24 hours either side (a band
    join on the patient and day bucket)."""
    paps = pap_within_5_years(store, mp).select(
        "patient_id",
        "observation_id",
        F.timestamp_add("HOUR", F.lit(-24), F.col("start_utc")).alias("lo"),
        F.timestamp_add("HOUR", F.lit(24), F.col("start_utc")).alias("hi"),
    )
    hpv = _lab_results(store, "HPVTest").select(
        "patient_id", F.col("id").alias("hpv_id"), F.col("effective.interval.start_utc").alias("hpv_start")
    )
    return band_join(paps, hpv, ["patient_id"], "lo", "hi", "hpv_start", DAY_MS)


def pap_with_hpv_within_5_years(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return cotests(store, mp).groupBy("patient_id", "observation_id").agg(F.count("*").cast("int").alias("hpv_count"))


def absence_of_cervix(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    onset = F.col("onset.interval.start_utc")
    return store.condition.where(
        F.array_contains("codes", ABSENT_CERVIX)
        & F.array_contains("clinical_status", ACTIVE_CONDITION)
        & (F.coalesce(F.col("onset.kind"), F.lit("")) != "string")
        & (onset < mp.end_lit())
    ).select("patient_id", F.col("id").alias("condition_id"), onset.alias("onset_start"))


def surgical_absence_of_cervix(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    end = F.col("performed.interval.end_utc")
    return store.procedure.where(
        store.in_sets("codes", "HysterectomyNoResidualCervix") & (F.col("status") == "completed") & (end < mp.end_lit())
    ).select("patient_id", F.col("id").alias("procedure_id"), end.alias("performed_end"))


def eligible(mp: Period) -> Column:
    """Female and aged 23-64 at MP start, by a patient's row; null if unknown."""
    return (F.col("gender") == "female") & ft.whole_years(F.col("birth_date"), mp.first_day()).between(23, 64)


def initial_population(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Three-valued: female, aged 23-64 at MP start, with a qualifying visit."""
    pts = store.patient.select("patient_id", "gender", "birth_date")
    pts = common.flag_per_patient(pts, common.qualifying_encounters(store, mp), "has_visit")
    ip = eligible(mp) & F.col("has_visit")
    return pts.select("patient_id", ip.alias("initial_population"), ip.alias("denominator"))


def exclusion(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    hits = (
        common.hospice_patients(store, mp)
        .unionByName(absence_of_cervix(store, mp).select("patient_id"))
        .unionByName(surgical_absence_of_cervix(store, mp).select("patient_id"))
    )
    return common.flag_per_patient(store.patient.select("patient_id"), hits, "denominator_exclusion")


def numerator(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    hits = pap_within_3_years(store, mp).select("patient_id").unionByName(
        pap_with_hpv_within_5_years(store, mp).select("patient_id")
    )
    return common.flag_per_patient(store.patient.select("patient_id"), hits, "numerator")


LIST_COLUMNS = (
    "pap_with_results",
    "pap_within_3_years",
    "pap_within_5_years",
    "pap_with_hpv_within_5_years",
    "absence_of_cervix",
    "surgical_absence_of_cervix",
    "sde_race",
    "sde_ethnicity",
    "sde_payer",
)


def cervical_flags(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """The measure's populations and the sex of every patient."""
    return (
        initial_population(store, mp)
        .join(exclusion(store, mp), "patient_id", "left")
        .join(numerator(store, mp), "patient_id", "left")
        .join(common.sde_sex(store).select("patient_id", F.col("sex_code").alias("sde_sex")), "patient_id", "left")
    )


def cervical_screening(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """All definitions for every patient: flags, sorted id lists and supplemental data."""
    code = F.concat(F.coalesce("system", F.lit("")), F.lit("|"), F.coalesce("code", F.lit("")))
    found = {
        "visit": common.qualifying_encounters(store, mp).select("patient_id", F.lit(None).alias("item")),
        "hospice": common.hospice_patients(store, mp).select("patient_id", F.lit(None).alias("item")),
        "pap_with_results": pap_with_results(store).select("patient_id", F.col("observation_id").alias("item")),
        "pap_within_3_years": pap_within_3_years(store, mp).select("patient_id", F.col("observation_id").alias("item")),
        "pap_within_5_years": pap_within_5_years(store, mp).select("patient_id", F.col("observation_id").alias("item")),
        "pap_with_hpv_within_5_years": pap_with_hpv_within_5_years(store, mp).select("patient_id", F.col("observation_id").alias("item")),
        "absence_of_cervix": absence_of_cervix(store, mp).select("patient_id", F.col("condition_id").alias("item")),
        "surgical_absence_of_cervix": surgical_absence_of_cervix(store, mp).select("patient_id", F.col("procedure_id").alias("item")),
        "sde_race": common.sde_race(store).select("patient_id", code.alias("item")),
        "sde_ethnicity": common.sde_ethnicity(store).select("patient_id", code.alias("item")),
        "sde_payer": common.sde_payer(store).select("patient_id", F.col("payer_code").alias("item")),
    }
    patients = store.patient.select("patient_id", eligible(mp).alias("eligible"), common.sex_code().alias("sde_sex"))
    population = F.col("eligible") & common.any_of("visit")
    return common.with_found(patients, found).select(
        "patient_id",
        population.alias("initial_population"),
        population.alias("denominator"),
        common.any_of("hospice", "absence_of_cervix", "surgical_absence_of_cervix").alias("denominator_exclusion"),
        common.any_of("pap_within_3_years", "pap_with_hpv_within_5_years").alias("numerator"),
        *[common.items_of(c).alias(c) for c in LIST_COLUMNS[:6]],
        "sde_sex",
        *[common.items_of(c).alias(c) for c in LIST_COLUMNS[6:]],
    )
