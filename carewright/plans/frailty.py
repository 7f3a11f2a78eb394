"""Advanced illness, frailty and long-term care exclusions (no status checks anywhere).

Older adults are excluded from several measures when frail and either very old or
advanced-ill, or when living long-term in a nursing facility.  The diagnosis link between an
encounter and a condition is a *text suffix* match of the reference against the condition id,
implemented as an equi join on the reference's endings of each id length that occurs, so
it stays a hash join however many conditions a patient has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft
from carewright.operators.intervals import collapse_intervals
from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import common
from carewright.store import ClinicalStore

DAY_MS = 86_400_000
OUTPATIENT_SETS = ("Outpatient", "Observation", "ED", "NonacuteInpatient")
LONG_TERM_SETS = ("CareServicesLongTermResidentialFacility", "NursingFacilityVisit")


def _advanced_illness_encounters(store: ClinicalStore, sets: tuple[str, ...], mp: Period) -> DataFrame:
    lo, hi = mp.years_before_end(2), mp.end_lit()
    enc = store.encounter.where(
        store.in_sets("type_codes", *sets) & (F.col("period.start_utc") >= lo) & (F.col("period.start_utc") < hi)
    )
    refs = enc.select(
        "patient_id", F.col("id").alias("encounter_id"), F.explode("diagnosis").alias("d")
    ).where(F.col("d.ref").isNotNull() & (F.length("d.ref") > 0))
    ill = store.condition.where(store.in_sets("codes", "AdvancedIllness")).select("patient_id", F.col("id").alias("cid"))
    # A reference can only end with an id of a length that the patient's conditions have.
    lengths = ill.select("patient_id", F.length("cid").alias("n")).where("n > 0").distinct()
    endings = refs.join(lengths, "patient_id").where(F.length("d.ref") >= F.col("n")).select("patient_id", "encounter_id", F.expr("right(d.ref, n)").alias("cid"))
    return endings.join(ill, ["patient_id", "cid"], "left_semi").select("patient_id", "encounter_id").distinct()


def outpatient_advanced_illness(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return _advanced_illness_encounters(store, OUTPATIENT_SETS, mp)


def inpatient_advanced_illness(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return _advanced_illness_encounters(store, ("AcuteInpatient",), mp)


def dementia_medications(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    first = mp.year_before_first_day()
    last = mp.last_day()
    h = F.col("handed_over")
    return store.medication_dispense.where(
        store.in_sets("codes", "DementiaMedications")
        & h["start_day"].between(first, last)
        & h["end_day"].between(first, last)
    ).select("patient_id", F.col("id").alias("dispense_id"), h["start_day"].alias("handed_over_day"))


def _point_or_period(choice: Column, mp: Period) -> Column:
    """dateTime points must lie in the period by day; Periods must overlap it."""
    return F.coalesce(
        F.when(choice["kind"] == "dateTime", mp.contains_days(choice["interval"])).when(
            choice["kind"] == "Period", mp.overlaps(choice["interval"])
        ),
        F.lit(False),
    )


def frailty_sources(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """``(patient_id, source)`` for each kind of frailty evidence in the period."""
    a = store.device_request.where(
        store.in_sets("codes", "FrailtyDevice") & F.coalesce(mp.contains_days(F.col("authored")), F.lit(False))
    ).select("patient_id", F.lit("a").alias("source"))
    b = store.device_use.where(
        store.in_sets("codes", "FrailtyDevice") & _point_or_period(F.col("timing"), mp)
    ).select("patient_id", F.lit("b").alias("source"))
    c = store.condition.where(
        store.in_sets("codes", "FrailtyDiagnosis") & _point_or_period(F.col("onset"), mp)
    ).select("patient_id", F.lit("c").alias("source"))
    d = store.encounter.where(
        store.in_sets("type_codes", "FrailtyEncounter") & mp.overlaps(F.col("period"))
    ).select("patient_id", F.lit("d").alias("source"))
    e = store.observation.where(
        store.in_sets("codes", "FrailtySymptom") & _point_or_period(F.col("effective"), mp)
    ).select("patient_id", F.lit("e").alias("source"))
    return a.unionByName(b).unionByName(c).unionByName(d).unionByName(e)


def has_frailty(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    per_patient = frailty_sources(store, mp).groupBy("patient_id").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    return (
        store.patient.select("patient_id")
        .join(per_patient, "patient_id", "left")
        .select(
            "patient_id",
            F.col("sources").isNotNull().alias("has_frailty"),
            F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        )
    )


def long_term_care_periods(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct long-term-care stays overlapping the period, clipped to it."""
    p = F.col("period")
    return (
        store.encounter.where(store.in_sets("type_codes", *LONG_TERM_SETS) & mp.overlaps(p))
        .select(
            "patient_id",
            F.greatest(F.coalesce(p["start_utc"], mp.start_lit()), mp.start_lit()).alias("start"),
            F.least(F.coalesce(p["end_utc"], mp.end_lit()), mp.end_lit()).alias("end"),
        )
        .distinct()
    )


def long_term_care_days(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    islands = collapse_intervals(long_term_care_periods(store, mp), ["patient_id"], "start", "end")
    whole_days = F.floor(F.timestamp_diff("MILLISECOND", F.col("start"), F.col("end")) / DAY_MS)
    days = islands.groupBy("patient_id").agg(F.sum(whole_days).cast("int").alias("days"))
    return (
        store.patient.select("patient_id")
        .join(days, "patient_id", "left")
        .select("patient_id", "days", (F.col("days") > 90).alias("more_than_90"))
    )


def frailty_exclusion(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """The exclusion library for every patient, with three-valued age logic."""
    pts = store.patient.select("patient_id", ft.whole_years(F.col("birth_date"), mp.first_day()).alias("age"))
    frail = has_frailty(store, mp).select("patient_id", F.col("has_frailty").alias("frailty"))
    outp = outpatient_advanced_illness(store, mp).groupBy("patient_id").agg(F.count("*").cast("int").alias("outpatient_count"))
    inp = inpatient_advanced_illness(store, mp).select("patient_id")
    dem = dementia_medications(store, mp).select("patient_id")
    ltc = long_term_care_days(store, mp).select("patient_id", F.col("days").alias("ltc_days"), F.col("more_than_90").alias("ltc_over_90"))
    base = pts.join(frail, "patient_id", "left").join(outp, "patient_id", "left")
    base = common.flag_per_patient(base, inp, "_inp")
    base = common.flag_per_patient(base, dem, "_dem")
    base = base.join(ltc, "patient_id", "left")
    count = F.coalesce("outpatient_count", F.lit(0))
    illness = (count >= 2) | F.col("_inp") | F.col("_dem")
    age = F.col("age")
    frailty = F.coalesce("frailty", F.lit(False))
    over_80 = (age.between(66, 80) & frailty & illness) | ((age >= 81) & frailty)
    under_80 = (age >= 65) & frailty & illness
    return base.select(
        "patient_id",
        "age",
        frailty.alias("frailty"),
        count.cast("int").alias("outpatient_count"),
        illness.alias("illness"),
        over_80.alias("over_80"),
        under_80.alias("under_80"),
        "ltc_days",
        "ltc_over_90",
    )
