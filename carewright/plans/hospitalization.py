"""Inpatient stays and the hospitalization around them.

A *stay* is an Encounter typed Encounter Inpatient or Non-Elective Inpatient with a start.
The look-backs ("an emergency visit that ended within an hour before admission") are band
joins on ``(patient_id, hour bucket)`` (see ``operators.intervals.band_join``), so a patient
with thousands of encounters is never compared all-against-all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.operators.intervals import band_join
from carewright.period import DEFAULT_PERIOD, Period
from carewright.store import ClinicalStore

HOUR_MS = 3_600_000
STAY_SETS = ("EncounterInpatient", "NonElectiveInpatientEncounter")


def inpatient_encounters(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Finished inpatient encounters of at most 120 days ending within the period."""
    length = F.datediff("period.end_day", "period.start_day")
    return (
        store.encounter.where(
            store.in_sets("type_codes", "EncounterInpatient")
            & (F.col("status") == "finished")
            & F.col("period.start_utc").isNotNull()
            & F.col("period.end_utc").between(mp.start_lit(), mp.end_lit())
            & (length <= 120)
        )
        .select("patient_id", F.col("id").alias("encounter_id"), length.cast("int").alias("length_days"))
    )


def stays(store: ClinicalStore) -> DataFrame:
    return store.encounter.where(store.in_sets("type_codes", *STAY_SETS) & F.col("period.start_utc").isNotNull()).select(
        "patient_id",
        F.col("id").alias("encounter_id"),
        F.col("period.start_utc").alias("stay_start"),
        F.col("period.end_utc").alias("stay_end"),
        F.col("period.start_day").alias("stay_start_day"),
        F.col("period.end_day").alias("stay_end_day"),
        F.col("location").alias("stay_locations"),
    )


def _emergency_visits(store: ClinicalStore, finished_only: bool) -> DataFrame:
    cond = store.in_sets("type_codes", "EmergencyDepartmentVisit")
    if finished_only:
        cond = cond & (F.col("status") == "finished")
    return store.encounter.where(cond).select(
        "patient_id",
        F.col("id").alias("ed_id"),
        F.col("period.start_utc").alias("ed_start"),
        F.col("period.end_utc").alias("ed_end"),
        F.col("period.start_day").alias("ed_start_day"),
        F.col("location").alias("ed_locations"),
    )


def _ed_lookup(store: ClinicalStore) -> DataFrame:
    """Per stay: number of finished ED visits ending in [start - 1 h, start], and the one."""
    s = stays(store).withColumn("_lo", F.timestamp_add("HOUR", F.lit(-1), "stay_start"))
    pairs = band_join(s, _emergency_visits(store, True), ["patient_id"], "_lo", "stay_start", "ed_end", HOUR_MS)
    agg = pairs.groupBy("patient_id", "encounter_id").agg(
        F.count("*").cast("int").alias("ed_count"),
        F.min(F.struct("ed_id", "ed_start", "ed_start_day", "ed_locations")).alias("ed"),
    )
    out = s.drop("_lo").join(agg, ["patient_id", "encounter_id"], "left")
    return out.withColumn("ed_count", F.coalesce("ed_count", F.lit(0))).withColumn(
        "ed", F.when(F.col("ed_count") == 1, F.col("ed"))
    )


def ed_visit_before_admission(store: ClinicalStore) -> DataFrame:
    return _ed_lookup(store).select(
        "patient_id",
        "encounter_id",
        "ed_count",
        F.col("ed.ed_id").alias("ed_encounter_id"),
        (F.col("ed_count") > 1).alias("error"),
    )


def hospitalization(store: ClinicalStore) -> DataFrame:
    h = _ed_lookup(store)
    err = F.col("ed_count") > 1
    has_ed = F.col("ed").isNotNull()
    admission = F.when(has_ed, F.col("ed.ed_start")).otherwise(F.col("stay_start"))
    admission_day = F.when(has_ed, F.col("ed.ed_start_day")).otherwise(F.col("stay_start_day"))
    return h.select(
        "patient_id",
        "encounter_id",
        F.when(~err, admission).alias("admission_time"),
        F.when(~err, F.col("stay_end")).alias("discharge_time"),
        F.when(~err, F.datediff("stay_end_day", admission_day)).cast("int").alias("length_days"),
        err.alias("error"),
    )


def hospitalization_locations(store: ClinicalStore) -> DataFrame:
    h = _ed_lookup(store).where(F.col("ed_count") <= 1)
    tag = lambda src: (lambda loc: F.struct(F.lit(src).alias("source"), loc["ref"].alias("ref"), loc["period"].alias("period")))
    ed_locs = F.transform(F.coalesce(F.col("ed.ed_locations"), F.array()), tag("ed"))
    stay_locs = F.transform(F.coalesce(F.col("stay_locations"), F.array()), tag("stay"))
    return h.select("patient_id", "encounter_id", F.posexplode(F.concat(ed_locs, stay_locs)).alias("position", "l")).select(
        "patient_id",
        "encounter_id",
        F.col("position").cast("int").alias("position"),
        F.col("l.source").alias("source"),
        F.col("l.ref").alias("location_ref"),
        F.col("l.period.start_utc").alias("loc_start"),
        F.col("l.period.end_utc").alias("loc_end"),
    )


def hospital_arrival_time(store: ClinicalStore) -> DataFrame:
    """Start of the earliest hospitalization location (nulls sort first)."""
    locs = hospitalization_locations(store)
    return locs.groupBy("patient_id", "encounter_id").agg(
        F.min(F.struct(F.col("loc_start").isNotNull().alias("known"), "loc_start", "position")).alias("first"),
        F.count("*").cast("int").alias("location_count"),
    ).select("patient_id", "encounter_id", F.col("first.loc_start").alias("arrival_time"), "location_count")


def _latest_before(left: DataFrame, cands: DataFrame, anchor: str, prefix: str) -> DataFrame:
    """Per left row, the candidate with the latest end in [anchor - 1 h, anchor] (ties:
    greatest id).  Left rows without one are kept with null candidate columns."""
    l2 = left.withColumn("_lo", F.timestamp_add("HOUR", F.lit(-1), F.col(anchor)))
    pairs = band_join(l2, cands, ["patient_id"], "_lo", anchor, f"{prefix}_end", HOUR_MS)
    best = pairs.groupBy("patient_id", "encounter_id").agg(
        F.max(F.struct(f"{prefix}_end", f"{prefix}_id", f"{prefix}_start", f"{prefix}_start_day")).alias(prefix)
    )
    return left.join(best, ["patient_id", "encounter_id"], "left")


def _typed_encounters(store: ClinicalStore, valueset: str, prefix: str) -> DataFrame:
    return store.encounter.where(store.in_sets("type_codes", valueset)).select(
        "patient_id",
        F.col("id").alias(f"{prefix}_id"),
        F.col("period.start_utc").alias(f"{prefix}_start"),
        F.col("period.end_utc").alias(f"{prefix}_end"),
        F.col("period.start_day").alias(f"{prefix}_start_day"),
    )


def hospitalization_with_observation(store: ClinicalStore) -> DataFrame:
    """Stay extended back through an observation stay, then an ED visit, each ending within
    an hour before; no status checks."""
    s = stays(store).drop("stay_locations")
    with_obs = _latest_before(s, _typed_encounters(store, "ObservationServices", "obs"), "stay_start", "obs")
    has_obs_start = F.col("obs").isNotNull() & F.col("obs.obs_start").isNotNull()
    with_obs = with_obs.withColumn("visit_start", F.when(has_obs_start, F.col("obs.obs_start")).otherwise(F.col("stay_start"))).withColumn(
        "visit_day", F.when(has_obs_start, F.col("obs.obs_start_day")).otherwise(F.col("stay_start_day"))
    )
    with_ed = _latest_before(with_obs, _typed_encounters(store, "EmergencyDepartmentVisit", "edv"), "visit_start", "edv")
    has_ed_start = F.col("edv").isNotNull() & F.col("edv.edv_start").isNotNull()
    hosp_start = F.when(has_ed_start, F.col("edv.edv_start")).otherwise(F.col("visit_start"))
    hosp_day = F.when(has_ed_start, F.col("edv.edv_start_day")).otherwise(F.col("visit_day"))
    return with_ed.select(
        "patient_id",
        "encounter_id",
        F.col("obs.obs_id").alias("obs_encounter_id"),
        F.col("edv.edv_id").alias("ed_encounter_id"),
        hosp_start.alias("hosp_start"),
        F.col("stay_end").alias("hosp_end"),
        F.datediff("stay_end_day", hosp_day).cast("int").alias("length_days"),
        hosp_day.alias("hosp_start_day"),
        "stay_start_day",
    )


def vte_icu_windows(store: ClinicalStore, hosp: DataFrame | None = None) -> DataFrame:
    """First ICU location inside each stay and the day windows of the VTE measures.

    ``hosp``: the result of ``hospitalization_with_observation``, if it is stored already.
    """
    hosp = hospitalization_with_observation(store) if hosp is None else hosp
    enc = store.encounter.select("patient_id", F.col("id").alias("encounter_id"), "location", F.col("period").alias("stay_period"))
    locs = enc.select("patient_id", "encounter_id", "stay_period", F.posexplode("location").alias("position", "l")).select(
        "patient_id",
        "encounter_id",
        "stay_period",
        "position",
        F.when(F.instr("l.ref", "/") > 0, F.substring_index("l.ref", "/", -1)).otherwise(F.col("l.ref")).alias("location_id"),
        F.col("l.period").alias("loc_period"),
    )
    icu_locations = store.location.where(store.in_sets("codes", "IntensiveCareUnit")).select(
        "patient_id", F.col("id").alias("location_id")
    )
    inside = (
        F.col("loc_period.start_utc").isNotNull()
        & F.col("loc_period.end_utc").isNotNull()
        & (F.col("loc_period.start_utc") >= F.col("stay_period.start_utc"))
        & (F.col("stay_period.end_utc").isNull() | (F.col("loc_period.end_utc") <= F.col("stay_period.end_utc")))
    )
    icu = (
        locs.join(icu_locations, ["patient_id", "location_id"], "left_semi")
        .where(inside)
        .groupBy("patient_id", "encounter_id")
        .agg(F.min(F.struct(F.col("loc_period.start_utc").alias("s"), "position", "location_id", "loc_period")).alias("icu"))
    )
    out = hosp.join(icu, ["patient_id", "encounter_id"], "left")
    return out.select(
        "patient_id",
        "encounter_id",
        F.col("icu.location_id").alias("icu_location_id"),
        F.col("icu.loc_period.start_utc").alias("icu_start"),
        F.col("icu.loc_period.end_utc").alias("icu_end"),
        F.col("hosp_start_day").alias("window_start"),
        F.date_add("stay_start_day", 2).alias("admission_window_end"),
        F.date_add(F.col("icu.loc_period.start_day"), 2).alias("icu_window_end"),
    )
