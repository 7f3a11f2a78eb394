"""Job entry points: each takes ``(spark, folder)`` and returns the job's result DataFrame.

``folder`` holds the landing tables as Parquet: ``patient_bundles``, ``valueset_files`` and,
for run evaluation, ``measure_runs``.  Every job reads the whole landing tables; the measures
use the default measurement period, calendar 2019 (see :mod:`carewright.period`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carewright.operators import elements
from carewright.plans import cervical, common, followup, frailty, history, hospitalization, ingest, reporting, runs, statin, tables
from carewright.sources.runs import read_measure_runs, validate_runs
from carewright.sources.valuesets import load_valuesets, read_valueset_files, valueset_file_audit
from carewright.storage import write_once
from carewright.store import ClinicalStore
from carewright.streaming.bundles_stream import run_bundle_stream_ingest, run_cervical_screening_stream, stream_root


def _store(spark: SparkSession, folder: str) -> ClinicalStore:
    return ClinicalStore.from_folder(spark, folder)


# ---- ingest and tables ------------------------------------------------------------------
def bundle_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.bundle_ingest(_store(spark, folder))


def bundle_owners(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.bundle_owners(_store(spark, folder))


def bundle_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.bundle_rejects(_store(spark, folder))


def flatten_resources(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flatten_resources(_store(spark, folder))


def assemble_patient_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.assemble_patient_bundles(_store(spark, folder))


def resource_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resource_version_audit(_store(spark, folder))


def valueset_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_valuesets(read_valueset_files(spark, os.path.join(folder, "valueset_files.parquet")))


def valueset_membership(spark: SparkSession, folder: str) -> DataFrame:
    return tables.valueset_membership(_store(spark, folder))


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.unmapped_codes(_store(spark, folder))


def valueset_audit(spark: SparkSession, folder: str) -> DataFrame:
    return valueset_file_audit(read_valueset_files(spark, os.path.join(folder, "valueset_files.parquet")))


def resource_extensions(spark: SparkSession, folder: str) -> DataFrame:
    return elements.resource_extensions(_store(spark, folder).current)


def unresolved_references(spark: SparkSession, folder: str) -> DataFrame:
    return elements.unresolved_references(_store(spark, folder).current)


def resource_times(spark: SparkSession, folder: str) -> DataFrame:
    return tables.resource_times(_store(spark, folder))


def patient_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.patient_table(_store(spark, folder))


def encounter_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.encounter_table(_store(spark, folder))


def observation_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.observation_table(_store(spark, folder))


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return tables.condition_prevalence(_store(spark, folder))


def encounter_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.encounter_diagnoses(_store(spark, folder))


def principal_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return tables.principal_diagnosis(_store(spark, folder))


def medication_codes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.medication_codes(_store(spark, folder))


def resource_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return tables.resource_provenance(_store(spark, folder))


def patient_ages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.patient_ages(_store(spark, folder))


def encounter_islands(spark: SparkSession, folder: str) -> DataFrame:
    return tables.encounter_islands(_store(spark, folder))


# ---- shared cohorts and supplemental data ---------------------------------------------------
def qualifying_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return common.qualifying_encounters(_store(spark, folder))


def has_hospice(spark: SparkSession, folder: str) -> DataFrame:
    return common.has_hospice(_store(spark, folder))


def sde_sex(spark: SparkSession, folder: str) -> DataFrame:
    return common.sde_sex(_store(spark, folder))


def sde_race(spark: SparkSession, folder: str) -> DataFrame:
    return common.sde_race(_store(spark, folder))


def sde_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    return common.sde_ethnicity(_store(spark, folder))


def sde_payer(spark: SparkSession, folder: str) -> DataFrame:
    return common.sde_payer(_store(spark, folder))


# ---- cervical cancer screening --------------------------------------------------------------
def cervical_initial_population(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.initial_population(_store(spark, folder))


def pap_with_results(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.pap_with_results(_store(spark, folder))


def pap_within_3_years(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.pap_within_3_years(_store(spark, folder))


def pap_with_hpv_within_5_years(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.pap_with_hpv_within_5_years(_store(spark, folder))


def absence_of_cervix(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.absence_of_cervix(_store(spark, folder))


def surgical_absence_of_cervix(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.surgical_absence_of_cervix(_store(spark, folder))


def cervical_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.exclusion(_store(spark, folder))


def cervical_numerator(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.numerator(_store(spark, folder))


def cervical_screening(spark: SparkSession, folder: str) -> DataFrame:
    return cervical.cervical_screening(_store(spark, folder))


# ---- hospitalization -------------------------------------------------------------------------
def inpatient_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.inpatient_encounters(_store(spark, folder))


def ed_visit_before_admission(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.ed_visit_before_admission(_store(spark, folder))


def hospitalization_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.hospitalization(_store(spark, folder))


def hospitalization_locations(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.hospitalization_locations(_store(spark, folder))


def hospital_arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.hospital_arrival_time(_store(spark, folder))


def hospitalization_with_observation(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.hospitalization_with_observation(_store(spark, folder)).drop("hosp_start_day", "stay_start_day")


def vte_icu_windows(spark: SparkSession, folder: str) -> DataFrame:
    return hospitalization.vte_icu_windows(_store(spark, folder))


# ---- stroke and statin at discharge -------------------------------------------------------
def stroke_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return statin.stroke_encounters(_store(spark, folder)).select(
        "patient_id", "encounter_id", "ischemic", "age_at_admission", "adult"
    )


def ischemic_stroke_denominator(spark: SparkSession, folder: str) -> DataFrame:
    return statin.ischemic_stroke_denominator(statin.stroke_encounters(_store(spark, folder)))


def stroke_discharge_disposition(spark: SparkSession, folder: str) -> DataFrame:
    return statin.stroke_discharge_disposition(statin.stroke_encounters(_store(spark, folder)))


def day_of_or_day_after(spark: SparkSession, folder: str) -> DataFrame:
    return statin.day_of_or_day_after(statin.stroke_encounters(_store(spark, folder)))


def comfort_interventions(spark: SparkSession, folder: str) -> DataFrame:
    return statin.comfort_interventions(_store(spark, folder))


def comfort_during_hospitalization(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return statin.comfort_during_hospitalization(store, statin.stroke_encounters(store))


def statin_at_discharge_orders(spark: SparkSession, folder: str) -> DataFrame:
    return statin.statin_at_discharge_orders(_store(spark, folder))


def statin_not_given(spark: SparkSession, folder: str) -> DataFrame:
    return statin.statin_not_given(_store(spark, folder))


def statin_allergy(spark: SparkSession, folder: str) -> DataFrame:
    return statin.statin_allergy(_store(spark, folder))


def low_ldl_encounters(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return statin.low_ldl_encounters(store, statin.stroke_encounters(store))


def statin_numerator(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return statin.statin_numerator(store, statin.stroke_encounters(store))


def statin_exception(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return statin.statin_exception(store, statin.stroke_encounters(store))


def statin_initial_population(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return statin.statin_initial_population(store, statin.stroke_encounters(store))


def statin_discharge(spark: SparkSession, folder: str) -> DataFrame:
    return statin.statin_discharge(_store(spark, folder))


# ---- frailty and long-term care -----------------------------------------------------------
def outpatient_advanced_illness(spark: SparkSession, folder: str) -> DataFrame:
    return frailty.outpatient_advanced_illness(_store(spark, folder))


def inpatient_advanced_illness(spark: SparkSession, folder: str) -> DataFrame:
    return frailty.inpatient_advanced_illness(_store(spark, folder))


def dementia_medications(spark: SparkSession, folder: str) -> DataFrame:
    return frailty.dementia_medications(_store(spark, folder))


def has_frailty(spark: SparkSession, folder: str) -> DataFrame:
    return frailty.has_frailty(_store(spark, folder))


def long_term_care_days(spark: SparkSession, folder: str) -> DataFrame:
    return frailty.long_term_care_days(_store(spark, folder))


def frailty_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    return frailty.frailty_exclusion(_store(spark, folder))


# ---- reports ---------------------------------------------------------------------------------
def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.measure_summary(_store(spark, folder))


def _requested(spark: SparkSession, folder: str) -> DataFrame:
    return read_measure_runs(spark, os.path.join(folder, "measure_runs.parquet"))


def evaluate_measure_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.evaluate_measure_runs(_store(spark, folder), _requested(spark, folder))


def frailty_exclusion_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.frailty_exclusion_runs(_store(spark, folder), write_once(validate_runs(_requested(spark, folder)), "requested-runs"))


def hospitalization_window_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.hospitalization_window_runs(_store(spark, folder), write_once(validate_runs(_requested(spark, folder)), "requested-runs"))


def measure_run_results(spark: SparkSession, folder: str) -> DataFrame:
    return runs.measure_run_results(_store(spark, folder), _requested(spark, folder))


def publish_measure_results(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.publish_measure_results(_store(spark, folder))


def measure_reports(spark: SparkSession, folder: str) -> DataFrame:
    return followup.measure_reports(_store(spark, folder))


def cervical_care_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return followup.cervical_care_gaps(_store(spark, folder))


def screening_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return followup.screening_near_misses(_store(spark, folder))


def cervical_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.cervical_status_history(_store(spark, folder))


def measure_summary_by_race(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.measure_summary_by_race(_store(spark, folder))


def render_measure_results(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.render_measure_results(_store(spark, folder))


# ---- streaming -----------------------------------------------------------------------------
def bundle_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    landing = os.path.join(folder, "patient_bundles.parquet")
    return run_bundle_stream_ingest(spark, landing, stream_root(spark, "ingest", landing))


def cervical_screening_stream(spark: SparkSession, folder: str) -> DataFrame:
    landing = os.path.join(folder, "patient_bundles.parquet")
    valuesets = read_valueset_files(spark, os.path.join(folder, "valueset_files.parquet"))
    results = run_cervical_screening_stream(spark, landing, valuesets, stream_root(spark, "cervical", landing))
    return results.select("patient_id", "initial_population", "denominator", "denominator_exclusion", "numerator")
