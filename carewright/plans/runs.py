"""Requested runs: each measure evaluated for its own measurement period, all periods in one pass.

The periods of a measure's runs become a :class:`~carewright.periods_view.PeriodsView`, so the number of
plans and scans is fixed, however many runs are asked for.  Results are stored under fixed names (see
:func:`evaluate_measure_runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.period import PeriodOfPatient
from carewright.periods_view import PeriodsView, split_patient
from carewright.plans import cervical, common, frailty, hospitalization, statin
from carewright.plans.reporting import RESULT_LINES
from carewright.results import ResultTables
from carewright.sources.runs import validate_runs
from carewright.storage import write_once
from carewright.store import ClinicalStore

PERIOD = ["mp_start", "mp_end"]
COUNTS = ("ip_count", "denominator_count", "exclusion_count", "numerator_count", "exception_count")


def _valid(checked: DataFrame, kind: str) -> DataFrame:
    return checked.where((F.col("status") == "pending") & (F.col("kind") == kind)).select("run_id", *PERIOD)


def _per_run(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of every period for each run that asks for it."""
    rest = [c for c in rows.columns if c not in PERIOD]
    return runs.join(rows, PERIOD).select("run_id", *rest)


def frailty_exclusion_runs(store: ClinicalStore, checked: DataFrame) -> DataFrame:
    """The exclusion library for every patient and valid run that asks for it."""
    runs = _valid(checked, "frailty")
    return _per_run(runs, split_patient(frailty.frailty_exclusion(PeriodsView(store, runs), PeriodOfPatient())))


def hospitalization_window_runs(store: ClinicalStore, checked: DataFrame) -> DataFrame:
    """Hospitalization, first ICU stay and day windows of the inpatient encounters that end in each run's period.

    The period only selects encounters, so their windows are computed once for all runs.
    """
    key = ["patient_id", "encounter_id"]
    runs = _valid(checked, "hospitalization")
    chosen = split_patient(hospitalization.inpatient_encounters(PeriodsView(store, runs), PeriodOfPatient()).select(key))
    hosp = write_once(hospitalization.hospitalization_with_observation(store), "hospitalizations")
    stays = hosp.select(*key, "hosp_start", "hosp_end", "length_days")
    windows = hospitalization.vte_icu_windows(store, hosp)
    return _per_run(runs, chosen).join(stays.join(windows, key), key, "left").select("run_id", *stays.columns, *windows.columns[2:])


def _counts(rows: DataFrame, kind: str) -> DataFrame:
    exceptions = F.count_if("denominator_exception") if kind == "statin" else F.lit(None).cast("bigint")
    flags = ("initial_population", "denominator", "denominator_exclusion", "numerator")
    counts = [F.count_if(F.coalesce(flag, F.lit(False))).alias(c) for flag, c in zip(flags, COUNTS)]
    return split_patient(rows).groupBy(*PERIOD).agg(*counts, exceptions.alias(COUNTS[4])).withColumn("kind", F.lit(kind))


def evaluate_measure_runs(store: ClinicalStore, requested: DataFrame) -> DataFrame:
    """Status and population counts of every requested run.

    The frailty and hospitalization libraries define no populations, so their runs have no counts.
    Everything is stored as tables of the job ``measure-runs`` in :class:`~carewright.results.ResultTables`: ``runs``,
    ``frailty_exclusion_runs`` and ``hospitalization_window_runs``.
    """
    checked = write_once(validate_runs(requested), "requested-runs")
    mp = PeriodOfPatient()
    cervical_rows = cervical.cervical_flags(PeriodsView(store, _valid(checked, "cervical")), mp)
    statin_rows = statin.statin_discharge(PeriodsView(store, _valid(checked, "statin")), mp)
    # Stored one by one, so that no plan holds both measures.
    counts = [write_once(_counts(rows, kind), "run-counts") for rows, kind in ((cervical_rows, "cervical"), (statin_rows, "statin"))]
    counts = counts[0].unionByName(counts[1])
    done = F.col("status") == "pending"
    counted = done & F.col("kind").isin("cervical", "statin")
    # A period without any encounter or patient has no row of counts, but a count of none.
    value = {c: F.when(counted, F.coalesce(c, F.lit(0))) for c in COUNTS[:4]} | {COUNTS[4]: F.when(done & (F.col("kind") == "statin"), F.coalesce(COUNTS[4], F.lit(0)))}
    results = checked.join(counts, ["kind", *PERIOD], "left").select(
        "run_id", F.when(done, F.lit("done")).otherwise(F.col("status")).alias("status"), *[value[c].cast("bigint").alias(c) for c in COUNTS]
    )
    with ResultTables(store.spark, "measure-runs").replaced() as new:
        new.write("frailty_exclusion_runs", frailty_exclusion_runs(store, checked))
        new.write("hospitalization_window_runs", hospitalization_window_runs(store, checked))
        return new.write("runs", results)


def _named(rows: DataFrame, definition: str, flag=None, items=None) -> DataFrame:
    return rows.select(
        "patient_id",
        F.lit(definition).alias("definition"),
        (F.lit(None).cast("boolean") if flag is None else flag).alias("flag"),
        (F.lit(None).cast("array<string>") if items is None else items).alias("items"),
    )


POPULATIONS = ("initial_population", "denominator", "denominator_exclusion", "numerator")


def _cervical_results(view: PeriodsView, mp: PeriodOfPatient) -> DataFrame:
    """One row for each patient and definition, from one row for each patient."""
    wide = cervical.cervical_screening(view, mp)
    none = F.array().cast("array<string>")

    def one(name: str, column: str):
        flag = F.col(column) if column in POPULATIONS else F.lit(None).cast("boolean")
        items = F.lit(None).cast("array<string>") if column in POPULATIONS else F.array_compact(F.array(column)) if column == "sde_sex" else F.coalesce(column, none)
        return F.struct(F.lit(name).alias("definition"), flag.alias("flag"), items.alias("items"))

    return wide.select("patient_id", F.explode(F.array(*[one(name, column) for name, column, _ in RESULT_LINES])).alias("d")).select("patient_id", "d.*")


def _statin_results(view: PeriodsView, mp: PeriodOfPatient) -> DataFrame:
    """Named results of the statin measure: ids of whatever meets each definition, for every patient."""
    stroke = write_once(statin.stroke_encounters(view, mp), "stroke-encounters")
    flags = write_once(statin.statin_discharge(view, mp), "statin-discharge")
    code = F.concat(F.coalesce("system", F.lit("")), F.lit("|"), F.coalesce("code", F.lit("")))
    found = {
        "SDE Ethnicity": common.sde_ethnicity(view).select("patient_id", code.alias("item")),
        "SDE Payer": common.sde_payer(view).select("patient_id", F.col("payer_code").alias("item")),
        "SDE Race": common.sde_race(view).select("patient_id", code.alias("item")),
        "SDE Sex": common.sde_sex(view).where("sex_code is not null").select("patient_id", F.col("sex_code").alias("item")),
        **{
            name: flags.where(column).select("patient_id", F.col("encounter_id").alias("item"))
            for name, column in (
                ("Denominator", "denominator"),
                ("Denominator Exclusion", "denominator_exclusion"),
                ("Numerator", "numerator"),
                ("Denominator Exception", "denominator_exception"),
            )
        },
        "Statin at Discharge": statin.statin_at_discharge_orders(view).select("patient_id", F.col("request_id").alias("item")),
        "Statin Not Given at Discharge": statin.statin_not_given(view).select("patient_id", F.col("request_id").alias("item")),
        "Statin Allergy": statin.statin_allergy(view).select("patient_id", F.col("allergy_id").alias("item")),
        "Encounter with Max LDL less than 70 mg per dL": statin.low_ldl_encounters(view, stroke).select("patient_id", F.col("encounter_id").alias("item")),
    }
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("definition"), common.items_of(name).alias("items")) for name in found])).alias("d")
    listed = common.with_found(view.patient.select("patient_id"), found).select("patient_id", named).select(
        "patient_id", "d.definition", F.lit(None).cast("boolean").alias("flag"), "d.items"
    )
    population = statin.statin_initial_population(view, stroke, mp)
    return listed.unionByName(_named(population, "Initial Population", flag=F.col("initial_population")))


def measure_run_results(store: ClinicalStore, requested: DataFrame) -> DataFrame:
    """Every named result of the cervical and statin measures, for every patient and run that asks for them.

    ``flag`` holds the value of a population of patients, ``items`` the codes or resource ids of any other
    definition.  Stored as ``results`` of the job ``measure-run-results``.
    """
    checked = write_once(validate_runs(requested), "requested-runs")
    mp = PeriodOfPatient()
    parts = []
    for kind, evaluate in (("cervical", _cervical_results), ("statin", _statin_results)):
        runs = _valid(checked, kind)
        parts.append(_per_run(runs, split_patient(evaluate(PeriodsView(store, runs), mp))))
    with ResultTables(store.spark, "measure-run-results").replaced() as new:
        return new.write("results", parts[0].unionByName(parts[1]))
