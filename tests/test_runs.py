"""Requested runs, each with its own period, on made-up patients."""

import datetime as dt

from carewright.period import MeasurementPeriod, PeriodOfPatient
from carewright.periods_view import PeriodsView
from carewright.plans import cervical, frailty, runs
from carewright.results import ResultTables
from tests.helpers import CPT, LOINC, SNOMED, bundle, coded, store_from

SCHEMA = "run_id long, measure string, period_start string, period_end string"


def stay(eid, start, end, *diagnoses):
    found = [{"condition": {"reference": f"Condition/{c}"}, "rank": 1} for c in diagnoses]
    return {"resourceType": "Encounter", "id": eid, "status": "finished", "type": [coded(SNOMED, "183452005")], "period": {"start": start, "end": end}, "diagnosis": found}


def small_store(spark):
    visit = {"resourceType": "Encounter", "id": "v", "status": "finished", "type": [coded(CPT, "99201")], "period": {"start": "2018-05-02", "end": "2018-05-02"}}
    pap = {"resourceType": "Observation", "id": "pap", "status": "final", "code": coded(LOINC, "10524-7"), "effectiveDateTime": "2015-06-01", "valueString": "neg"}
    stroke = {"resourceType": "Condition", "id": "c1", "code": coded(SNOMED, "111297002")}
    stays = [stay("old", "2018-03-01T08:00:00Z", "2018-03-04T08:00:00Z", "c1"), stay("new", "2019-03-01T08:00:00Z", "2019-03-03T08:00:00Z", "c2")]
    files = [
        ("b1", "2019-05-01 00:00:00", bundle("p1", *stays, stroke, birth="1950-06-01")),
        ("b2", "2019-05-01 00:00:00", bundle("p2", visit, pap, birth="1980-06-01")),
    ]
    return store_from(spark, files)


def test_counts_and_rows_of_every_run(spark):
    store = small_store(spark)
    rows = [
        (1, " frailtyexclusion", "2018-01-01", "2018-12-31"),
        (2, "FrailtyExclusion", "2019-07-01", "2020-06-30"),
        (3, "HospitalizationWindows", "2018-01-01", "2018-12-31"),
        (4, "HospitalizationWindows", "2019-12-31", "2019-01-01"),
        (5, "Other", "2019-01-01", "2019-12-31"),
        (6, "CervicalCancerScreening", "2018-01-01", "2018-12-31"),
        (7, "CervicalCancerScreening", "2017-01-01", "2017-12-31"),
        (8, "StatinAtDischarge", "2018-01-01", "2018-12-31"),
        (9, "StatinAtDischarge", "2016-01-01", "2016-12-31"),
        (10, "cervicalcancerscreening ", "2018-01-01", "2019-01-01T00:00:00Z"),
    ]
    got = {r.run_id: tuple(r)[1:] for r in runs.evaluate_measure_runs(store, spark.createDataFrame(rows, SCHEMA)).collect()}
    none = [None] * 5
    assert got == {
        1: ("done", *none), 2: ("done", *none), 3: ("done", *none), 4: ("invalid", *none), 5: ("unsupported", *none),
        6: ("done", 1, 1, 0, 0, None), 7: ("done", 0, 0, 0, 1, None), 10: ("done", 1, 1, 0, 0, None),
        8: ("done", 1, 1, 0, 0, 0), 9: ("done", 0, 0, 0, 0, 0),
    }
    written = ResultTables(spark, "measure-runs")
    assert {(r.run_id, r.patient_id, r.age) for r in written.table("frailty_exclusion_runs").collect()} == {(1, "p1", 67), (2, "p1", 69), (1, "p2", 37), (2, "p2", 39)}
    [window] = written.table("hospitalization_window_runs").collect()
    assert (window.run_id, window.encounter_id, window.length_days) == (3, "old", 3)
    assert window.admission_window_end == dt.date(2018, 3, 3)


def test_named_results_of_every_run(spark):
    rows = [(1, "StatinAtDischarge", "2018-01-01", "2018-12-31"), (2, "CervicalCancerScreening", "2019-01-01", "2019-12-31"), (3, "Other", "2019-01-01", "2019-12-31")]
    found = runs.measure_run_results(small_store(spark), spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 2 * 14 + 2 * 13
    got = {(r.run_id, r.patient_id, r.definition): (r.flag, r["items"]) for r in found}
    assert got[1, "p1", "Denominator"] == (None, ["old"])
    assert got[1, "p2", "Denominator"] == (None, [])
    assert got[1, "p1", "Initial Population"] == (True, None)
    assert got[2, "p2", "Pap Test with Results"] == (None, ["pap"])
    assert got[2, "p2", "Pap Test Within 3 Years"] == (None, [])
    assert got[2, "p2", "SDE Sex"] == (None, ["F"])
    assert got[2, "p2", "Initial Population"] == (False, None)


def test_many_periods_equal_one_at_a_time_and_read_no_more(spark):
    store = small_store(spark)
    periods = [MeasurementPeriod.calendar_year(y) for y in (2018, 2019)] + [MeasurementPeriod(dt.datetime(2018, 3, 1), dt.datetime(2020, 2, 29, 23, 59, 59, 999000))]
    bounds = spark.createDataFrame([(p.start, p.end) for p in periods], "mp_start timestamp_ntz, mp_end timestamp_ntz")
    for measure in (cervical.cervical_flags, frailty.frailty_exclusion):
        together = measure(PeriodsView(store, bounds), PeriodOfPatient())
        got = sorted((r.patient_id.mp_start, r.patient_id.patient, *tuple(r)[1:]) for r in together.collect())
        assert got == sorted((p.start, *r) for p in periods for r in measure(store, p).collect())
        scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Relation ")
        assert scans(together) <= scans(measure(PeriodsView(store, bounds.limit(1)), PeriodOfPatient()))


def test_definitions_meet_in_one_aggregate(spark):
    """A join for every definition would hold every patient and period in the memory of a task many times over."""
    store = small_store(spark)
    periods = spark.createDataFrame([(dt.datetime(2019, 1, 1), dt.datetime(2019, 12, 31))], "mp_start timestamp_ntz, mp_end timestamp_ntz")
    screened = cervical.cervical_screening(PeriodsView(store, periods), PeriodOfPatient())
    # Only a Pap test's age and its HPV tests are looked up in other tables.
    assert screened._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 4
