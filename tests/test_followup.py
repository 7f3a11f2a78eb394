"""Reports, invitations and near misses of made-up patients."""

import datetime as dt
import json

from carewright.plans import followup, reporting
from tests.helpers import CPT, LOINC, SNOMED, bundle, coded, store_from

VISIT = {"resourceType": "Encounter", "id": "v", "status": "finished", "type": [coded(CPT, "99201")], "period": {"start": "2019-02-01T10:00:00-05:00", "end": "2019-02-01T23:00:00-05:00"}}


def pap(i, when, code="10524-7", **more):
    return {"resourceType": "Observation", "id": i, "status": "final", "code": coded(LOINC, code), "effectiveDateTime": when, "valueString": "neg", **more}


def test_screened_excluded_and_open(spark):
    operation = {"resourceType": "Procedure", "id": "o", "status": "in-progress", "code": coded(CPT, "56308"), "performedDateTime": "2015-01-01"}
    removed = {**operation, "status": "completed"}
    absent = {"resourceType": "Condition", "id": "c", "code": coded(SNOMED, "37687000"), "onsetString": "long ago"}
    files = {
        "screened": [VISIT, pap("a", "2018-01-01"), pap("b", "2015-06-01"), pap("h", "2015-06-01", "75406-9"), pap("z", "2015-09-09")],
        "open": [VISIT, pap("old", "2015-06-01"), pap("late", "2020-01-05"), pap("draft", "2018-01-01", status="registered", valueString=""), operation, absent],
        "removed": [VISIT, removed, pap("a", "2018-01-01")],
        "no visit": [pap("old", "2014-06-01")],
    }
    races = {"url": "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race", "extension": [{"url": "ombCategory", "valueCoding": {"system": "r", "code": c}} for c in "ab"]}
    rows = []
    for i, (name, resources) in enumerate(files.items()):
        text = json.loads(bundle(name, *resources, birth="1980-06-01"))
        if name == "open":
            text["entry"][0]["resource"]["extension"] = [races]
        rows.append((f"b{i}", "2020-02-01 00:00:00", json.dumps(text)))
    store = store_from(spark, rows)

    assert [tuple(r) for r in followup.cervical_care_gaps(store).collect()] == [("open", 38, dt.datetime(2020, 1, 5, 23, 59, 59, 999000), True, dt.date(2019, 2, 1))]

    missed = {r.resource_id: (r.event_time and r.event_time.date().isoformat(), r.reasons) for r in followup.screening_near_misses(store).collect()}
    assert missed == {
        "old": ("2015-06-01", ["too_early"]), "late": ("2020-01-05", ["too_late"]), "draft": ("2018-01-01", ["no_value", "status"]),
        "o": ("2015-01-01", ["status"]), "c": (None, ["no_time", "status", "system"]),
    }

    reports = {r.patient_id: r for r in followup.measure_reports(store).collect()}
    assert {p: (r.populations, r.evidence) for p, r in reports.items()} == {
        "screened": (["denominator", "initial-population", "numerator"], ["Encounter/v", "Observation/a", "Observation/b", "Observation/h"]),
        "open": (["denominator", "initial-population"], ["Encounter/v"]),
        "removed": (["denominator", "denominator-exclusion", "initial-population"], ["Encounter/v", "Observation/a", "Procedure/o"]),
    }
    report = json.loads(reports["removed"].json)
    assert [(p["code"]["coding"][0]["code"], p["count"]) for p in report["group"][0]["population"]] == [("initial-population", 1), ("denominator", 1), ("denominator-exclusion", 1), ("numerator", 0)]
    assert report["subject"] == {"reference": "Patient/removed"} and report["period"] == {"start": "2019-01-01", "end": "2019-12-31"}
    assert [r["reference"] for r in report["evaluatedResource"]] == reports["removed"].evidence

    counts = {(r.dimension, r.stratum): tuple(r)[3:] for r in reporting.measure_summary_by_race(store).where("measure = 'cervical'").collect()}
    assert counts == {
        ("race", "r|a"): (1, 0, 0, 0, 0.0), ("race", "r|b"): (1, 0, 0, 0, 0.0),
        ("race", "unknown"): (2, 1, 1, 0, 1.0), ("ethnicity", "unknown"): (3, 1, 1, 0, 0.5),
    }
    published = {r.result_name: r.row_count for r in reporting.publish_measure_results(store).collect()}
    assert published == {"cervical_screening": 4, "statin_discharge": 0, "frailty_exclusion": 4, "vte_icu_windows": 0, "measure_summary": 2}
