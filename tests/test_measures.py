"""Boundary cases of the measures on made-up patients."""

from carewright.plans import cervical, frailty, hospitalization, statin
from tests.helpers import CPT, LOINC, SNOMED, bundle, coded, store_from


def _office(eid, start, end):
    return {"resourceType": "Encounter", "id": eid, "status": "finished", "type": [coded(CPT, "99201")], "period": {"start": start, "end": end}}


def _pap(oid, when, status="final"):
    return {"resourceType": "Observation", "id": oid, "status": status, "code": coded(LOINC, "10524-7"), "effectiveDateTime": when, "valueString": "neg"}


def test_initial_population_age_bounds_and_unknown_gender(spark):
    visit = _office("e1", "2019-12-31T23:30:00-05:00", "2019-12-31T23:45:00-05:00")
    files = [
        ("b1", "2019-05-01 00:00:00", bundle("age23", visit, birth="1996-01-01")),
        ("b2", "2019-05-01 00:00:00", bundle("age22", visit, birth="1996-01-02")),
        ("b3", "2019-05-01 00:00:00", bundle("age64", visit, birth="1954-01-02")),
        ("b4", "2019-05-01 00:00:00", bundle("age65", visit, birth="1954-01-01")),
        ("b5", "2019-05-01 00:00:00", bundle("nogender", visit, gender=None)),
        ("b6", "2019-05-01 00:00:00", bundle("capital", visit, gender="Female")),
    ]
    ip = {r["patient_id"]: r["initial_population"] for r in cervical.initial_population(store_from(spark, files)).collect()}
    assert ip == {"age23": True, "age22": False, "age64": True, "age65": False, "nogender": None, "capital": False}


def test_pap_three_year_window_bounds(spark):
    files = [
        ("b1", "2019-05-01 00:00:00", bundle("p1", _pap("in", "2016-12-31T23:59:59.999Z"), _pap("out", "2016-12-31T23:59:59.998Z"),
                                             _pap("last", "2019-12-31T23:59:59.999Z"), _pap("bad", "2018-01-01", status="FINAL"))),
    ]
    got = sorted(r["observation_id"] for r in cervical.pap_within_3_years(store_from(spark, files)).collect())
    assert got == ["in"]


def test_hpv_within_24_hours(spark):
    def hpv(oid, when):
        return {"resourceType": "Observation", "id": oid, "status": "final", "code": coded(LOINC, "75406-9"), "effectiveDateTime": when, "valueString": "x"}

    files = [
        ("b1", "2019-05-01 00:00:00", bundle("p1", _pap("pap", "2018-03-01T10:00:00Z"), hpv("h1", "2018-03-02T10:00:00Z"), birth="1970-01-01")),
        ("b2", "2019-05-01 00:00:00", bundle("p2", _pap("pap", "2018-03-01T10:00:00Z"), hpv("h1", "2018-03-02T10:00:00.001Z"), birth="1970-01-01")),
    ]
    got = [(r["patient_id"], r["hpv_count"]) for r in cervical.pap_with_hpv_within_5_years(store_from(spark, files)).collect()]
    assert got == [("p1", 1)]


def test_long_term_care_days(spark):
    def nf(eid, s, e=None):
        p = {"start": s}
        if e:
            p["end"] = e
        return {"resourceType": "Encounter", "id": eid, "type": [coded(SNOMED, "18170008")], "period": p}

    files = [
        ("b1", "2019-05-01 00:00:00", bundle("p90", nf("a", "2019-01-01T00:00:00Z", "2019-03-01T00:00:00Z"), nf("b", "2019-02-15T00:00:00Z", "2019-04-01T00:00:00Z"))),
        ("b2", "2019-05-01 00:00:00", bundle("p91", nf("a", "2019-01-01T00:00:00Z", "2019-03-01T00:00:00Z"), nf("b", "2019-02-15T00:00:00Z", "2019-04-02T00:00:00Z"))),
        ("b3", "2019-05-01 00:00:00", bundle("pall", nf("a", "2018-06-01T00:00:00Z"))),
        ("b4", "2019-05-01 00:00:00", bundle("none")),
    ]
    got = {r["patient_id"]: (r["days"], r["more_than_90"]) for r in frailty.long_term_care_days(store_from(spark, files)).collect()}
    assert got == {"p90": (90, False), "p91": (91, True), "pall": (364, True), "none": (None, None)}


def test_inpatient_length_and_hospitalization_lead_in(spark):
    inpatient = [coded(SNOMED, "183452005")]
    stay120 = {"resourceType": "Encounter", "id": "s120", "status": "finished", "type": inpatient, "period": {"start": "2019-01-01T10:00:00Z", "end": "2019-05-01T10:00:00Z"}}
    stay121 = {"resourceType": "Encounter", "id": "s121", "status": "finished", "type": inpatient, "period": {"start": "2019-01-01T10:00:00Z", "end": "2019-05-02T10:00:00Z"}}
    ed = {"resourceType": "Encounter", "id": "ed", "status": "finished", "type": [coded(SNOMED, "4525004")], "period": {"start": "2019-06-01T01:00:00Z", "end": "2019-06-01T04:00:00Z"}}
    obs = {"resourceType": "Encounter", "id": "obs", "status": "finished", "type": [coded(SNOMED, "448851000124103")], "period": {"start": "2019-06-01T05:00:00Z", "end": "2019-06-01T11:00:00Z"}}
    stay = {"resourceType": "Encounter", "id": "stay", "status": "finished", "type": inpatient, "period": {"start": "2019-06-01T12:00:00Z", "end": "2019-06-03T12:00:00Z"}}
    files = [("b1", "2019-07-01 00:00:00", bundle("p1", stay120, stay121, ed, obs, stay))]
    store = store_from(spark, files)
    lengths = {r["encounter_id"]: r["length_days"] for r in hospitalization.inpatient_encounters(store).collect()}
    assert lengths == {"s120": 120, "stay": 2}
    h = {r["encounter_id"]: r for r in hospitalization.hospitalization_with_observation(store).collect()}
    assert str(h["stay"]["hosp_start"]) == "2019-06-01 01:00:00"
    assert h["stay"]["obs_encounter_id"] == "obs" and h["stay"]["ed_encounter_id"] == "ed"
    plain = {r["encounter_id"]: r for r in hospitalization.hospitalization(store).collect()}
    assert str(plain["stay"]["admission_time"]) == "2019-06-01 12:00:00"


def test_low_ldl_uses_max_in_mg_dl(spark):
    stroke_dx = {"resourceType": "Condition", "id": "c1", "code": coded(SNOMED, "111297002")}

    def stay(eid):
        return {"resourceType": "Encounter", "id": eid, "type": [coded(SNOMED, "183452005")], "period": {"start": "2019-03-10T15:00:00Z", "end": "2019-03-12T15:00:00Z"},
                "diagnosis": [{"condition": {"reference": "Condition/c1"}, "rank": 1}]}

    def ldl(oid, v, unit="mg/dL"):
        return {"resourceType": "Observation", "id": oid, "status": "final", "code": coded(LOINC, "13457-7"), "issued": "2019-03-01T00:00:00Z", "valueQuantity": {"value": v, "unit": unit}}

    files = [
        ("b1", "2019-07-01 00:00:00", bundle("mixed", stroke_dx, stay("e"), ldl("o1", 60), ldl("o2", 75))),
        ("b2", "2019-07-01 00:00:00", bundle("low", stroke_dx, stay("e"), ldl("o1", 69), ldl("o2", 50, "mmol/L"))),
        ("b3", "2019-07-01 00:00:00", bundle("seventy", stroke_dx, stay("e"), ldl("o1", 70))),
        ("b4", "2019-07-01 00:00:00", bundle("none", stroke_dx, stay("e"))),
    ]
    store = store_from(spark, files)
    got = [(r["patient_id"], float(r["max_ldl"])) for r in statin.low_ldl_encounters(store, statin.stroke_encounters(store)).collect()]
    assert got == [("low", 69.0)]
