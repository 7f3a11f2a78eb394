"""The history of screening results, against the measure over the files of each instant; patients are made up."""

from carewright.plans import cervical, history
from tests.helpers import CPT, LOINC, bundle, coded, store_from

FLAGS = ("initial_population", "denominator_exclusion", "numerator")


def visit(status="finished"):
    return {"resourceType": "Encounter", "id": "v", "status": status, "type": [coded(CPT, "99201")], "period": {"start": "2019-02-01", "end": "2019-02-01"}}


def lab(i, code, when, status="final"):
    return {"resourceType": "Observation", "id": i, "status": status, "code": coded(LOINC, code), "effectiveDateTime": when, "valueString": "neg"}


def removal(age):
    return {"resourceType": "Procedure", "id": "o", "status": "completed", "code": coded(CPT, "56308"), "performedAge": {"value": age, "unit": "a", "code": "a", "system": "http://unitsofmeasure.org"}}


PAP, HPV = "10524-7", "75406-9"
FILES = [
    # Results that come, go and return; a re-sent file changes nothing.
    ("a1", 1, bundle("a", visit())),
    ("a2", 2, bundle("a", lab("p", PAP, "2018-01-01"))),
    ("a2", 2, bundle("a", lab("p", PAP, "2018-01-01"))),
    ("a3", 3, bundle("a", visit(), lab("p", PAP, "2018-01-01"))),
    ("a4", 4, bundle("a", lab("p", PAP, "2018-01-01", "entered-in-error"))),
    ("a5", 5, bundle("a", lab("p", PAP, "2018-01-01"))),
    # A pair of tests holds only while both do; at one instant the greatest file wins.
    ("b1", 1, bundle("b", lab("p", PAP, "2015-06-01"), visit())),
    ("b2", 2, bundle("b", lab("h", HPV, "2015-06-01", "cancelled"))),
    ("b3", 2, bundle("b", lab("h", HPV, "2015-06-01"))),
    ("b0", 3, bundle("b", lab("h", HPV, "2016-06-01"))),
    ("b4", 5, bundle("b", lab("h", HPV, "2015-06-01"), visit("cancelled"))),
    # The birth date decides the age at a test, the date of an operation and who is invited.
    ("c1", 1, bundle("c", lab("p", PAP, "2015-06-01"), lab("h", HPV, "2015-06-01"), removal(40), birth=None)),
    ("c2", 3, bundle("c", visit(), birth="1988-01-01")),
    ("c3", 4, bundle("c", birth="1970-01-01")),
    ("c4", 5, bundle("c", gender="male", birth="1970-01-01")),
    ("d1", 2, "not a patient file"),
    ("d2", 4, bundle("d", gender=None)),
]


def at(month):
    return f"2020-{month:02d}-15 10:00:00"


def test_equals_the_measure_over_the_files_of_each_instant(spark):
    files = [(b, at(month), text) for b, month, text in FILES]
    got = history.cervical_status_history(store_from(spark, files[::-1])).collect()
    assert len({(r.patient_id, r.valid_from) for r in got}) == len(got)

    expected, last = [], {}
    for now in sorted({t for _, t, _ in files}):
        known = store_from(spark, [f for f in files if f[1] <= now])
        for r in cervical.cervical_flags(known).collect():
            state = tuple(r[c] for c in FLAGS)
            if last.get(r.patient_id) != state:
                last[r.patient_id] = state
                names = [b for b, t, _ in files if t == now and b[0] == r.patient_id]
                expected.append((r.patient_id, now, max(names), *state))
    assert sorted((r.patient_id, str(r.valid_from), r.bundle_id, *[r[c] for c in FLAGS]) for r in got) == sorted(expected)
    # The data holds every kind of change.
    assert {p: sum(e[0] == p for e in expected) for p in "abcd"} == {"a": 4, "b": 4, "c": 4, "d": 1}

    for patient in "abcd":
        spans = sorted((r.valid_from, r.valid_to) for r in got if r.patient_id == patient)
        assert [end for _, end in spans] == [start for start, _ in spans[1:]] + [None]
