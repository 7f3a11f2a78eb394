"""Extensions and references of made-up resources, at any depth."""

import json

from carewright.operators import elements

HOME = "http://hl7.org/fhir/StructureDefinition/"
PROFILE = "http://hl7.org/fhir/us/qicore/StructureDefinition/"


def current(spark, *resources):
    rows = [(p, r["resourceType"], r.get("id"), json.dumps(r)) for p, r in resources]
    return spark.createDataFrame(rows, "patient_id string, resource_type string, resource_id string, json string")


def test_extensions(spark):
    deep = {"url": "deep", "valueString": " x "}
    for _ in range(200):
        deep = {"url": "u", "extension": [deep]}
    race = {"url": f"{PROFILE}race", "extension": [{"url": "ombCategory", "valueCoding": {"system": "s", "code": "c", "display": "d"}}, {"url": "n", "valueDecimal": 1.50}]}
    patient = {"resourceType": "Patient", "id": "p", "extension": [race, race, "no object"], "_birthDate": {"extension": [{"valueBoolean": True, "url": f"{HOME}time"}]}}
    other = {"resourceType": "Condition", "id": "c", "contained": [{"extension": [deep]}], "note": [{"text": 'says "extension"'}], "extension": {"url": "no list"}}
    found = elements.resource_extensions(current(spark, ("p", patient), ("p", other))).collect()
    got = {(r.resource_type, r.path): (r.name, r.value_type, r.text, r.system, r.code) for r in found}
    assert len(found) == len(got) == 7 + 201
    assert got["Patient", "extension[1]"] == ("race", None, None, None, None)
    assert got["Patient", "extension[0].extension[0]"] == ("ombCategory", "Coding", None, "s", "c")
    assert got["Patient", "extension[0].extension[1]"] == ("n", "Decimal", None, None, None)
    assert got["Patient", "_birthDate.extension[0]"] == ("time", "Boolean", None, None, None)
    assert got["Condition", "contained[0].extension[0]" + ".extension[0]" * 200] == ("deep", "String", " x ", None, None)


def test_unresolved_references(spark):
    refs = ["Condition/c1", "http://x.example/Condition/c1", "Condition/1c1", "Procedure/c1", "urn:uuid:c1", "c1", "Condition/c2", "condition/c1"]
    encounter = {"resourceType": "Encounter", "id": "e", "diagnosis": [{"condition": {"reference": r}} for r in refs], "reference": {"reference": 5}}
    condition = {"resourceType": "Condition", "id": "c1"}
    found = elements.unresolved_references(current(spark, ("p", encounter), ("p", condition), ("q", {"resourceType": "Condition", "id": "c2"}))).collect()
    assert {(r.reference, r.reason) for r in found} == {
        ("Condition/1c1", "missing"), ("Procedure/c1", "other_type"), ("urn:uuid:c1", "no_slash"), ("c1", "no_slash"), ("Condition/c2", "missing"), ("condition/c1", "other_type")
    }
    assert {r.path for r in found if r.reference == "Condition/1c1"} == {"diagnosis[2].condition.reference"}
