"""Files that are valid but unusual must be ingested whole, and broken ones rejected.

All files here are made up for the tests.
"""

import json

from carewright.plans import ingest
from tests.helpers import store_from

PATIENT = {"resourceType": "Patient", "id": "p1"}
AT = "2019-01-01 00:00:00"


def bundle(*resources, **more):
    return {"resourceType": "Bundle", **more, "entry": [{"resource": r} for r in resources]}


def kept(spark, document):
    text = document if isinstance(document, str) else json.dumps(document)
    rows = ingest.bundle_ingest(store_from(spark, [("b", AT, text)])).collect()
    return {r["resource_id"] for r in rows}


def test_bundles_nested_to_any_depth(spark):
    inner = bundle({"resourceType": "Observation", "id": "deep"})
    for _ in range(30):
        inner = bundle(inner)
    assert kept(spark, bundle(PATIENT, inner)) == {"p1", "deep"}


def test_odd_field_types_lose_nothing(spark):
    odd = {"resourceType": "Condition", "id": "c", "subject": "someone", "patient": ["x"]}
    assert kept(spark, bundle(PATIENT, odd, meta="text")) == {"p1", "c"}


def test_only_json_is_valid(spark):
    whole = json.dumps(bundle(PATIENT))
    files = [("blank", AT, " "), ("empty", AT, ""), ("more", AT, whole + " x"), ("twice", AT, whole + whole), ("cut", AT, whole[:-3]), ("good", AT, f"\n{whole}\n")]
    store = store_from(spark, files)
    assert {(r["bundle_id"], r["reason"]) for r in ingest.bundle_rejects(store).collect()} == {(name, "bad_json") for name, _, _ in files[:-1]}


def test_any_reference_to_a_relative_counts(spark):
    relative = {"resourceType": "Patient", "id": "rel"}
    shared = {"resourceType": "Coverage", "id": "cov", "subject": {"reference": "Patient/p1"}, "beneficiary": {"reference": "Patient/rel"}}
    own = {"resourceType": "Coverage", "id": "own", "beneficiary": {"reference": "urn:uuid:p1"}}
    assert kept(spark, bundle(PATIENT, relative, shared, own)) == {"p1", "own"}


def test_decimals_keep_their_digits(spark):
    text = '{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Patient","id":"p1"}},{"resource":{"resourceType":"Observation","id":"o","valueQuantity":{"value":5.60}}}]}'
    store = store_from(spark, [("b", AT, text)])
    assert '"value":5.60}' in store.current.where("resource_id = 'o'").first()["json"]
