import json

from carewright.plans import ingest
from tests.helpers import bundle, store_from


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_nested_bundles_positions_and_depth(spark):
    # Made-up file: a Patient, an Encounter, and a nested Bundle holding an Observation.
    doc = {
        "resourceType": "Bundle",
        "entry": [
            {"resource": {"resourceType": "Patient", "id": "p1"}},
            {"fullUrl": "urn:uuid:x"},
            {"resource": {"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Observation", "id": "o1"}}]}},
            {"resource": {"resourceType": "Encounter", "id": "e1"}},
        ],
    }
    store = store_from(spark, [("b1", "2019-01-01 00:00:00", json.dumps(doc)), ("b1", "2019-01-01 00:00:00", json.dumps(doc))])
    flat = _rows(ingest.flatten_resources(store), "bundle_id", "position", "resource_type", "resource_id")
    assert flat == [("b1", "0", "Patient", "p1"), ("b1", "2.0", "Observation", "o1"), ("b1", "3", "Encounter", "e1")]
    owners = _rows(ingest.bundle_owners(store), "bundle_id", "patient_id", "resource_count", "depth")
    assert owners == [("b1", "p1", 3, 2)]


def test_rejects_and_relatives(spark):
    two = json.dumps(
        {
            "resourceType": "Bundle",
            "entry": [
                {"resource": {"resourceType": "Patient", "id": "p1"}},
                {"resource": {"resourceType": "Patient", "id": "rel"}},
                {"resource": {"resourceType": "Condition", "id": "c1", "subject": {"reference": "Patient/rel"}}},
                {"resource": {"resourceType": "Condition", "id": "c2", "subject": {"reference": "Patient/p1"}}},
            ],
        }
    )
    files = [
        ("bad", "2019-01-01 00:00:00", '{"resourceType": "Bundle", "entry": [{"res'),
        ("none", "2019-01-01 00:00:00", json.dumps({"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Observation", "id": "o"}}]})),
        ("bare", "2019-01-01 00:00:00", json.dumps({"resourceType": "Patient", "id": "p9"})),
        ("two", "2019-01-01 00:00:00", two),
    ]
    store = store_from(spark, files)
    assert _rows(ingest.bundle_rejects(store), "bundle_id", "reason", "patient_count") == [
        ("bad", "bad_json", 0),
        ("none", "no_patient", 0),
        ("two", "several_patients", 2),
    ]
    kept = _rows(ingest.bundle_ingest(store), "patient_id", "resource_type", "resource_id")
    assert kept == [("p1", "Condition", "c2"), ("p1", "Patient", "p1"), ("p9", "Patient", "p9")]


def test_latest_received_wins_then_greatest_bundle_id(spark):
    old = bundle("p1", {"resourceType": "Observation", "id": "o1", "status": "preliminary"})
    new = bundle("p1", {"resourceType": "Observation", "id": "o1", "status": "final"})
    files = [
        ("b-late", "2019-03-01 00:00:00", old),  # arrives first in the table, but newer
        ("b-early", "2019-02-01 00:00:00", new),
        ("a-same-time", "2019-03-01 00:00:00", new),
    ]
    store = store_from(spark, files)
    got = {(r["resource_type"], r["resource_id"]): r["bundle_id"] for r in ingest.bundle_ingest(store).collect()}
    assert got[("Observation", "o1")] == "b-late"
    audit = ingest.resource_version_audit(store).collect()
    o1 = [r for r in audit if r["resource_id"] == "o1"][0]
    assert (o1["file_count"], o1["version_count"], o1["winning_bundle_id"]) == (3, 2, "b-late")


def test_assembled_bundles_flatten_back(spark):
    files = [("b1", "2019-01-01 00:00:00", bundle("p1", {"resourceType": "Encounter", "id": "e1"}))]
    store = store_from(spark, files)
    assembled = ingest.assemble_patient_bundles(store).collect()
    assert len(assembled) == 1 and assembled[0]["resource_count"] == 2
    doc = json.loads(assembled[0]["json"])
    assert [e["resource"]["resourceType"] for e in doc["entry"]] == ["Patient", "Encounter"]
