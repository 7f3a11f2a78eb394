"""Builders of small made-up patient files and value sets for tests."""

from __future__ import annotations

import datetime as dt
import json

from carewright.storage import fresh_folder
from carewright.store import ClinicalStore

CPT = "http://www.ama-assn.org/go/cpt"
LOINC = "http://loinc.org"
SNOMED = "http://snomed.info/sct"

# Small value sets of real codes: each name maps to (system, code) members.
VALUESETS = {
    "OfficeVisit": [(CPT, "99201")],
    "PapTest": [(LOINC, "10524-7")],
    "HPVTest": [(LOINC, "75406-9")],
    "EncounterInpatient": [(SNOMED, "183452005")],
    "NonElectiveInpatientEncounter": [(SNOMED, "183452005")],
    "EmergencyDepartmentVisit": [(SNOMED, "4525004")],
    "ObservationServices": [(SNOMED, "448851000124103")],
    "NursingFacilityVisit": [(SNOMED, "18170008")],
    "IschemicStroke": [(SNOMED, "111297002")],
    "HemorrhagicStroke": [(SNOMED, "195155004")],
    "LDLc": [(LOINC, "13457-7")],
    "HysterectomyNoResidualCervix": [(CPT, "56308")],
}


def valueset_rows() -> list[tuple[str, str]]:
    rows = []
    for name, members in VALUESETS.items():
        include = {}
        for system, code in members:
            include.setdefault(system, []).append({"code": code, "display": f"{name} {code}"})
        doc = {
            "resourceType": "ValueSet",
            "url": f"http://example.org/fhir/ValueSet/{name}",
            "compose": {"include": [{"system": s, "concept": c} for s, c in include.items()]},
        }
        rows.append((f"valuesets/{name}.json", json.dumps(doc)))
        rows.append((f"valuesets/copy-{name}.json", json.dumps(doc, indent=2)))
    rows.append(("valuesets/README.txt", "not json"))
    return rows


def bundle(patient_id: str, *resources: dict, gender: str | None = "female", birth: str | None = "1980-01-01") -> str:
    patient = {"resourceType": "Patient", "id": patient_id}
    if gender is not None:
        patient["gender"] = gender
    if birth is not None:
        patient["birthDate"] = birth
    entries = [{"resource": patient}]
    for r in resources:
        r = dict(r)
        r.setdefault("subject", {"reference": f"Patient/{patient_id}"})
        entries.append({"resource": r})
    return json.dumps({"resourceType": "Bundle", "type": "collection", "entry": entries})


def coded(system: str, code: str) -> dict:
    return {"coding": [{"system": system, "code": code}]}


def store_from(spark, files: list[tuple[str, str, str]]) -> ClinicalStore:
    """``files``: (bundle_id, received_at 'YYYY-mm-dd HH:MM:SS', json)."""
    rows = [(b, dt.datetime.fromisoformat(t), j) for b, t, j in files]
    bundles = spark.createDataFrame(rows, "bundle_id string, received_at timestamp_ntz, json string")
    vs = spark.createDataFrame(valueset_rows(), "file_name string, json string")
    return ClinicalStore(spark, bundles, vs, current_path=f"{fresh_folder(spark, 'store')}/current")
