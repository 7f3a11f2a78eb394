"""Ingest jobs on the sample tables against a plain-Python reading of the same files."""

import json
import os

import pyarrow.parquet as pq
import pytest

from carewright import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _leaves(doc, pos=()):
    if not isinstance(doc, dict):
        return
    if doc.get("resourceType") != "Bundle":
        yield pos, doc
        return
    for i, e in enumerate(doc.get("entry") or []):
        r = e.get("resource") if isinstance(e, dict) else None
        if isinstance(r, dict):
            if r.get("resourceType") == "Bundle":
                yield from _leaves(r, pos + (i,))
            else:
                yield pos + (i,), r


def _subject(r):
    for k in ("subject", "patient", "beneficiary"):
        v = r.get(k)
        if isinstance(v, dict) and v.get("reference") is not None:
            return v["reference"]
    return None


def _brute_force(folder):
    rows = pq.read_table(os.path.join(folder, "patient_bundles.parquet")).to_pylist()
    seen, files = set(), []
    for r in rows:
        if r["bundle_id"] in seen:
            continue
        seen.add(r["bundle_id"])
        files.append(r)
    rejects, best = {}, {}
    for f in files:
        try:
            doc = json.loads(f["json"])
        except ValueError:
            rejects[f["bundle_id"]] = ("bad_json", 0)
            continue
        leaves = list(_leaves(doc))
        patients = [r for _, r in leaves if r.get("resourceType") == "Patient"]
        ids = []
        for p in patients:
            if p.get("id") not in ids:
                ids.append(p.get("id"))
        if not patients:
            rejects[f["bundle_id"]] = ("no_patient", 0)
            continue
        if len([i for i in ids if i is not None]) > 1:
            rejects[f["bundle_id"]] = ("several_patients", len([i for i in ids if i is not None]))
        owner = patients[0].get("id")
        others = [i for i in ids if i is not None and i != owner]
        for pos, r in leaves:
            if r.get("resourceType") == "Patient" and r.get("id") != owner:
                continue
            ref = _subject(r)
            if ref is not None and any(ref.endswith(o) for o in others):
                continue
            key = (owner, r.get("resourceType"), r.get("id"))
            rank = (f["received_at"], f["bundle_id"], pos)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, f["bundle_id"])
    return rejects, {k: v[1] for k, v in best.items()}


def test_bundle_ingest_matches_brute_force(spark, folder):
    rejects, winners = _brute_force(folder)
    got = {(r["patient_id"], r["resource_type"], r["resource_id"]): r["bundle_id"] for r in jobs.bundle_ingest(spark, folder).collect()}
    assert got == winners
    got_rejects = {r["bundle_id"]: (r["reason"], r["patient_count"]) for r in jobs.bundle_rejects(spark, folder).collect()}
    assert got_rejects == rejects


def test_stream_ingest_equals_batch(spark, folder):
    batch = jobs.bundle_ingest(spark, folder)
    stream = jobs.bundle_stream_ingest(spark, folder)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_cervical_stream_equals_batch(spark, folder):
    cols = ["patient_id", "initial_population", "denominator", "denominator_exclusion", "numerator"]
    batch = jobs.cervical_screening(spark, folder).select(*cols)
    stream = jobs.cervical_screening_stream(spark, folder)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
