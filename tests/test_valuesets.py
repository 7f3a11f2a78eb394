import json
import os

import duckdb

from carewright import jobs
from carewright.plans import common, tables
from carewright.sources.valuesets import VALUESET_LOAD_SQL, valueset_file_audit
from carewright.store import ClinicalStore
from tests.helpers import CPT, bundle, store_from


def test_valueset_load_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW valueset_files AS SELECT * FROM read_parquet('{folder}/valueset_files.parquet')")
    expected = sorted(tuple(r) for r in con.execute(VALUESET_LOAD_SQL).fetchall())
    got = sorted(tuple(r) for r in jobs.valueset_load(spark, folder).select("url", "name", "system", "code", "display").collect())
    assert got == expected
    assert len(got) == len(set((u, s, c) for u, _, s, c, _ in got))


def value_set(name, *includes, **more):
    return json.dumps({"resourceType": "ValueSet", "url": f"http://example.org/ValueSet/{name}", "compose": {"include": list(includes), **more}})


def concepts(system, *codes):
    return {"system": system, "concept": [{"code": c} for c in codes]}


def test_cohorts_with_a_huge_set_and_one_without_system(spark):
    huge = concepts(CPT, *[f"{i:06}" for i in range(30_000)], "99201")
    files = [("a.json", value_set("OfficeVisit", huge)), ("b.json", value_set("AnnualWellnessVisit", {"concept": [{"code": "G1"}]}))]
    visit = lambda i, coding: {"resourceType": "Encounter", "id": i, "status": "finished", "type": [{"coding": [coding]}], "period": {"start": "2019-02-01", "end": "2019-02-01"}}
    visits = [visit("in", {"system": CPT, "code": "99201"}), visit("other", {"system": "http://example.org", "code": "99201"}), visit("bare", {"code": "G1"})]
    plain = store_from(spark, [("b1", "2019-05-01 00:00:00", bundle("p1", *visits))])
    store = ClinicalStore(spark, plain.bundles, spark.createDataFrame(files, "file_name string, json string"))
    assert [tuple(r) for r in common.qualifying_encounters(store).collect()] == [("p1", "in")]
    unmapped = {(r.system, r.code, r.resource_count, r.patient_count, r.unmatched_count, *r.other_system_sets) for r in tables.unmapped_codes(store).collect()}
    assert unmapped == {("http://example.org", "99201", 1, 1, 1, "OfficeVisit"), (None, "G1", 1, 1, 1)}


def test_audit_of_files(spark):
    files = {
        "blank": " ", "twice": "{} {}", "list": "[]", "patient": '{"resourceType": "Patient"}',
        "one": value_set("S", concepts("s", "a", "b", "a"), concepts("t", "a")),
        "two": value_set("S", concepts("s", "b", "c")).replace(",", ",\r\n"),
        "excluding": value_set("E", concepts("s", "a"), exclude=[{"system": "s"}]),
        "filter": value_set("F", {"system": "s", "filter": [{"property": "p"}]}),
        "no url": json.dumps({"resourceType": "ValueSet", "compose": {"include": [concepts("s", "a")]}}),
        "empty": json.dumps({"resourceType": "ValueSet", "url": "http://example.org/ValueSet/S"}),
    }
    got = {r.file_name: (r.status, r.code_count, r.missing_count, r.ignored_content) for r in valueset_file_audit(spark.createDataFrame(list(files.items()), "file_name string, json string")).collect()}
    none = (None, None, None)
    assert got == {
        "blank": ("bad_json", *none), "twice": ("bad_json", *none), "list": ("not_valueset", *none), "patient": ("not_valueset", *none),
        "one": ("loaded", 3, 1, False), "two": ("loaded", 2, 2, False), "excluding": ("loaded", 1, 0, True), "filter": ("loaded", 0, 0, True),
        "no url": ("loaded", 1, 0, False), "empty": ("loaded", 0, 4, False),
    }
