from carewright.plans.folders import screen_patient_folder
from carewright.sources.folders import read_files
from tests.helpers import CPT, LOINC, bundle, coded, valueset_rows


def test_every_file_by_itself(spark, tmp_path):
    visit = {"resourceType": "Encounter", "id": "v", "status": "finished", "type": [coded(CPT, "99201")], "period": {"start": "2019-02-01", "end": "2019-02-01"}}
    pap = {"resourceType": "Observation", "id": "p", "status": "final", "code": coded(LOINC, "10524-7"), "effectiveDateTime": "2018-02-01", "valueString": "négatif"}
    files = {"a/é +1.json": bundle("p1", visit), "a/b/2.json": bundle("p1", pap), "3.json": bundle("p1", visit, pap), "cut.json": bundle("p1")[:-1], "none.json": "{}", "empty.json": "", "blank.json": " "}
    for name, text in files.items():
        path = tmp_path / "patients" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    for name, text in valueset_rows():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    found = screen_patient_folder(spark, str(tmp_path / "patients"), str(tmp_path / "valuesets"), str(tmp_path / "out")).collect()
    got = {r.bundle_id.partition("/patients/")[2]: tuple(r)[1:] for r in found}
    assert got == {"a/é +1.json": ("p1", True, True, False, False), "a/b/2.json": ("p1", False, False, False, True), "3.json": ("p1", True, True, False, True)}
    text = "\n".join(p.read_text(encoding="utf-8") for p in (tmp_path / "out" / "results").glob("part-*"))
    assert text.count("Numerator: true\n") == 2 and "négatif" in text and text.count("/patients/") == 3
    rejected = "".join(p.read_text() for p in (tmp_path / "out" / "rejected").glob("part-*")).splitlines()
    assert sorted(line.partition("/patients/")[2] for line in rejected) == ["blank.json\tbad_json", "cut.json\tbad_json", "none.json\tno_patient"]


def test_small_files_are_read_many_to_a_task(spark, tmp_path):
    for i in range(300):
        (tmp_path / str(i % 50)).mkdir(exist_ok=True)
        (tmp_path / str(i % 50) / f"{i}.txt").write_text(f"text {i}")
    found = read_files(spark, str(tmp_path))
    assert sorted(r.text for r in found.collect()) == sorted(f"text {i}" for i in range(300))
    assert len(found.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
