"""Typed tables built from made-up patients."""

from carewright.plans import tables
from tests.helpers import CPT, bundle, coded, store_from


def test_every_present_time_has_a_row(spark):
    # The dates that can't be read are made up for the test.
    def order(rid, **times):
        return {"resourceType": "ServiceRequest", "id": rid, "code": coded(CPT, "99201"), **times}

    condition = {"resourceType": "Condition", "id": "c", "recordedDate": "last spring"}
    files = [("b1", "2019-05-01 00:00:00", bundle("p1", order("good", authoredOn="2019-05-04"), order("bad", authoredOn="soon"), order("none"), condition))]
    rows = tables.resource_times(store_from(spark, files)).collect()
    found = {(r.resource_id, r.element): (r.kind, r.start_day and str(r.start_day), r.end_day and str(r.end_day)) for r in rows}
    assert found == {
        ("good", "authoredOn"): ("dateTime", "2019-05-04", "2019-05-04"),
        ("bad", "authoredOn"): ("dateTime", None, None),
        ("c", "recordedDate"): ("dateTime", None, None),
    }
