"""Physical plans stay on the JVM and never pair all rows of two patient tables."""

import os

import pytest

from carewright import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize(
    "job",
    [jobs.bundle_ingest, jobs.cervical_screening, jobs.statin_discharge, jobs.frailty_exclusion, jobs.vte_icu_windows, jobs.measure_summary],
)
def test_no_cartesian_or_python_nodes(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_status_filter_reaches_the_scan(spark, data_dir):
    df = jobs.pap_within_3_years(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "status" in pushed
