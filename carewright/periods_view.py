"""One pass over the clinical tables for many measurement periods.

In a :class:`PeriodsView` every row appears once for each period, and its ``patient_id`` is a struct of the
period's bounds and the patient.  All measures join and group by ``patient_id``, so with
:class:`~carewright.period.PeriodOfPatient` as their period they evaluate all periods in one plan that reads
each table as often as for a single period.  Filters that don't depend on the period run before rows are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.store import TYPED_TABLES, ClinicalStore


class PeriodsView:
    """The tables of ``store`` for each of ``periods`` ``(mp_start, mp_end)``, a short list of requests."""

    def __init__(self, store: ClinicalStore, periods: DataFrame):
        self._store = store
        self._periods = periods.agg(F.collect_set(F.struct("mp_start", "mp_end"))).scalar()

    def __getattr__(self, name: str):
        value = getattr(self._store, name)
        if name not in TYPED_TABLES:
            return value
        repeated = value.select(F.explode(self._periods).alias("_period"), "*")
        key = F.struct("_period.mp_start", "_period.mp_end", F.col("patient_id").alias("patient")).alias("patient_id")
        return repeated.select(key, *[c for c in value.columns if c != "patient_id"])


def split_patient(rows: DataFrame) -> DataFrame:
    """Rows of a measure over a view with ``mp_start``, ``mp_end`` and the plain ``patient_id`` in front."""
    rest = [c for c in rows.columns if c != "patient_id"]
    return rows.select("patient_id.mp_start", "patient_id.mp_end", F.col("patient_id.patient").alias("patient_id"), *rest)
