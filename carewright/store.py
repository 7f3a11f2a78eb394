"""The ingested clinical data of one run: current resources, typed tables and terminology.

``ClinicalStore`` wires the ingest steps together lazily.  Nothing is computed until a query
asks for a table, and each table is one DataFrame plan, so Catalyst prunes everything a query
does not use (a query on Encounters never parses Observations).

Merge rule: a patient may arrive in several files.  Per ``(patient_id, resource_type,
resource_id)`` the version from the file with the latest ``received_at`` wins, then the
greatest ``bundle_id`` (then the later position inside the file).  The winner is a ``max`` over
a struct, an aggregate with map-side partial combining, so a patient who sends thousands of
small updates is pre-reduced before the shuffle instead of landing in one task.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.operators import resources as R
from carewright.operators.terminology import code_keys, with_sets
from carewright.sources.bundles import (
    kept_leaves,
    parse_bundles,
    read_patient_bundles,
    with_ownership,
)
from carewright.sources.valuesets import load_valuesets, read_valueset_files
from carewright.storage import hadoop_path, shared_folder

# Columns of each typed table that hold coding keys, and so get the names of their value sets.
TYPED_TABLES = {
    "patient": [],
    "encounter": ["type_codes", "discharge_codes"],
    "observation": ["codes"],
    "condition": ["codes"],
    "procedure": ["codes"],
    "service_request": ["codes"],
    "medication_request": ["codes", "reason_code"],
    "medication_dispense": ["codes"],
    "medication": ["codes"],
    "allergy": ["codes"],
    "coverage": ["codes"],
    "device_request": ["codes"],
    "device": ["codes"],
    "device_use": ["codes"],
    "location": ["codes"],
    "provenance": [],
}


def merge_versions(leaves: DataFrame) -> DataFrame:
    """One row per ``(patient_id, resource_type, resource_id)``: the winning version."""
    win = F.max(F.struct("received_at", "bundle_id", "pos", "last_updated", "json")).alias("w")
    return leaves.groupBy("patient_id", "resource_type", "resource_id").agg(win).select(
        "patient_id",
        "resource_type",
        "resource_id",
        F.col("w.bundle_id").alias("bundle_id"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.last_updated").alias("last_updated"),
        F.col("w.json").alias("json"),
    )


def path_signature(spark: SparkSession, path: str) -> str:
    """Digest of a path's files (names, sizes, modification times) to key derived tables."""
    p, fs = hadoop_path(spark, path)
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def _code_version() -> str:
    """Digest of the modules that shape the derived tables, so a changed parser never reads
    tables written by an older one."""
    here = os.path.dirname(os.path.abspath(__file__))
    files = ["store.py", "schemas.py", "operators/resources.py", "operators/terminology.py", "sources/bundles.py", "sources/valuesets.py", "functions/fhirtime.py"]
    h = hashlib.sha256()
    for f in files:
        with open(os.path.join(here, f), "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def _committed(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def spread_input(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a landing table that arrives in fewer splits than there are cores.

    Parsing is the heaviest per-row work; a small landing table stored as one Parquet row group
    would otherwise be parsed by a single task.  Large inputs already arrive in many splits and
    are left as they are, so no raw text is shuffled at scale.
    """
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class ClinicalStore:
    """Ingested patient files and value sets, exposed as typed DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        bundles: DataFrame,
        valueset_files: DataFrame | None = None,
        current_path: str | None = None,
        kept: DataFrame | None = None,
    ):
        """``current_path``: where the merged resources are written once and then read by
        every job on the same input (a Parquet table partitioned by resource type)."""
        self.current_path = current_path
        self.spark = spark
        self.bundles = spread_input(spark, bundles) if bundles is not None else None
        self._kept = kept
        self.valueset_files = valueset_files
        self.codes_key = "given"

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "ClinicalStore":
        """Read ``patient_bundles`` and ``valueset_files`` Parquet tables from ``folder``."""
        bundle_path = os.path.join(folder, "patient_bundles.parquet")
        bundles = read_patient_bundles(spark, bundle_path)
        vs_path = os.path.join(folder, "valueset_files.parquet")
        valuesets = read_valueset_files(spark, vs_path) if _exists(spark, vs_path) else None
        if kw.pop("materialize", True) and "current_path" not in kw:
            sig = path_signature(spark, bundle_path)
            kw["current_path"] = os.path.join(shared_folder(spark), "carewright-ingest", f"{sig}-{CODE_VERSION}", "current")
        store = cls(spark, bundles, valuesets, **kw)
        if valuesets is not None:
            store.codes_key = path_signature(spark, vs_path)
        return store

    # ---- files ---------------------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """One row per received row: validity, ordered leaves, owner and Patient ids."""
        return with_ownership(parse_bundles(self.bundles))

    @cached_property
    def kept(self) -> DataFrame:
        """Every version of every resource an owned file contributes (relatives dropped)."""
        if self._kept is not None:
            return self._kept
        return kept_leaves(self.files)

    @cached_property
    def current(self) -> DataFrame:
        """Winning version per resource: ``(patient_id, resource_type, resource_id, bundle_id,
        received_at, last_updated, json)``.

        With a ``current_path`` the merge runs once per input and is written there (partitioned
        by resource type, so each typed table reads only its own files); later jobs read it.
        This also cuts the lineage back to the raw files.
        """
        return self._materialized("current", lambda: merge_versions(self.kept), partition_by="resource_type")

    def _materialized(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        """Write ``build()`` once under the store's folder and read it back.

        Derived tables are keyed by the input's signature, so every job on the same input reads
        them instead of re-parsing the files, and their plans start from a plain Parquet scan.
        """
        if not self.current_path:
            return build()
        path = os.path.join(os.path.dirname(self.current_path), name)
        if not _committed(self.spark, path):
            # Written aside and renamed when whole, so a job that stopped half-way is simply repeated.
            aside = f"{path}-{uuid.uuid4().hex[:8]}"
            writer = build().write
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(aside)
            source, fs = hadoop_path(self.spark, aside)
            if _committed(self.spark, path) or not fs.rename(source, hadoop_path(self.spark, path)[0]):
                path = aside  # another job was faster
        return self.spark.read.parquet(path)

    # ---- typed tables ----------------------------------------------------------------------
    def _typed(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A typed table with the value sets of its codes, written once for each terminology."""
        columns = TYPED_TABLES[name]
        if not columns or self.valueset_files is None:
            return self._materialized(name, build)
        return self._materialized(f"{name}-{self.codes_key}", lambda: with_sets(build(), self.code_keys, columns))

    @cached_property
    def patient(self) -> DataFrame:
        return self._typed("patient", lambda: R.patients(self.current))

    @cached_property
    def encounter(self) -> DataFrame:
        return self._typed("encounter", lambda: R.encounters(self.current))

    @cached_property
    def observation(self) -> DataFrame:
        return self._typed("observation", lambda: R.observations(self.current))

    @cached_property
    def condition(self) -> DataFrame:
        return self._typed("condition", lambda: R.conditions(self.current, self.patient))

    @cached_property
    def procedure(self) -> DataFrame:
        return self._typed("procedure", lambda: R.procedures(self.current, self.patient))

    @cached_property
    def service_request(self) -> DataFrame:
        return self._typed("service_request", lambda: R.service_requests(self.current))

    @cached_property
    def medication_request(self) -> DataFrame:
        return self._typed("medication_request", lambda: R.medication_requests(self.current))

    @cached_property
    def medication_dispense(self) -> DataFrame:
        return self._typed("medication_dispense", lambda: R.medication_dispenses(self.current))

    @cached_property
    def medication(self) -> DataFrame:
        return self._typed("medication", lambda: R.medications(self.current))

    @cached_property
    def allergy(self) -> DataFrame:
        return self._typed("allergy", lambda: R.allergies(self.current, self.patient))

    @cached_property
    def coverage(self) -> DataFrame:
        return self._typed("coverage", lambda: R.coverages(self.current))

    @cached_property
    def device_request(self) -> DataFrame:
        return self._typed("device_request", lambda: R.device_requests(self.current))

    @cached_property
    def device(self) -> DataFrame:
        return self._typed("device", lambda: R.devices(self.current))

    @cached_property
    def device_use(self) -> DataFrame:
        return self._typed("device_use", lambda: R.device_use_statements(self.current, self.device))

    @cached_property
    def location(self) -> DataFrame:
        return self._typed("location", lambda: R.locations(self.current))

    @cached_property
    def provenance(self) -> DataFrame:
        return self._typed("provenance", lambda: R.provenances(self.current))

    # ---- terminology ---------------------------------------------------------------------
    @cached_property
    def terminology(self) -> DataFrame:
        if self.valueset_files is None:
            raise ValueError("no value-set files were given")
        return self._materialized(f"terminology-{self.codes_key}", lambda: load_valuesets(self.valueset_files))

    @cached_property
    def code_keys(self) -> DataFrame:
        return code_keys(self.terminology)

    def in_sets(self, column: str, *names: str) -> Column:
        """True when any coding of the column is in one of the named value sets (never null).

        A set that no file holds matches nothing.
        """
        if self.valueset_files is None:
            raise ValueError("no value-set files were given")
        return F.arrays_overlap(F.col(f"{column}_sets"), F.array(*map(F.lit, names)))
