"""Continuous ingest of landing files with Structured Streaming.

Every micro-batch parses its files (the same per-file code as the batch ingest), appends the
resource versions it carries to a *versions* table, and quarantines rejected files.  The
current resources are the merge of all versions (latest ``received_at``, then greatest
``bundle_id``), so the outcome does not depend on arrival order, batching or restarts:

* a late file never overwrites a newer version, because the merge compares ``received_at``;
* a replayed batch rewrites its own ``batch_id`` folder, and a file seen twice only repeats
  versions that the merge collapses;
* progress lives in the query's checkpoint folder, so a restart resumes after the last
  committed batch without losing or repeating files.

The cervical screening variant also recomputes the measure for the patients a batch touches
and writes their rows under the batch id; the newest row per patient is the current result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carewright.plans import cervical
from carewright.sources.bundles import kept_leaves, parse_bundles, with_ownership
from carewright.storage import fresh_folder, hadoop_path, shared_folder
from carewright.store import ClinicalStore, merge_versions

LANDING_SCHEMA = "bundle_id string, received_at timestamp_ntz, json string"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # One folder per batch id, overwritten on replay: writes are idempotent.
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


class BundleStream:
    """A resumable ingest stream over a landing folder, keeping its tables under ``root``."""

    def __init__(self, spark: SparkSession, landing_path: str, root: str, valueset_files: DataFrame | None = None):
        self.spark = spark
        self.landing_path = landing_path
        self.root = root
        self.valueset_files = valueset_files
        self.versions_path = os.path.join(root, "versions")
        self.rejects_path = os.path.join(root, "rejects")
        self.results_path = os.path.join(root, "cervical_results")
        self.checkpoint_path = os.path.join(root, "_checkpoint")

    def _process(self, batch: DataFrame, batch_id: int, with_measure: bool) -> None:
        files = with_ownership(parse_bundles(batch)).persist()
        try:
            reason = (
                F.when(~F.col("valid"), F.lit("bad_json"))
                .when(F.col("patient_resources") == 0, F.lit("no_patient"))
                .when(F.col("patient_count") > 1, F.lit("several_patients"))
            )
            _write_batch(
                files.select("bundle_id", "received_at", reason.alias("reason"), "patient_count").where(F.col("reason").isNotNull()),
                self.rejects_path,
                batch_id,
            )
            _write_batch(kept_leaves(files), self.versions_path, batch_id)
            if with_measure:
                touched = files.where(F.col("valid") & F.col("owner_id").isNotNull()).select(F.col("owner_id").alias("patient_id")).distinct()
                versions = self.spark.read.parquet(self.versions_path).drop("batch_id")
                # The touched patients' tables are written once and read by every definition.
                store = ClinicalStore(
                    self.spark, None, self.valueset_files, kept=versions.join(touched, "patient_id", "left_semi"),
                    current_path=os.path.join(fresh_folder(self.spark, "touched-patients"), "current"),
                )
                _write_batch(cervical.cervical_screening(store), self.results_path, batch_id)
        finally:
            files.unpersist()

    def start(self, with_measure: bool = False, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(LANDING_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path, fs = hadoop_path(self.spark, self.landing_path)
        if fs.isFile(path):
            # A single landing file: watch its folder, restricted to that file name.
            reader = reader.option("pathGlobFilter", os.path.basename(self.landing_path))
            stream = reader.parquet(os.path.dirname(self.landing_path))
        else:
            stream = reader.parquet(self.landing_path)
        writer = stream.writeStream.foreachBatch(lambda df, i: self._process(df, i, with_measure)).option(
            "checkpointLocation", self.checkpoint_path
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def current(self) -> DataFrame:
        """The current resources: the merge of every version received so far."""
        return merge_versions(self.spark.read.parquet(self.versions_path).drop("batch_id"))

    def current_results(self) -> DataFrame:
        """Newest cervical screening row per patient."""
        res = self.spark.read.parquet(self.results_path)
        w = Window.partitionBy("patient_id").orderBy(F.col("batch_id").desc())
        return res.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def stream_root(spark: SparkSession, name: str, landing_path: str) -> str:
    """Tables and checkpoint of a named stream over a landing path, in the shared folder.

    They depend on the name and the path alone, so a restart resumes where the stream stopped and
    reads only files that have landed since."""
    place = hashlib.sha256(landing_path.rstrip("/").encode()).hexdigest()[:24]
    return os.path.join(shared_folder(spark), "carewright-stream", f"{name}-{place}")


def run_bundle_stream_ingest(spark: SparkSession, landing_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landing file available now and return the current resources."""
    s = BundleStream(spark, landing_path, root)
    s.start(max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return s.current().select("patient_id", "resource_type", "resource_id", "bundle_id", "received_at")


def run_cervical_screening_stream(
    spark: SparkSession, landing_path: str, valueset_files: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    s = BundleStream(spark, landing_path, root, valueset_files)
    s.start(with_measure=True, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return s.current_results()
