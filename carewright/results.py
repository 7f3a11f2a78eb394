"""Result tables under fixed names, replaced together.

A run writes all its tables to a folder of its own and then leaves a marker, an empty folder whose name
holds a rising number.  Readers open the tables of the last marker, so they see a complete run: a run
that stops earlier changes nothing for them.  Tables of earlier runs stay until they are removed by hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carewright.storage import hadoop_path, shared_folder


class ResultTables:
    """The tables of one job, such as ``measures``, below ``folder`` (by default the shared folder's ``results``)."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = f"{(folder or shared_folder(spark) + '/results').rstrip('/')}/{job}"

    def _last(self) -> str | None:
        """Name of the last complete run's marker."""
        markers, fs = hadoop_path(self.spark, f"{self.folder}/complete")
        return max((s.getPath().getName() for s in fs.listStatus(markers)), default=None) if fs.exists(markers) else None

    def table(self, name: str) -> DataFrame:
        """The table as the last complete run left it."""
        last = self._last()
        if last is None:
            raise LookupError(f"no complete results in {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/{last.partition('-')[2]}/{name}")

    @contextmanager
    def replaced(self) -> Iterator["NewTables"]:
        """Write new tables; they take the place of all earlier ones when the block ends without an error."""
        run = uuid.uuid4().hex
        yield NewTables(self.spark, f"{self.folder}/{run}")
        number = int((self._last() or "0").partition("-")[0]) + 1
        marker, fs = hadoop_path(self.spark, f"{self.folder}/complete/{number:012d}-{run}")
        if not fs.mkdirs(marker):
            raise OSError(f"can't write to {self.folder}")


class NewTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Store a table and return it as stored, for tables that build on it."""
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")
