"""Folders of text files, one document each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.storage import fresh_folder

# Time to open a file, as the bytes that could be read meanwhile: decides how many small files one task takes.
OPEN_COST = 64 * 1024


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, modified, text)`` of every file in ``folder`` and its subfolders, read as UTF-8.

    Files of no bytes give no row.  The files are opened once, many to a task, and their texts stored as a table.
    """
    small = spark.newSession()  # leaves the caller's settings as they are
    small.conf.set("spark.sql.files.openCostInBytes", OPEN_COST)
    small.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 8 * spark.sparkContext.defaultParallelism)
    files = small.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    texts = files.select("path", F.col("modificationTime").alias("modified"), F.decode("content", "UTF-8").alias("text"))
    stored = fresh_folder(spark, "texts")
    texts.write.parquet(stored)
    return spark.read.schema(texts.schema).parquet(stored)
