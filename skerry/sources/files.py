"""File listings as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Recursive listing under ``path``: ``(path, folder, name, bytes, modified)``.

    Uses the binary-file source with its content column pruned, so files are listed (in
    parallel for many folders) without being read. Like every Spark file source it skips
    names starting with '_' or '.'.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    listing = reader.load(path).select("path", "length", "modificationTime")
    return listing.select(
        "path", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", "([^/]*)$", 1).alias("name"),
        F.col("length").cast("long").alias("bytes"),
        F.col("modificationTime").alias("modified"))
