"""Loading the input tables of a data folder (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.session import ship_library


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; filters and projections push into the scan.

    Loading also ships the library to the executors once per context, so the Python steps of
    the jobs that read these tables run on any cluster."""
    ship_library(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
