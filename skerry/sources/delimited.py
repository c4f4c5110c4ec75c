"""Delimited (CSV-like) datasets partitioned in folders ``key=value``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True,
                   partitions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Read a delimited dataset with a given schema, keeping only the chosen partitions.

    ``partitions`` maps a partition column to the values to read; the filter is on partition
    columns, so Spark prunes the other folders without listing their files' contents. Empty
    files contribute no rows.
    """
    df = (spark.read.option("header", str(header).lower()).option("sep", sep)
          .option("basePath", path).schema(schema).csv(path))
    for col, values in (partitions or {}).items():
        df = df.where(F.col(col).isin(list(values)))
    return df
