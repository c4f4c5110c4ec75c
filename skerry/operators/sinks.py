"""Sinks: typed extracts (failed conversions counted, not fatal) and warehouse bulk loads
(the first bad row aborts)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType,
                               ShortType, StringType, StructField, StructType)

from skerry.session import new_table_path, write_table

EXTRACT_TYPES = {"integer": "bigint", "double": "double", "boolean": "boolean",
                 "string": "string", "datetime": "timestamp"}


def typed_columns(df: DataFrame, schema: Mapping[str, str]) -> tuple[DataFrame, list[str]]:
    """Convert each column to its declared extract type (integer, double, boolean, string or
    datetime); nested values become JSON text; a value that fails conversion becomes null.

    Returns the converted frame (with one ``__fail_<col>`` flag per column) and the columns.
    """
    cols, flags = [], []
    for name in df.columns:
        declared = schema.get(name, "string")
        dtype = df.schema[name].dataType
        src = F.col(f"`{name}`")
        if isinstance(dtype, (ArrayType, MapType, StructType)):
            src = F.to_json(src)
        target = EXTRACT_TYPES[declared]
        converted = src.try_cast(target) if target != "string" else src.cast("string")
        cols.append(converted.alias(name))
        flags.append((src.isNotNull() & converted.isNull()).alias(f"__fail_{name}"))
    return df.select(*cols, *flags), list(df.columns)


def export_extract(df: DataFrame, schema: Mapping[str, str], name: str) -> tuple[DataFrame, dict]:
    """Write ``df`` as a typed extract table and return it with the number of failed
    conversions per column (counted while writing, through an observation)."""
    converted, names = typed_columns(df, schema)
    obs = Observation(f"{name}_conversion_failures")
    observed = converted.observe(obs, *[F.count_if(F.col(f"__fail_{c}")).alias(c) for c in names])
    table = write_table(observed.select(*names), name)
    return table, {k: int(v) for k, v in obs.get.items()}


# Warehouse column types for the declared types of a delimited dataset: booleans and integer
# widths are kept (the smallest integers widen to smallint), both float widths load as double,
# and everything else (dates, times, text, nested values) loads as text.
WAREHOUSE_TYPES = {"boolean": BooleanType(), "tinyint": ShortType(), "smallint": ShortType(),
                   "int": IntegerType(), "bigint": LongType(), "float": DoubleType(),
                   "double": DoubleType()}


def warehouse_schema(declared: StructType) -> StructType:
    """The target table's schema for a dataset declared with ``declared``."""
    return StructType([
        StructField(f.name, WAREHOUSE_TYPES.get(f.dataType.simpleString(), StringType()))
        for f in declared.fields])


def bulk_load(spark: SparkSession, path: str, declared: StructType, table: str,
              sep: str = ",", header: bool = True, escape: str = "\\") -> DataFrame:
    """Create or replace warehouse table ``table`` from the delimited files under ``path``.

    The files are parsed straight into the mapped warehouse schema in fail-fast mode, so the
    first row that does not convert aborts the load. The rows are written to a fresh folder
    first and the table is pointed at it only after the write succeeded: an aborted load leaves
    the previous table as it was. ``escape`` is the character that escapes a quote inside a
    quoted field (Spark writes a backslash; standard CSV doubles the quote: pass '"').
    Returns the loaded table.
    """
    target = warehouse_schema(declared)
    rows = (spark.read.option("header", str(header).lower()).option("sep", sep)
            .option("escape", escape).option("mode", "FAILFAST").schema(target).csv(path))
    location = new_table_path(spark, table)
    rows.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=target)
    return spark.table(table)
