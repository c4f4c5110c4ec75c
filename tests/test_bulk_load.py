"""Warehouse bulk load: mapped types, exact round trip, and an aborted load keeps the old table."""

import os
import tempfile

import pytest
from pyspark.sql.types import (ByteType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType, BooleanType,
                               ArrayType)

from skerry.operators.sinks import bulk_load, warehouse_schema

DECLARED = StructType([
    StructField("id", LongType()), StructField("small", ByteType()),
    StructField("n", IntegerType()), StructField("ok", BooleanType()),
    StructField("ratio", FloatType()), StructField("day", DateType()),
    StructField("tags", ArrayType(StringType())), StructField("name", StringType())])


def _write(lines):
    d = tempfile.mkdtemp(prefix="skerry-stage-")
    with open(os.path.join(d, "part-0.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return d


def test_mapped_types():
    got = [(f.name, f.dataType) for f in warehouse_schema(DECLARED).fields]
    assert got == [("id", LongType()), ("small", ShortType()), ("n", IntegerType()),
                   ("ok", BooleanType()), ("ratio", DoubleType()), ("day", StringType()),
                   ("tags", StringType()), ("name", StringType())]


def test_load_round_trip_and_abort(spark):
    header = "id,small,n,ok,ratio,day,tags,name"
    good = _write([header, '1,3,10,true,0.5,2025-01-02,"[""a""]",Ann',
                   "2,,20,false,,2025-02-03,,", '3,-7,30,,1e3,,[],"B, C"'])
    loaded = bulk_load(spark, good, DECLARED, "stage_check", escape='"')
    rows = sorted(tuple(r) for r in loaded.collect())
    assert rows == [(1, 3, 10, True, 0.5, "2025-01-02", '["a"]', "Ann"),
                    (2, None, 20, False, None, "2025-02-03", None, None),
                    (3, -7, 30, None, 1000.0, None, "[]", "B, C")]
    # The second row's integer column holds text: the whole load must stop.
    bad = _write([header, "4,1,40,true,1.0,,,", "5,1,forty,true,1.0,,,", "6,1,60,true,1.0,,,"])
    with pytest.raises(Exception):
        bulk_load(spark, bad, DECLARED, "stage_check")
    assert sorted(r.id for r in spark.table("stage_check").collect()) == [1, 2, 3]
