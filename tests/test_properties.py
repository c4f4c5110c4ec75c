"""Properties: skew-safe helpers agree with plain windows, results do not depend on the
partitioning, and related operators agree with each other."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skerry.operators import privacy
from skerry.operators.positions import position_within_groups, prefix_aggregates
from skerry.operators.quantiles import exact_quantiles
from skerry.plans import contacts

from conftest import data_root


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 'hot' holds about a third of them, null is its own group.
    rng = np.random.default_rng(3)
    keys = rng.choice(["hot", "a", "b", "c", None], size=3000, p=[0.34, 0.2, 0.2, 0.2, 0.06])
    rows = [(int(i), None if k is None else str(k), float(v))
            for i, (k, v) in enumerate(zip(keys, rng.normal(size=3000).round(3)))]
    return spark.createDataFrame(rows, "id long, k string, v double")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_equal_row_number(spark, skewed, parts):
    got = position_within_groups(skewed, ["k"], ["v", "id"], out="p", partitions=parts)
    w = Window.partitionBy("k").orderBy("v", "id")
    want = skewed.withColumn("p", F.row_number().over(w) - 1)
    assert sorted(got.select("id", "p").collect()) == sorted(want.select("id", "p").collect())


def test_prefix_aggregates_equal_windows(spark, skewed):
    got = prefix_aggregates(skewed, ["k"], ["id"], [
        ("s", "sum", F.col("v"), True), ("m", "max", F.col("v"), False)], partitions=7)
    w = Window.partitionBy("k").orderBy("id")
    want = (skewed.withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    g = {r.id: (round(r.s, 6), r.m) for r in got.collect()}
    e = {r.id: (round(r.s, 6), r.m) for r in want.collect()}
    assert g == e


def test_exact_quantiles_equal_percentile(spark, skewed):
    got = {(r.k, r.q): r.value for r in exact_quantiles(skewed, "k", "v", [0.0, 0.5, 0.99, 1.0], 5).collect()}
    want = skewed.groupBy("k").agg(*[F.percentile("v", q).alias(str(q)) for q in [0.0, 0.5, 0.99, 1.0]])
    for r in want.collect():
        for q in [0.0, 0.5, 0.99, 1.0]:
            assert abs(got[(r.k, q)] - r[str(q)]) < 1e-9


def test_unique_pseudonyms_are_one_to_one(spark):
    d = os.path.join(data_root(), "sf0.01")
    mapping = contacts.pseudonymize_unique(spark, d)
    assert mapping.count() == mapping.select("pseudonym").distinct().count()
    assert mapping.count() == mapping.select("full_name").distinct().count()


def test_extending_a_mapping_keeps_old_pseudonyms(spark):
    words = privacy.Dictionary(size=2, words=["alpha", "beta"])
    first = spark.createDataFrame([("ann",), ("bob",)], "name string")
    later = spark.createDataFrame([("ann",), ("cid",), ("dan",), ("eve",)], "name string")
    base = privacy.unique_pseudonyms(first, "name", words)
    grown = privacy.extend_unique_pseudonyms(base, later, "name", words)
    old = dict(base.collect())
    new = dict(grown.collect())
    assert all(new[k] == v for k, v in old.items())
    assert len(set(new.values())) == len(new) == 5


def test_known_names_are_not_broadcast(spark, monkeypatch):
    joined, number = [], privacy.unique_pseudonyms
    monkeypatch.setattr(privacy, "unique_pseudonyms", lambda new, *rest: joined.append(new) or number(new, *rest))
    known = spark.createDataFrame([("Ann", "alpha-1")], "name string, pseudonym string")
    names = spark.createDataFrame([("Ann",), ("Bo",)], "name string")
    fresh = privacy.new_unique_pseudonyms(known, names, "name", privacy.Dictionary(size=1, words=["alpha"]))
    assert [tuple(r) for r in fresh.collect()] == [("Bo", "alpha-2")]
    assert "Broadcast" not in joined[0]._jdf.queryExecution().executedPlan().toString()
