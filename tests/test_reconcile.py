from pyspark.sql import Row

from skerry.operators.compare import compare_datasets
from skerry.plans.reconcile import COMPARE_BALANCES_SQL, compare_balances

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_compare_balances_matches_sql(spark, sf_dir):
    out = compare_balances(spark, sf_dir)
    assert out.columns == ["isok_summary", "account_id", "balance_x", "balance_y", "balance_diff",
                           "balance_isok", "status_x", "status_y", "status_isok"]
    assert_same_rows(rows_of_spark(out), rows_of_duck(duck(sf_dir), COMPARE_BALANCES_SQL))


def test_compare_balances_odd_tables(spark, odd_dir):
    out = compare_balances(spark, odd_dir)
    assert_same_rows(rows_of_spark(out), rows_of_duck(duck(odd_dir), COMPARE_BALANCES_SQL))


def test_compare_semantics(spark):
    nan = float("nan")
    left = spark.createDataFrame([Row(k=1, v=1.0, s="a"), Row(k=None, v=2.0, s="b"),
                                  Row(k=2, v=nan, s="c"), Row(k=3, v=1.0, s=None),
                                  Row(k=5, v=0.0, s="x"), Row(k=5, v=0.0, s="x")],
                                 "k long, v double, s string")
    right = spark.createDataFrame([Row(k=1, v=1.0 + 5e-6, s="a"), Row(k=None, v=2.0, s="b"),
                                   Row(k=2, v=nan, s="c"), Row(k=3, v=1.0, s=None),
                                   Row(k=4, v=1.0, s="d"), Row(k=5, v=0.0, s="x")],
                                  "k long, v double, s string")
    res = {(r.k, r.v_isok, r.s_isok, r.isok_summary)
           for r in compare_datasets(left, right, ["k"], tolerance=1e-5).collect()}
    assert (1, True, True, True) in res           # within tolerance
    assert (None, True, True, True) in res        # null keys match each other
    assert (2, False, True, False) in res         # NaN is missing, never ok
    assert (3, True, False, False) in res         # missing strings are not ok
    assert (4, False, False, False) in res        # one-sided row
    out = compare_datasets(left, right, ["k"])
    assert out.where("k = 5").count() == 2        # repeated keys multiply
    zero_tol = compare_datasets(left, right, ["k"], tolerance=0.0)
    assert zero_tol.where("k = 5 AND v_isok").count() == 0  # strict comparison
