"""Reconciliation jobs: compare two snapshots of a table and keep the verdicts as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.compare import compare_datasets
from skerry.session import write_table
from skerry.tables import load

# Reference result of compare_balances, for DuckDB over the same tables.
COMPARE_BALANCES_SQL = """
WITH b AS (
  SELECT snapshot, account_id,
         CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance, status
  FROM balances),
x AS (SELECT * FROM b WHERE snapshot = 'before'),
y AS (SELECT * FROM b WHERE snapshot = 'after'),
j AS (
  SELECT coalesce(x.account_id, y.account_id) AS account_id,
         x.balance AS balance_x, y.balance AS balance_y,
         abs(x.balance - y.balance) AS balance_diff,
         coalesce(abs(x.balance - y.balance) < 1e-5, false) AS balance_isok,
         x.status AS status_x, y.status AS status_y,
         coalesce(x.status = y.status, false) AS status_isok
  FROM x FULL JOIN y ON x.account_id IS NOT DISTINCT FROM y.account_id)
SELECT balance_isok AND status_isok AS isok_summary, * FROM j
"""


def balance_snapshots(balances: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the balances table into its 'before' and 'after' snapshots (key and compared columns)."""
    cols = ["account_id", "balance", "status"]
    before = balances.where(F.col("snapshot") == "before").select(*cols)
    after = balances.where(F.col("snapshot") == "after").select(*cols)
    return before, after


def compare_balances_frame(balances: DataFrame) -> DataFrame:
    """Row-by-row verdicts of the two balance snapshots (not yet written)."""
    before, after = balance_snapshots(balances)
    return compare_datasets(before, after, keys=["account_id"], values=["balance", "status"],
                            tolerance=1e-5)


def compare_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the before and after balance snapshots and write the comparison table."""
    return write_table(compare_balances_frame(load(spark, data_dir, "balances")), "compare_balances")
