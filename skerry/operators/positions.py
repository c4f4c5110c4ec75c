"""Positions of rows within groups without sending a whole group to one task.

``row_number()`` over ``Window.partitionBy(group)`` moves every row of a group into one task, so
a group holding a third of the table stalls the job. Here the rows are range-partitioned on
(group, order), so a large group is spread over many partitions; each partition numbers its
rows locally and a small table of per-partition counts turns local numbers into positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_within_groups(df: DataFrame, group_cols: Sequence[str],
                           order_cols: Sequence[str | Column], out: str = "pos",
                           partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` should make the order total (end with a unique key); rows tied on every
    order column get distinct but arbitrary positions. Null group values form their own group.
    The numbered rows are checkpointed once, so both uses below see the same numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    order = [_as_col(c) for c in order_cols]
    sort_keys = [F.col(g) for g in group_cols] + order
    numbered = (df.repartitionByRange(n, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn("__rid", F.monotonically_increasing_id()))
    numbered = cut_lineage(numbered)
    numbered = (numbered
                .withColumn("__pid", F.shiftright("__rid", _ROW_BITS))
                .withColumn("__row", F.col("__rid").bitwiseAND((1 << _ROW_BITS) - 1)))
    # One row per (group, partition): bounded by groups x partitions, never by rows.
    per_part = numbered.groupBy(*group_cols, "__pid").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)],
                             F.col("__pid").alias("__opid"), "__first", "__offset")
    cond = F.col("__pid") == F.col("__opid")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    joined = numbered.join(offsets, cond, "inner")
    pos = (F.col("__row") - F.col("__first") + F.col("__offset")).cast("long")
    return joined.withColumn(out, pos).drop(
        "__rid", "__pid", "__row", "__opid", "__first", "__offset",
        *[f"__g{i}" for i in range(len(group_cols))])


_COMBINE = {
    "sum": lambda before, local: F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)),
    "max": lambda before, local: F.greatest(before, local),
    "min": lambda before, local: F.least(before, local),
}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def prefix_aggregates(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                      specs: Sequence[tuple[str, str, Column, bool]],
                      partitions: int | None = None) -> DataFrame:
    """Running aggregates within groups, skew-safe.

    Each spec is ``(out, func, column, inclusive)`` with ``func`` in sum, max or min: ``out``
    is ``func(column)`` over the rows of the same group that come before the current row in
    ``order_cols`` order (and the current row itself when ``inclusive``). An empty prefix gives
    0 for sum and null otherwise. ``order_cols`` must make the order total.

    Rows are range-partitioned on (group, order), so a huge group spans many partitions. Each
    partition computes local running values; a small table of per-partition totals, itself
    scanned per group, supplies what came before the partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    order = [_as_col(c) for c in order_cols]
    ranged = cut_lineage(df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
                         .withColumn("__pid", F.spark_partition_id()))
    local_w = Window.partitionBy(*group_cols, "__pid").orderBy(*order)
    out = ranged
    totals = []
    for name, func, column, inclusive in specs:
        frame = local_w.rowsBetween(Window.unboundedPreceding,
                                    Window.currentRow if inclusive else -1)
        out = out.withColumn(f"__l_{name}", _AGG[func](column).over(frame))
        totals.append(_AGG[func](column).alias(f"__t_{name}"))
    per_part = ranged.groupBy(*group_cols, "__pid").agg(*totals)
    earlier = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    before = per_part.select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)],
        F.col("__pid").alias("__opid"),
        *[_AGG[func](F.col(f"__t_{name}")).over(earlier).alias(f"__b_{name}")
          for name, func, _, _ in specs])
    cond = F.col("__pid") == F.col("__opid")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    joined = out.join(before, cond, "inner")
    for name, func, _, _ in specs:
        joined = joined.withColumn(name, _COMBINE[func](F.col(f"__b_{name}"), F.col(f"__l_{name}")))
    drop = ["__pid", "__opid", *[f"__g{i}" for i in range(len(group_cols))]]
    drop += [f"__{p}_{name}" for name, _, _, _ in specs for p in ("l", "b")]
    return joined.drop(*drop)
