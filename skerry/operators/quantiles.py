"""Exact quantiles per group without gathering a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not hold for billions of values. Here repeated values are combined first, the distinct
values are range-partitioned on (group, value), and per-partition totals locate the one or two
partitions holding each wanted rank; only those partitions are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skerry.session import cut_lineage


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Return ``(group_col, q, value)``: the linearly interpolated quantile at position
    ``q * (n - 1)`` of each group's non-null values (n = count), for each ``q`` in ``probs``.
    """
    spark = long_df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g, v = group_col, value_col
    distinct = (long_df.where(F.col(v).isNotNull())
                .groupBy(g, v).agg(F.count(F.lit(1)).alias("__cnt")))
    ranged = cut_lineage(distinct.repartitionByRange(p, g, v)
                         .withColumn("__pid", F.spark_partition_id()))

    # Per (group, partition) totals and the number of values in earlier partitions.
    parts = ranged.groupBy(g, "__pid").agg(F.sum("__cnt").alias("__w"))
    by_pid = Window.partitionBy(g).orderBy("__pid")
    parts = (parts.withColumn("__end", F.sum("__w").over(
                 by_pid.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("__start", F.col("__end") - F.col("__w"))
             .withColumn("__n", F.sum("__w").over(Window.partitionBy(g))))

    # Wanted ranks: the two closest ranks around q * (n - 1) for every group and q.
    totals = parts.select(g, "__n").distinct()
    wanted = (totals.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs])))
              .withColumn("__pos", F.col("q") * (F.col("__n") - 1))
              .withColumn("__lo", F.floor("__pos").cast("long"))
              .withColumn("__hi", F.ceil("__pos").cast("long"))
              .withColumn("__rank", F.explode(F.array_distinct(F.array("__lo", "__hi")))))
    bounds = parts.select(F.col(g).alias("__pg"), "__pid", "__start", "__end")
    located = wanted.join(bounds, F.col(g).eqNullSafe(F.col("__pg"))
                          & (F.col("__rank") >= F.col("__start"))
                          & (F.col("__rank") < F.col("__end"))).drop("__pg")

    # Rank only the partitions that hold a wanted rank.
    needed = located.select(F.col(g).alias("__ng"), F.col("__pid").alias("__npid")).distinct()
    cand = ranged.join(needed, F.col(g).eqNullSafe(F.col("__ng"))
                       & (F.col("__pid") == F.col("__npid")), "left_semi")
    within = Window.partitionBy(g, "__pid").orderBy(v)
    cand = (cand.withColumn("__cend", F.sum("__cnt").over(within))
            .withColumn("__cstart", F.col("__cend") - F.col("__cnt")))
    hits = located.alias("l").join(
        cand.alias("c"),
        (F.col(f"l.{g}").eqNullSafe(F.col(f"c.{g}"))) & (F.col("l.__pid") == F.col("c.__pid"))
        & (F.col("l.__rank") >= F.col("l.__start") + F.col("c.__cstart"))
        & (F.col("l.__rank") < F.col("l.__start") + F.col("c.__cend")))
    picked = hits.select(F.col(f"l.{g}").alias(g), "l.q", "l.__pos", "l.__lo", "l.__rank",
                         F.col(f"c.{v}").alias("__v"))
    return picked.groupBy(g, "q").agg(
        F.max(F.when(F.col("__rank") == F.col("__lo"), F.col("__v"))).alias("__vlo"),
        F.max(F.when(F.col("__rank") != F.col("__lo"), F.col("__v"))).alias("__vhi"),
        F.first("__pos").alias("__pos"), F.first("__lo").alias("__lo"),
    ).select(g, "q", F.when(F.col("__vhi").isNull(), F.col("__vlo")).otherwise(
        F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))
    ).alias("value"))
