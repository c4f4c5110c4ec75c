"""Column profiles of a table: audit, most frequent values, numeric and categorical summaries.

Every profile is one scan. Columns are stacked into (column, value) rows so that all columns
share one aggregation; Spark's partial aggregation combines repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from skerry.operators.quantiles import exact_quantiles


def _string_form(df: DataFrame, name: str) -> Column:
    """The value as text; -0.0 is folded into 0.0 so that equal numbers share one text."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, NumericType) or dtype.typeName() in ("boolean", "date", "timestamp",
                                                               "timestamp_ntz"):
        return c.cast("string")
    return F.to_json(F.struct(c.alias("v")))


def _stack(df: DataFrame, entries: list[Column]) -> DataFrame:
    """One row per (input row, column): a Generate node, no shuffle."""
    return df.select(F.inline(F.array(*entries)))


def profile(df: DataFrame, empty_as_missing: bool = True, exact: bool = True) -> DataFrame:
    """One row per column: ``name, type, cardinality, nb_missing, num_min, num_max, num_avg``.

    * ``type`` is the Spark type name as in ``df.dtypes``.
    * ``cardinality`` counts distinct non-null values ('' counts as a value); with
      ``exact=False`` it is ``approx_count_distinct`` and the scan needs no distinct shuffle.
    * ``nb_missing`` counts nulls and, for string columns with ``empty_as_missing``, ''.
    * ``num_*`` are set for numeric columns only, over non-null values, NaN excluded.
    """
    dtypes = dict(df.dtypes)
    names = df.columns
    entries = []
    for i, name in enumerate(names):
        dtype = df.schema[name].dataType
        c = F.col(f"`{name}`")
        num = None
        if isinstance(dtype, NumericType):
            num = c.cast("double")
            if isinstance(dtype, (DoubleType, FloatType)):
                num = F.when(F.isnan(num), F.lit(None)).otherwise(num)
        is_missing = c.isNull()
        if empty_as_missing and isinstance(dtype, StringType):
            is_missing = is_missing | (c == "")
        entries.append(F.struct(F.lit(i).alias("idx"), _string_form(df, name).alias("s"),
                                F.lit(None).cast("double").alias("d") if num is None else num.alias("d"),
                                is_missing.alias("miss")))
    stacked = _stack(df, entries)
    if exact:
        per_value = stacked.groupBy("idx", "s").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("miss").alias("n_miss"),
            F.min("d").alias("mn"), F.max("d").alias("mx"),
            F.sum("d").alias("sm"), F.count("d").alias("cd"))
        per_col = per_value.groupBy("idx").agg(
            F.count("s").alias("cardinality"), F.sum("n_miss").alias("nb_missing"),
            F.min("mn").alias("num_min"), F.max("mx").alias("num_max"),
            (F.sum("sm") / F.sum("cd")).alias("num_avg"))
    else:
        per_col = stacked.groupBy("idx").agg(
            F.approx_count_distinct("s").alias("cardinality"), F.count_if("miss").alias("nb_missing"),
            F.min("d").alias("num_min"), F.max("d").alias("num_max"), F.avg("d").alias("num_avg"))
    meta = df.sparkSession.createDataFrame(
        [(i, n, dtypes[n]) for i, n in enumerate(names)], "idx int, name string, type string")
    return (F.broadcast(meta).join(per_col, "idx", "left")
            .select("name", "type",
                    F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
                    F.coalesce("nb_missing", F.lit(0)).cast("long").alias("nb_missing"),
                    "num_min", "num_max", "num_avg"))


def most_frequent(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column, the most frequent value (as text), its count and its share of rows.

    Null is a value and can win. Ties go to the smallest text, null last. The winner is picked
    with ``min_by`` over (−count, is-null, text), which aggregates partially, so no column's
    values ever gather in one task. An empty table gives ``('', 0)`` with a null share.
    """
    cols = list(cols or df.columns)
    entries = [F.struct(F.lit(i).alias("idx"), _string_form(df, c).alias("s"))
               for i, c in enumerate(cols)]
    counts = _stack(df, entries).groupBy("idx", "s").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("idx").agg(
        F.min_by("s", F.struct((-F.col("n")).alias("a"), F.col("s").isNull().alias("b"),
                               F.col("s").alias("c"))).alias("value"),
        F.max("n").alias("n"), F.sum("n").alias("total"))
    meta = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                           "idx int, column_name string")
    joined = F.broadcast(meta).join(best, "idx", "left")
    empty = F.col("n").isNull()
    return joined.select(
        "column_name",
        F.when(empty, F.lit("")).otherwise(F.col("value")).alias("most_frequent_value"),
        F.coalesce("n", F.lit(0)).cast("long").alias("most_frequent_count"),
        F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")).alias(
            "most_frequent_value_ratio"))


def numeric_stats(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Per numeric column: min, mean, median, max, p99, sample stddev and null count.

    Median and p99 interpolate linearly between closest ranks (position ``q * (n - 1)``).
    Exact quantiles use a distributed rank search (see ``exact_quantiles``); ``exact=False``
    uses ``percentile_approx``. Infinite values are rejected.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
               for c in cols]
    long = _stack(df, entries).withColumn(
        "v", F.when(F.abs(F.col("v")) == float("inf"),
                    F.raise_error(F.lit("numeric_stats: infinite value"))).otherwise(F.col("v")))
    basic = long.groupBy("column_name").agg(
        F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max"),
        F.stddev_samp("v").alias("stddev"), F.count_if(F.col("v").isNull()).alias("nb_null"))
    if exact:
        q = exact_quantiles(long.where(F.col("v").isNotNull()), "column_name", "v", [0.5, 0.99])
        q = q.groupBy("column_name").pivot("q", [0.5, 0.99]).agg(F.first("value"))
        q = q.toDF("column_name", "median", "p99")
    else:
        q = long.groupBy("column_name").agg(
            F.percentile_approx("v", 0.5, 100000).alias("median"),
            F.percentile_approx("v", 0.99, 100000).alias("p99"))
    return basic.join(q, "column_name", "left").select(
        "column_name", "min", "mean", "median", "max", "p99", "stddev",
        F.col("nb_null").cast("long").alias("nb_null"))


def category_stats(df: DataFrame, cols: Sequence[str], top: int = 200) -> DataFrame:
    """The ``top`` most frequent values of each column, null included.

    Ranked by count descending, ties by value ascending with null last. Each kept row carries
    ``count``, ``rank``, ``nb_null`` (nulls in the column) and ``kept_total`` (sum of kept
    counts). The rank filter lets Spark keep only ``top`` rows per partition before the
    window's shuffle, so a column with many distinct values never lands whole in one task.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), _string_form(df, c).alias("value"))
               for c in cols]
    counts = _stack(df, entries).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(),
                                                  F.col("value").asc_nulls_last())
    kept = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    # At most ``top`` rows per column remain, so this second window is small.
    kept = kept.withColumn("kept_total", F.sum("count").over(Window.partitionBy("column_name")))
    # Null counts come from one global aggregate (a single row), not from another shuffle.
    null_row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    nulls = null_row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nb_null"))
        for i, c in enumerate(cols)])))
    return (kept.join(F.broadcast(nulls), "column_name")
            .select("column_name", "value", F.col("count").cast("long").alias("count"),
                    F.col("rank").cast("int").alias("rank"),
                    F.col("nb_null").cast("long").alias("nb_null"),
                    F.col("kept_total").cast("long").alias("kept_total")))
