"""Enrichment joins: one-to-one detail merges, one-to-many result expansion, and geocoding of
addresses against reference points.

Geocoding never pairs candidates: reference points are first reduced to one row per
normalised address (coordinate sums and counts), so each queried address meets at most one
reference row per country, and a record's own coordinates are subtracted from the sums
instead of being filtered out of a pair list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _json_if_nested(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(F.col(col)).alias(col)
    return F.col(col)


def merge_details(df: DataFrame, details: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join adding only the detail columns ``df`` lacks; nested values become JSON text.

    ``details`` must hold at most one row per key (one-to-one enrichment).
    """
    new_cols = [c for c in details.columns if c not in df.columns and c != right_key]
    side = details.select(F.col(right_key).alias("__k"), *[_json_if_nested(details, c) for c in new_cols])
    return df.join(side, F.col(left_key) == F.col("__k"), "left").drop("__k")


def expand_results(df: DataFrame, results: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (input row, matching result row); results win name clashes and input rows
    without a result are dropped. ``on`` pairs input columns with result columns."""
    on = list(on)
    res_keys = [r for _, r in on]
    clashes = [c for c in df.columns if c in results.columns and c not in res_keys]
    left = df.drop(*clashes)
    renamed = results
    for i, (_, r) in enumerate(on):
        renamed = renamed.withColumnRenamed(r, f"__r{i}") if r in left.columns else renamed
    cond = None
    for i, (lcol, r) in enumerate(on):
        rc = F.col(f"__r{i}") if r in left.columns else F.col(r)
        c = F.col(lcol) == rc
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__r{i}" for i in range(len(on))])


def normalise_text(c: Column) -> Column:
    """Lower case, accents folded for Latin letters, all but letters and digits removed."""
    folded = F.translate(F.lower(F.trim(c)), "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ",
                         "aaaaaaceeeeiiiinooooouuuuyy")
    return F.regexp_replace(folded, r"[^\p{L}\p{N}]+", "")


def address_key(street: Column, city: Column, postal: Column) -> Column:
    """Normalised structured address used to compare addresses."""
    return F.concat_ws("|", normalise_text(street), normalise_text(city), normalise_text(postal))


def geocode(queries: DataFrame, references: DataFrame, id_col: str, key: Column,
            country: str = "country", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Coordinates for each query address from reference points with the same normalised
    address, restricted to the query's country when it has one.

    Both tables carry ``id_col``, the address columns behind ``key`` and ``country``;
    references also carry coordinates. A record never matches itself. Returns ``id_col``,
    ``lat``, ``lon`` (means of the matching references), ``n_matches`` and the matched
    country; queries without a match get nulls and 0.
    """
    ref = (references.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()
                            & ~((F.col(lat) == 0) & (F.col(lon) == 0)))
           .select(id_col, key.alias("__key"), F.upper(F.trim(country)).alias("__country"),
                   F.col(lat).alias("__lat"), F.col(lon).alias("__lon")))
    table = ref.groupBy("__key", "__country").agg(
        F.sum("__lat").alias("__slat"), F.sum("__lon").alias("__slon"),
        F.count(F.lit(1)).alias("__n"))
    q = queries.select(id_col, key.alias("__qkey"), F.upper(F.trim(country)).alias("__qcountry"))
    own = ref.select(F.col(id_col).alias("__oid"), F.col("__key").alias("__okey"),
                     F.col("__country").alias("__ocountry"), F.col("__lat").alias("__olat"),
                     F.col("__lon").alias("__olon"))
    cand = q.join(table, (F.col("__qkey") == F.col("__key"))
                  & (F.col("__qcountry").isNull() | (F.col("__qcountry") == F.col("__country"))), "left")
    cand = cand.join(own, (F.col(id_col) == F.col("__oid")) & (F.col("__okey") == F.col("__key"))
                     & F.col("__ocountry").eqNullSafe(F.col("__country")), "left")
    is_own = F.col("__oid").isNotNull()
    n = F.col("__n") - F.when(is_own, 1).otherwise(0)
    cand = (cand.withColumn("__m", n)
            .withColumn("__lat_out", F.when(n > 0, (F.col("__slat") - F.coalesce(F.when(is_own, F.col("__olat")), F.lit(0.0))) / n))
            .withColumn("__lon_out", F.when(n > 0, (F.col("__slon") - F.coalesce(F.when(is_own, F.col("__olon")), F.lit(0.0))) / n)))
    best = cand.groupBy(id_col).agg(F.max_by(
        F.struct(F.col("__lat_out").alias(lat), F.col("__lon_out").alias(lon),
                 F.coalesce(F.col("__m"), F.lit(0)).alias("n_matches"),
                 F.col("__country").alias("matched_country")),
        F.struct(F.coalesce(F.col("__m"), F.lit(0)), F.col("__country"))).alias("__best"))
    return best.select(id_col, F.when(F.col("__best.n_matches") > 0, F.col(f"__best.{lat}")).alias(lat),
                       F.when(F.col("__best.n_matches") > 0, F.col(f"__best.{lon}")).alias(lon),
                       F.col("__best.n_matches").cast("long").alias("n_matches"),
                       F.when(F.col("__best.n_matches") > 0, F.col("__best.matched_country"))
                       .alias("matched_country"))
