"""Country coverage and statistical-area catalogs: resolving countries, listing geography
levels with their data collections, choosing collections, and attaching the statistics of
named areas.

The coverage table ``(country, isocode2, isocode3, generic_collections)`` and the level table
``(country, dataset, level, layer_id, layer_name)`` have one row per country or per level, so
they stay small whatever the size of the data they enrich; they are broadcast after a row-count
check, and joined by shuffle beyond it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTRY_MODES = {"full_name": "country", "isocode2": "isocode2", "isocode3": "isocode3"}
# Collections used for a country that names none of its own.
FALLBACK_COLLECTIONS = ["KeyGlobalFacts"]
# Layers whose name matches this (any case) hold postal areas.
POSTCODE_LAYER = "zip|postcode."
BROADCAST_ROWS = 100_000


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _country_key(c: Column) -> Column:
    return F.upper(F.trim(c))


def resolve_country(df: DataFrame, col: str, coverage: DataFrame,
                    mode: str = "isocode3") -> tuple[DataFrame, DataFrame]:
    """Add ``isocode2`` and ``collections`` for the country named in ``col``.

    ``mode`` says what ``col`` holds: ``full_name``, ``isocode2`` or ``isocode3``; values are
    compared trimmed and in upper case. A covered country without collections of its own gets
    the global key facts. Returns the input with both columns (null when the country is not
    covered) and a report of the uncovered values with their row counts.
    """
    if mode not in COUNTRY_MODES:
        raise ValueError(f"mode must be one of {sorted(COUNTRY_MODES)}")
    collections = F.coalesce(F.col("generic_collections"), F.array())
    cov = coverage.select(
        _country_key(F.col(COUNTRY_MODES[mode])).alias("__key"), "isocode2",
        F.when(F.size(collections) > 0, collections)
        .otherwise(F.array(*[F.lit(c) for c in FALLBACK_COLLECTIONS])).alias("collections"),
    ).where(F.col("__key").isNotNull()).dropDuplicates(["__key"])
    cov = _small(cov)
    keyed = df.withColumn("__key", _country_key(F.col(col)))
    resolved = keyed.join(cov, "__key", "left").drop("__key")
    unsupported = (keyed.where(F.col("__key").isNotNull()).join(cov, "__key", "left_anti")
                   .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
    return resolved, unsupported


def select_collections(catalog: DataFrame, collection_id: str | None = None,
                       search: str | None = None, id_col: str = "collection_id",
                       description_col: str = "collection_long_description") -> DataFrame:
    """Catalog rows whose id equals ``collection_id``, together with those whose description
    matches the regular expression ``search`` in any case; each row once. With neither
    criterion the whole catalog."""
    parts = []
    if collection_id is not None:
        parts.append(catalog.where(F.col(id_col) == collection_id))
    if search is not None:
        parts.append(catalog.where(F.col(description_col).rlike("(?i)" + search)))
    if not parts:
        return catalog
    return functools.reduce(DataFrame.unionByName, parts).distinct()


def layer_catalog(countries: DataFrame, col: str, levels: DataFrame,
                  collections: DataFrame) -> DataFrame:
    """For each distinct non-null country in ``col``: its geography levels ``(dataset,
    layer_id, layer_name)`` joined to the data collections ``(collection_id, country,
    hierarchy, ...)`` of the same country and hierarchy. A country without levels keeps one
    row with blank level fields."""
    wanted = countries.where(F.col(col).isNotNull()).select(F.col(col).alias("country")).distinct()
    lv = _small(levels.select("country", "dataset", "layer_id", "layer_name"))
    with_levels = wanted.join(lv, "country", "left").select(
        "country", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                     for c in ("dataset", "layer_id", "layer_name")])
    cols = collections.withColumnRenamed("hierarchy", "dataset")
    return with_levels.join(_small(cols), ["country", "dataset"], "left")


def postcode_layers(levels: DataFrame) -> DataFrame:
    """Per country, the postal layer: among levels named like zip or postcode, those of the
    lowest collection id, and of these the last level. Returns ``(country, layer_id)``."""
    named = levels.where(F.col("layer_name").rlike("(?i)" + POSTCODE_LAYER))
    order = Window.partitionBy("country").orderBy(F.col("collection_id").asc(),
                                                  F.col("level").desc())
    return (named.withColumn("__n", F.row_number().over(order)).where("__n = 1")
            .select("country", "layer_id"))


def enrich_named_area(df: DataFrame, country_col: str, area_col: str, facts: DataFrame,
                      levels: DataFrame | None = None, layer: str | Column | None = None) -> DataFrame:
    """Statistics of the named area of each row, one row per (input row, statistic).

    ``country_col`` holds ISO-2 codes and ``area_col`` the area's id within ``layer`` (a name, or a column
    of names); without a ``layer`` each country's postal layer is taken from ``levels``. ``facts`` holds
    ``(country, layer, area_id, collection, name, value)``. Rows without an area, or in a
    country without a layer, are dropped.
    """
    rows = df.where(F.col(area_col).isNotNull()).withColumn(
        "__country", _country_key(F.col(country_col))).withColumn(
        "__area", F.trim(F.col(area_col).cast("string")))
    if layer is not None:
        rows = rows.withColumn("__layer", F.lit(layer))
    else:
        if levels is None:
            raise ValueError("give a layer or the levels to find each country's postal layer")
        chosen = _small(postcode_layers(levels)).select(
            F.col("country").alias("__country"), F.col("layer_id").alias("__layer"))
        rows = rows.join(chosen, "__country")
    stats = facts.select(F.col("country").alias("__country"), F.col("layer").alias("__layer"),
                         F.col("area_id").alias("__area"), "collection", "name", "value")
    return rows.join(stats, ["__country", "__layer", "__area"]).select(
        *df.columns, F.col("__layer").alias("layer"), "collection", "name", "value")
