"""Country coverage jobs over the table of covered countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import coverage
from skerry.session import write_table
from skerry.tables import load


def _parts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The rows of a nested column of the countries, with the country's ISO-2 code."""
    return load(spark, data_dir, "countries").select(F.col("iso2").alias("country"), F.inline(name))


def country_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, "levels").withColumnsRenamed(
        {"hierarchy": "dataset", "layer": "layer_id", "name": "layer_name"})


def resolve_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-2 code and default collections of each contact's country.

    Countries that are not covered are written to a report with their row counts.
    """
    covered = load(spark, data_dir, "countries").select(
        F.col("name").alias("country"), F.col("iso2").alias("isocode2"), F.col("iso3").alias("isocode3"),
        F.col("default_collections").alias("generic_collections"))
    contacts = load(spark, data_dir, "contacts").select("contact_id", "country")
    resolved, unsupported = coverage.resolve_country(contacts, "country", covered, "isocode2")
    write_table(unsupported, "unsupported_countries")
    return resolved


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography levels of every covered country with the data collections of their hierarchy."""
    countries = load(spark, data_dir, "countries").select(F.col("iso2").alias("country"))
    return coverage.layer_catalog(countries, "country", country_levels(spark, data_dir),
                                  _parts(spark, data_dir, "collections"))


def enrich_named_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every named area, one row per area and statistic."""
    areas = _parts(spark, data_dir, "areas")
    facts = areas.unpivot(["country", "layer", "area_id"], ["population", "households"], "name", "value").where(
        "value IS NOT NULL").withColumn("collection", F.lit("area facts"))
    asked = areas.select("country", F.col("layer").alias("of_layer"), "area_id", "area_name")
    return coverage.enrich_named_area(asked, "country", "area_id", facts, layer=F.col("of_layer")).drop("of_layer")
