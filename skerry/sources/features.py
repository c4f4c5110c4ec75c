"""Landed answers of geographic enrichment services and scraping services as tables.

An enrichment answer holds feature sets: features with an ``attributes`` object and a
``geometry`` object, and the ``fields`` that describe the attributes. ``feature_table`` lays
the attributes out wide or as ``(name, value)`` pairs; ``feature_side_tables`` gives the field
dictionary of each country and the geometries. ``type_scrape_results`` types the rows of a
scraping service by the properties it declares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from skerry.sources.landed import split_valid, latest_pages

TEXT_MAP = MapType(StringType(), StringType())
FEATURE_ANSWER = StructType([StructField("results", ArrayType(StructType([
    StructField("value", StructType([StructField("FeatureSet", ArrayType(StructType([
        StructField("features", ArrayType(StructType([
            StructField("attributes", TEXT_MAP), StructField("geometry", TEXT_MAP)]))),
        StructField("fields", ArrayType(TEXT_MAP))])))]))])))])
# Attribute holding the id of the area a feature describes.
AREA_ID = "StdGeographyID"
AREA_LEVEL = "StdGeographyLevel"


def _feature_sets(pages: DataFrame, kind: str) -> DataFrame:
    valid, _ = split_valid(latest_pages(pages, kind))
    return valid.select("seed", "page_no", "fetched_at", F.posexplode(F.flatten(F.transform(
        F.from_json("payload", FEATURE_ANSWER)["results"],
        lambda r: r["value"]["FeatureSet"]))).alias("set_no", "fs"))


def features(pages: DataFrame, kind: str = "features") -> DataFrame:
    """One row per feature of the latest valid pages of ``kind``: ``(feature_id, seed,
    page_no, attributes, geometry, fetched_at)``; ``feature_id`` is
    ``seed:page:set:position`` of the feature in its answer."""
    feats = _feature_sets(pages, kind).select(
        "seed", "page_no", "fetched_at", "set_no", F.posexplode("fs.features").alias("pos", "f"))
    return feats.select(
        F.concat_ws(":", "seed", *[F.col(c).cast("string") for c in ("page_no", "set_no", "pos")])
        .alias("feature_id"), "seed", "page_no", "f.attributes", "f.geometry", "fetched_at")


def feature_table(feats: DataFrame, long: bool = False) -> DataFrame:
    """Feature attributes as one wide row per feature (a column per attribute name seen in any
    feature, null where a feature lacks it), or as ``(feature_id, name, value)`` rows."""
    if long:
        return feats.select("feature_id", F.explode("attributes").alias("name", "value"))
    names = sorted(r[0] for r in feats.select(F.explode(F.map_keys("attributes"))).distinct().collect())
    return feats.select("feature_id", *[F.col("attributes").getItem(n).alias(n) for n in names])


def feature_side_tables(pages: DataFrame, country: str = "country",
                        kind: str = "features") -> tuple[DataFrame, DataFrame]:
    """``(fields, geometries)`` of landed enrichment answers.

    ``fields``: the distinct field descriptions ``(country, name, alias, type, component)``
    of each country, keeping only fields that belong to a component; the country is the
    ``country`` key of the page's seed parameters (``seed`` text ``<country>:<rest>``).
    ``geometries``: one row per feature and geometry key, ``(area_id, area_level, fetched_at,
    geometry_type, geometry)``.
    """
    sets = _feature_sets(pages, kind).withColumn(country, F.substring_index("seed", ":", 1))
    fields = (sets.select(country, F.explode("fs.fields").alias("f"))
              .where(F.col("f").getItem("component").isNotNull())
              .select(country, *[F.col("f").getItem(k).alias(k)
                                 for k in ("name", "alias", "type", "component")])
              .dropDuplicates())
    feats = features(pages, kind)
    geometries = feats.select(
        F.col("attributes").getItem(AREA_ID).alias("area_id"),
        F.col("attributes").getItem(AREA_LEVEL).alias("area_level"), "fetched_at",
        F.explode("geometry").alias("geometry_type", "geometry"))
    return fields, geometries


# Declared property types that stay typed; every other type is text.
TYPED = {"BOOLEAN": "boolean", "DOUBLE": "double"}
# Companion columns ``<name>/<suffix>`` that each declared type adds.
COMPANIONS = {
    "STRING": [], "CURRENCY": ["_currency", "_source"], "INT": ["_source"],
    "DOUBLE": ["_source"], "LANG": ["_source"], "COUNTRY": ["_source"],
    "BOOLEAN": ["_source"], "URL": ["_text", "_source", "_title"],
    "IMAGE": ["_alt", "_title", "_source"], "HTML": [], "MAP": [], "DATE": ["_source", "_utc"],
}

SCRAPE_PAGE = StructType([
    StructField("outputProperties", ArrayType(StructType([
        StructField("name", StringType()), StructField("type", StringType())]))),
    StructField("results", ArrayType(TEXT_MAP))])


def declared_properties(pages: DataFrame, kind: str = "scrapes") -> list[tuple[str, str]]:
    """The properties the pages declare, in first-declared order (a short list per service)."""
    valid, _ = split_valid(latest_pages(pages, kind))
    props = valid.select("seed", "page_no", F.posexplode(
        F.from_json("payload", SCRAPE_PAGE)["outputProperties"]).alias("pos", "p"))
    firsts = props.groupBy("p.name").agg(
        F.min(F.struct("seed", "page_no", "pos", "p.type")).alias("first")).collect()
    ordered = sorted(firsts, key=lambda r: (r["first"]["seed"], r["first"]["page_no"], r["first"]["pos"]))
    return [(r["name"], r["first"]["type"]) for r in ordered]


def type_scrape_results(pages: DataFrame, properties: Sequence[tuple[str, str]] | None = None,
                        kind: str = "scrapes") -> DataFrame:
    """Rows of scraping results typed by their declared ``properties`` ``(name, type)``.

    BOOLEAN and DOUBLE properties are typed (a value that does not convert is null), all others
    are text, and each declared type adds its companion text columns ``<name>/<suffix>``.
    Without ``properties`` the ones declared in the pages are used.
    """
    if properties is None:
        properties = declared_properties(pages, kind)
    valid, _ = split_valid(latest_pages(pages, kind))
    rows = valid.select("seed", "page_no", F.posexplode(
        F.from_json("payload", SCRAPE_PAGE)["results"]).alias("row_no", "r"))
    cols = []
    for name, ptype in properties:
        value = F.col("r").getItem(name)
        cols.append((value.try_cast(TYPED[ptype]) if ptype in TYPED else value).alias(name))
        cols += [F.col("r").getItem(name + "/" + sub).alias(name + "/" + sub)
                 for sub in COMPANIONS.get(ptype, [])]
    return rows.select("seed", "page_no", "row_no", *cols)
