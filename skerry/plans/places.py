"""Spatial jobs over contact points and block-group polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import geo
from skerry.operators.relational import clean_points
from skerry.tables import load


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_points(load(spark, data_dir, "contacts").select("contact_id", "lat", "lon"))


def contact_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """(contact_id, geoid) for every clean contact point and polygon containing it."""
    shapes = load(spark, data_dir, "area_shapes").select("geoid", "ring_lat", "ring_lon")
    return geo.assign_area(_points(spark, data_dir), shapes).select("contact_id", "geoid")


def assign_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block group of each contact point with its tract, county and state ids."""
    return contact_areas(spark, data_dir).select(
        "contact_id", "geoid", F.substring("geoid", 1, 11).alias("tract_id"),
        F.substring("geoid", 1, 5).alias("county_id"), F.substring("geoid", 1, 2).alias("state_id"))


def enrich_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics summed within one mile of each contact point."""
    areas = load(spark, data_dir, "area_shapes")
    return geo.enrich_buffer(_points(spark, data_dir), areas, "contact_id", geo.MILE_M)


def hits_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct web hits and hitting accounts per block group of the account's contact point."""
    hits = load(spark, data_dir, "weblog").select("hit_id", "account_id")
    return geo.hits_per_area(hits, contact_areas(spark, data_dir))


_CLEAN_SQL = """
pts AS (SELECT contact_id, lat, lon FROM contacts
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))"""

_AREAS_SQL = f"""{_CLEAN_SQL},
e AS (SELECT geoid, ring_lat[i] AS y1, ring_lon[i] AS x1, ring_lat[i + 1] AS y2, ring_lon[i + 1] AS x2
      FROM area_shapes, unnest(range(1, len(ring_lat))) AS g(i)),
bb AS (SELECT geoid, list_min(ring_lat) AS a0, list_max(ring_lat) AS a1,
              list_min(ring_lon) AS o0, list_max(ring_lon) AS o1 FROM area_shapes),
c AS (SELECT p.contact_id, p.lat, p.lon, bb.geoid FROM pts p
      JOIN bb ON p.lat BETWEEN bb.a0 AND bb.a1 AND p.lon BETWEEN bb.o0 AND bb.o1),
t AS (SELECT c.contact_id, c.geoid,
             sum(CASE WHEN (e.y1 > c.lat) <> (e.y2 > c.lat)
                       AND c.lon < (e.x2 - e.x1) * (c.lat - e.y1) / (e.y2 - e.y1) + e.x1
                      THEN 1 ELSE 0 END) AS cnt,
             bool_or(c.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND c.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                     AND abs((e.x2 - e.x1) * (c.lat - e.y1) - (e.y2 - e.y1) * (c.lon - e.x1)) <= 1e-12)
               AS on_edge
      FROM c JOIN e ON c.geoid = e.geoid GROUP BY ALL),
areas AS (SELECT contact_id, geoid FROM t WHERE on_edge OR cnt % 2 = 1)"""

# Reference result of assign_area.
ASSIGN_AREA_SQL = f"""
WITH {_AREAS_SQL}
SELECT contact_id, geoid, substr(geoid, 1, 11) AS tract_id, substr(geoid, 1, 5) AS county_id,
       substr(geoid, 1, 2) AS state_id
FROM areas
"""

# Reference result of hits_per_area.
HITS_PER_AREA_SQL = f"""
WITH {_AREAS_SQL},
h AS (SELECT DISTINCT hit_id, account_id FROM weblog WHERE account_id IS NOT NULL)
SELECT areas.geoid, count(DISTINCT h.hit_id) AS n_hits, count(DISTINCT h.account_id) AS n_accounts
FROM h JOIN areas ON h.account_id = areas.contact_id
GROUP BY areas.geoid
"""

# Reference result of enrich_buffer.
ENRICH_BUFFER_SQL = f"""
WITH {_CLEAN_SQL},
v AS (SELECT DISTINCT geoid, population, households, unnest(ring_lat) AS a, unnest(ring_lon) AS o
      FROM area_shapes),
ctr AS (SELECT geoid, any_value(population) AS population, any_value(households) AS households,
               avg(a) AS a, avg(o) AS o FROM v GROUP BY geoid),
near AS (
  SELECT p.contact_id, ctr.population, ctr.households
  FROM pts p, ctr
  WHERE 2 * 6371008.8 * asin(sqrt(least(
          pow(sin((radians(ctr.a) - radians(p.lat)) / 2), 2)
          + cos(radians(p.lat)) * cos(radians(ctr.a)) * pow(sin((radians(ctr.o) - radians(p.lon)) / 2), 2),
          1.0))) <= 1609.344)
SELECT p.contact_id, count(near.contact_id) AS n_areas, sum(near.population)::BIGINT AS population,
       sum(near.households)::BIGINT AS households
FROM pts p LEFT JOIN near ON p.contact_id = near.contact_id
GROUP BY p.contact_id
"""
