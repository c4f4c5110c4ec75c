"""Spatial joins: point in polygon and points near area centres.

Both joins are equi-joins on grid cells followed by an exact test, never a nested loop. A
polygon is exploded into the fine cells its bounding box touches, or into coarse cells when
it would touch more than ``MAX_FINE_CELLS``, so no polygon expands without bound. A point
probes its one fine and one coarse cell. The polygon side is broadcast only after its
exploded size has been counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINE_CELL = 0.05         # degrees
COARSE_CELL = 2.0        # degrees
MAX_FINE_CELLS = 400
BROADCAST_LIMIT = 5_000_000
EARTH_RADIUS_M = 6371008.8
MILE_M = 1609.344


def _checked_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _cells_of_bbox(size: float) -> Column:
    lat_cells = F.sequence(_cell(F.col("__lat_min"), size), _cell(F.col("__lat_max"), size))
    lon_cells = F.sequence(_cell(F.col("__lon_min"), size), _cell(F.col("__lon_max"), size))
    return F.flatten(F.transform(lat_cells, lambda a: F.transform(
        lon_cells, lambda o: F.struct(a.alias("la"), o.alias("lo")))))


def _with_bbox(polygons: DataFrame, lat: str, lon: str) -> DataFrame:
    return (polygons.withColumn("__lat_min", F.array_min(lat)).withColumn("__lat_max", F.array_max(lat))
            .withColumn("__lon_min", F.array_min(lon)).withColumn("__lon_max", F.array_max(lon)))


def point_in_ring(py: Column, px: Column, ring_y: str, ring_x: str) -> Column:
    """True when (px, py) lies inside the closed ring or on its boundary (even-odd rule)."""
    n = F.size(ring_y)
    edges = F.arrays_zip(F.slice(ring_y, 1, n - 1).alias("y1"), F.slice(ring_x, 1, n - 1).alias("x1"),
                         F.slice(ring_y, 2, n - 1).alias("y2"), F.slice(ring_x, 2, n - 1).alias("x2"))

    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = F.try_divide((e["x2"] - e["x1"]) * (py - e["y1"]), e["y2"] - e["y1"]) + e["x1"]
        return F.when(straddles & (px < x_at), 1).otherwise(0)

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        within = ((px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                  & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))
        return within & (F.abs(cross) <= F.lit(1e-12))

    count = F.aggregate(edges, F.lit(0), lambda acc, e: acc + crosses(e))
    return F.exists(edges, on_edge) | (count % 2 == 1)


def assign_area(points: DataFrame, polygons: DataFrame, lat: str = "lat", lon: str = "lon",
                ring_lat: str = "ring_lat", ring_lon: str = "ring_lon",
                id_col: str = "geoid") -> DataFrame:
    """Every (point, polygon) pair where the point lies in the polygon or on its boundary.

    ``points`` keep all their columns; the polygon id is added. Points in no polygon drop out.
    """
    shapes = _with_bbox(polygons.select(id_col, ring_lat, ring_lon), ring_lat, ring_lon)
    n_fine = ((_cell(F.col("__lat_max"), FINE_CELL) - _cell(F.col("__lat_min"), FINE_CELL) + 1)
              * (_cell(F.col("__lon_max"), FINE_CELL) - _cell(F.col("__lon_min"), FINE_CELL) + 1))
    shapes = shapes.withColumn("__fine", n_fine <= MAX_FINE_CELLS)
    fine = (shapes.where("__fine").withColumn("__c", F.explode(_cells_of_bbox(FINE_CELL)))
            .withColumn("__level", F.lit(0)))
    coarse = (shapes.where(~F.col("__fine")).withColumn("__c", F.explode(_cells_of_bbox(COARSE_CELL)))
              .withColumn("__level", F.lit(1)))
    cells = _checked_broadcast(fine.unionByName(coarse).drop("__fine"))
    probe = points.withColumn("__probe", F.array(
        F.struct(F.lit(0).alias("level"), _cell(F.col(lat), FINE_CELL).alias("la"),
                 _cell(F.col(lon), FINE_CELL).alias("lo")),
        F.struct(F.lit(1).alias("level"), _cell(F.col(lat), COARSE_CELL).alias("la"),
                 _cell(F.col(lon), COARSE_CELL).alias("lo"))))
    probe = probe.withColumn("__p", F.explode("__probe")).drop("__probe")
    joined = probe.join(cells, (F.col("__p.level") == F.col("__level"))
                        & (F.col("__p.la") == F.col("__c.la")) & (F.col("__p.lo") == F.col("__c.lo")))
    joined = joined.where(F.col(lat).between(F.col("__lat_min"), F.col("__lat_max"))
                          & F.col(lon).between(F.col("__lon_min"), F.col("__lon_max")))
    inside = joined.where(point_in_ring(F.col(lat), F.col(lon), ring_lat, ring_lon))
    return inside.select(*points.columns, id_col)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def ring_centre(ring_lat: str, ring_lon: str) -> tuple[Column, Column]:
    """Mean of the ring's distinct vertices (the closing vertex counted once)."""
    pts = F.array_distinct(F.arrays_zip(F.col(ring_lat).alias("a"), F.col(ring_lon).alias("o")))
    n = F.size(pts)
    lat = F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["a"]) / n
    lon = F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["o"]) / n
    return lat, lon


def within_radius(points: DataFrame, sites: DataFrame, radius_m: float, lat: str = "lat",
                  lon: str = "lon", site_lat: str = "site_lat", site_lon: str = "site_lon") -> DataFrame:
    """Pairs (point, site) with the site within ``radius_m`` of the point (haversine).

    Sites sit in square cells at least the radius wide; a point probes the cells its radius
    box touches (wider in longitude away from the equator, wrapping at the antimeridian).
    """
    cell = math.degrees(radius_m / EARTH_RADIUS_M) * 1.0001
    n_lon = int(math.ceil(360.0 / cell))
    site_cells = sites.withColumn("__sla", _cell(F.col(site_lat), cell)).withColumn(
        "__slo", F.pmod(_cell(F.col(site_lon), cell), F.lit(n_lon)))
    site_cells = _checked_broadcast(site_cells)
    r_lat = F.lit(cell)
    cos_lat = F.greatest(F.cos(F.radians(F.least(F.abs(F.col(lat)) + cell, F.lit(90.0)))), F.lit(1e-9))
    r_lon = F.least(r_lat / cos_lat, F.lit(180.0))
    lat_cells = F.sequence(_cell(F.col(lat) - r_lat, cell), _cell(F.col(lat) + r_lat, cell))
    lon_cells = F.sequence(_cell(F.col(lon) - r_lon, cell), _cell(F.col(lon) + r_lon, cell))
    probe = (points.withColumn("__pla", F.explode(lat_cells))
             .withColumn("__plo", F.explode(F.array_distinct(
                 F.transform(lon_cells, lambda c: F.pmod(c, F.lit(n_lon)))))))
    joined = probe.join(site_cells, (F.col("__pla") == F.col("__sla")) & (F.col("__plo") == F.col("__slo")))
    near = joined.where(haversine_m(F.col(lat), F.col(lon), F.col(site_lat), F.col(site_lon)) <= radius_m)
    return near.drop("__pla", "__plo", "__sla", "__slo")


def enrich_buffer(points: DataFrame, areas: DataFrame, key: str, radius_m: float = MILE_M,
                  stats: tuple[str, ...] = ("population", "households")) -> DataFrame:
    """Per point: the number of areas whose centre lies within ``radius_m`` and the sums of
    their statistics (null when no area; nulls ignored)."""
    c_lat, c_lon = ring_centre("ring_lat", "ring_lon")
    sites = areas.select(c_lat.alias("site_lat"), c_lon.alias("site_lon"), *stats)
    near = within_radius(points.select(key, "lat", "lon"), sites, radius_m)
    agg = near.groupBy(key).agg(F.count(F.lit(1)).alias("n_areas"),
                                *[F.sum(s).alias(s) for s in stats])
    return points.select(key).join(agg, key, "left").select(
        key, F.coalesce("n_areas", F.lit(0)).cast("long").alias("n_areas"),
        *[F.col(s).cast("long").alias(s) for s in stats])


def hits_per_area(hits: DataFrame, account_areas: DataFrame) -> DataFrame:
    """Distinct hits and accounts per area.

    A hit belongs to one account, so distinct hits are first counted per account (a two-step
    distinct count that spreads even the busiest account over many tasks); only one row per
    account meets the account-to-area table.
    """
    per_account = (hits.where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count_distinct("hit_id").alias("__n")))
    joined = per_account.join(account_areas, per_account["account_id"] == account_areas["contact_id"])
    return joined.groupBy("geoid").agg(F.sum("__n").cast("long").alias("n_hits"),
                                       F.count_distinct("account_id").alias("n_accounts"))
