"""Enrichment, export, listing and softmax-head jobs."""

import os

import pytest


def test_geocode_rule_on_small_rows(spark):
    from skerry.operators import enrich
    from pyspark.sql import functions as F
    # Made-up addresses: two references share an address, one record has no coordinates.
    rows = [(1, "10 Main St", "Oslo", "0150", "NO", 1.0, 2.0),
            (2, " 10 main st.", "OSLO", "0150", "no", 3.0, 4.0),
            (3, "10 Main St", "Oslo", "0150", None, None, None),
            (4, "10 Main St", "Oslo", "0150", "SE", 9.0, 9.0),
            (5, "1 Other Rd", "Bergen", "5003", "NO", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "contact_id long, street string, city string, postal string, "
                                     "country string, lat double, lon double")
    key = enrich.address_key(F.col("street"), F.col("city"), F.col("postal"))
    got = {r.contact_id: (r.lat, r.lon, r.n_matches, r.matched_country)
           for r in enrich.geocode(df, df, "contact_id", key).collect()}
    assert got[1] == (3.0, 4.0, 1, "NO")           # itself excluded
    assert got[2] == (1.0, 2.0, 1, "NO")
    assert got[3] == (2.0, 3.0, 2, "NO")           # no country: the country with most matches
    assert got[4] == (None, None, 0, None)         # restricted to its own country
    assert got[5] == (None, None, 0, None)         # (0, 0) is not a reference point
