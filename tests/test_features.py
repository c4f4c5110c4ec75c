"""Enrichment answers and scraping results on made-up landed pages."""

import datetime as dt
import json

from skerry.sources import features as feat

T = dt.datetime(2025, 1, 1)
SCHEMA = "seed string, page_no int, source_kind string, payload string, fetched_at timestamp"


def _answer(feats, fields):
    return json.dumps({"results": [{"value": {"FeatureSet": [{"features": feats, "fields": fields}]}}]})


def test_features_wide_long_and_side_tables(spark):
    # Made-up enrichment answers: a repeated page, a broken page and a feature missing a value.
    fields = [{"name": "POP", "alias": "Population", "type": "int", "component": "demo"},
              {"name": "StdGeographyID", "alias": "id", "type": "string"}]
    f1 = {"attributes": {"StdGeographyID": "01", "POP": 5}, "geometry": {"rings": [[[0, 0], [1, 1]]]}}
    f2 = {"attributes": {"StdGeographyID": "02", "HH": 2}, "geometry": {"x": 1, "y": 2}}
    pages = spark.createDataFrame([
        ("FR:a", 1, "features", _answer([f1, f2], fields), T),
        ("FR:a", 1, "features", _answer([f1, f2], fields), T),
        ("FR:a", 2, "features", "{cut", T)], SCHEMA)
    wide = feat.feature_table(feat.features(pages))
    assert wide.columns == ["feature_id", "HH", "POP", "StdGeographyID"]
    assert sorted((r.StdGeographyID, r.POP, r.HH) for r in wide.collect()) == [("01", "5", None), ("02", None, "2")]
    long = feat.feature_table(feat.features(pages), long=True).collect()
    assert len(long) == 4
    fields_t, geoms = feat.feature_side_tables(pages)
    assert [tuple(r) for r in fields_t.collect()] == [("FR", "POP", "Population", "int", "demo")]
    assert sorted((r.area_id, r.geometry_type) for r in geoms.collect()) == [
        ("01", "rings"), ("02", "x"), ("02", "y")]


def test_type_scrape_results(spark):
    # Made-up scraping results.
    payload = json.dumps({"outputProperties": [{"name": "p", "type": "DOUBLE"}, {"name": "u", "type": "URL"},
                                                {"name": "b", "type": "BOOLEAN"}],
                          "results": [{"p": "1.5", "u": "x", "u/_text": "t", "b": "true"},
                                      {"p": "N/A", "b": "maybe", "extra": "dropped"}]})
    pages = spark.createDataFrame([("s", 1, "scrapes", payload, T)], SCHEMA)
    assert feat.declared_properties(pages) == [("p", "DOUBLE"), ("u", "URL"), ("b", "BOOLEAN")]
    out = feat.type_scrape_results(pages)
    assert out.columns == ["seed", "page_no", "row_no", "p", "p/_source", "u", "u/_text",
                           "u/_source", "u/_title", "b", "b/_source"]
    rows = [tuple(r)[3:] for r in out.orderBy("row_no").collect()]
    assert rows == [(1.5, None, "x", "t", None, None, True, None),
                    (None, None, None, None, None, None, None, None)]
