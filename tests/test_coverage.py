"""Country coverage, level catalogs and named-area statistics on small made-up tables."""

from skerry.operators import coverage

# Made-up coverage and catalogs for the tests.
COV = [("Atlantis", "AT", "ATL", ["A1"]), ("Borduria", "BD", "BOR", []),
       ("Carpania", "CP", "CRP", None)]
LEVELS = [("AT", "ds1", "c2", 1, "AT.Zip", "ZIP codes"), ("AT", "ds1", "c2", 2, "AT.Zip9", "zip+4"),
          ("AT", "ds2", "c1", 1, "AT.Post", "Postcode areas"), ("AT", "ds2", "c1", 2, "AT.Reg", "Regions"),
          ("BD", "ds3", "c3", 1, "BD.Reg", "Regions")]
LEVEL_SCHEMA = "country string, dataset string, collection_id string, level int, layer_id string, layer_name string"


def test_resolve_country_modes(spark):
    cov = spark.createDataFrame(COV, "country string, isocode2 string, isocode3 string, generic_collections array<string>")
    df = spark.createDataFrame([(1, " atl"), (2, "BOR"), (3, "CRP"), (4, "XXX"), (5, None), (6, "XXX")],
                               "id int, c string")
    resolved, missing = coverage.resolve_country(df, "c", cov, "isocode3")
    got = {r.id: (r.isocode2, r.collections) for r in resolved.collect()}
    assert got == {1: ("AT", ["A1"]), 2: ("BD", ["KeyGlobalFacts"]), 3: ("CP", ["KeyGlobalFacts"]),
                   4: (None, None), 5: (None, None), 6: (None, None)}
    assert [(r.c, r.rows) for r in missing.collect()] == [("XXX", 2)]
    by_name, _ = coverage.resolve_country(
        spark.createDataFrame([(1, "borduria")], "id int, c string"), "c", cov, "full_name")
    assert by_name.first().isocode2 == "BD"


def test_layer_catalog_and_postcode_layer(spark):
    levels = spark.createDataFrame(LEVELS, LEVEL_SCHEMA)
    cols = spark.createDataFrame([("c1", "AT", "ds2", "first"), ("c2", "AT", "ds1", "second")],
                                 "collection_id string, country string, hierarchy string, description string")
    countries = spark.createDataFrame([("AT",), ("AT",), ("ZZ",), (None,)], "country string")
    out = coverage.layer_catalog(countries, "country", levels.drop("collection_id"), cols)
    got = sorted((r.country, r.layer_id, r.collection_id) for r in out.collect())
    assert got == [("AT", "AT.Post", "c1"), ("AT", "AT.Reg", "c1"), ("AT", "AT.Zip", "c2"),
                   ("AT", "AT.Zip9", "c2"), ("ZZ", "", None)]
    # c1 is the lowest collection with a postal layer; its last such level is AT.Post.
    layers = {r.country: r.layer_id for r in coverage.postcode_layers(levels).collect()}
    assert layers == {"AT": "AT.Post"}


def test_enrich_named_area(spark):
    levels = spark.createDataFrame(LEVELS, LEVEL_SCHEMA)
    facts = spark.createDataFrame(
        [("AT", "AT.Post", "007", "c1", "pop", 5.0), ("AT", "AT.Post", "007", "c1", "hh", 2.0),
         ("AT", "AT.Zip", "007", "c2", "pop", 9.0), ("BD", "BD.Reg", "1", "c3", "pop", 1.0)],
        "country string, layer string, area_id string, collection string, name string, value double")
    df = spark.createDataFrame([(1, "at", " 007"), (2, "AT", None), (3, "BD", "1"), (4, "AT", "8")],
                               "id int, country string, area string")
    got = sorted((r.id, r.layer, r.name, r.value) for r in
                 coverage.enrich_named_area(df, "country", "area", facts, levels).collect())
    assert got == [(1, "AT.Post", "hh", 2.0), (1, "AT.Post", "pop", 5.0)]
    fixed = coverage.enrich_named_area(df, "country", "area", facts, layer="BD.Reg").collect()
    assert [(r.id, r.value) for r in fixed] == [(3, 1.0)]


def test_select_collections(spark):
    cat = spark.createDataFrame([("a", "Household income"), ("b", "INCOME by age"), ("c", "Age"),
                                 ("a", "Household income")], "collection_id string, collection_long_description string")
    pick = lambda **kw: sorted(tuple(r) for r in coverage.select_collections(cat, **kw).collect())
    assert pick(collection_id="c", search="income") == [
        ("a", "Household income"), ("b", "INCOME by age"), ("c", "Age")]
    assert pick(search="^age") == [("c", "Age")]
    assert len(pick()) == 4
