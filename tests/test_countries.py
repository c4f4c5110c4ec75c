"""Country coverage and contact profiles over the regular and the dirty tables."""

import pytest

from skerry.plans import contacts, countries, people, places

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_countries_of_contacts(spark, small_dir):
    con = duck(small_dir)
    assert_same_rows(rows_of_spark(countries.resolve_country(spark, small_dir).select("contact_id", "isocode2")),
                     rows_of_duck(con, "SELECT contact_id, iso2 FROM contacts LEFT JOIN countries "
                                       "ON upper(trim(country)) = iso2"))
    catalog = rows_of_spark(countries.layer_catalog(spark, small_dir).select("country", "layer_id", "collection_id"))
    assert_same_rows(catalog, rows_of_duck(con, """
        WITH l AS (SELECT iso2, unnest(levels, recursive := true) FROM countries),
        c AS (SELECT iso2, unnest(collections, recursive := true) FROM countries)
        SELECT k.iso2, coalesce(l.layer, ''), c.collection_id FROM countries k LEFT JOIN l USING (iso2)
        LEFT JOIN c ON c.iso2 = l.iso2 AND c.hierarchy = l.hierarchy"""))
    facts = rows_of_spark(countries.enrich_named_area(spark, small_dir).select("country", "layer", "area_id", "name", "value"))
    assert_same_rows(facts, rows_of_duck(con, """
        WITH a AS (SELECT iso2, unnest(areas, recursive := true) FROM countries)
        SELECT iso2, layer, area_id, 'population', population FROM a
        UNION ALL SELECT iso2, layer, area_id, 'households', households FROM a WHERE households IS NOT NULL"""))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_contact_profile(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = people.contact_profile(spark, data_dir)
    assert found.columns == ["contact_id", "email_is_valid", "iso2", "geoid", "n_hits", "last_hit", "balance"]
    assert_same_rows(rows_of_spark(found.drop("email_is_valid", "geoid")),
                     rows_of_duck(duck(data_dir), people.CONTACT_PROFILE_SQL))
    valid = dict(contacts.validate_emails(spark, data_dir).select("contact_id", "email_is_valid").collect())
    home = {}
    for r in places.assign_area(spark, data_dir).collect():
        if r.geoid:
            home[r.contact_id] = min(r.geoid, home.get(r.contact_id, r.geoid))
    assert {r.contact_id: (r.email_is_valid, r.geoid) for r in found.collect()} == {
        i: (ok, home.get(i)) for i, ok in valid.items()}
