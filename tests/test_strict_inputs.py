"""Inputs at the edges: made-up rows with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skerry.functions.json import is_json, is_json_array
from skerry.operators import compare, enrich, privacy, quality
from skerry.sources import landed


def test_json_must_be_one_whole_value(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '["a"]', '["a"] junk', "['a']", "", "1, 2", None, " [1]",
             '{"a": 1, "a": 2}', "\r\n\t[2]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        is_json(F.col("t")), is_json_array(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, False, True, False, False, False, False, False, True, True, True]
    assert [r[1] for r in rows] == [False, False, True, False, False, False, False, False, True, False, True]


def test_pages_may_repeat_a_key(spark):
    page = '{"records": [{"id": "r1", "fields": {"a": "x", "a": "y"}}, {"id": "r2"}]}'
    pages = spark.createDataFrame([("s", 1, "records", page, dt.datetime(2025, 1, 1))],
                                  "seed string, page_no int, source_kind string, payload string, fetched_at timestamp")
    kept = landed.usable_pages(pages, "records")
    rows = landed.unwrap_records(kept, StructType([StructField("a", StringType())])).collect()
    assert [(r.record_id, r.a) for r in rows] == [("r1", "y"), ("r2", None)]


def test_email_may_stand_between_tabs_and_line_ends(spark):
    df = spark.createDataFrame([("\ta@b.org\r\n",), ("a @b.org",)], "email string")
    assert [r.email_is_valid for r in quality.validate_emails(df, "email").collect()] == [True, False]


def _words(spark, **options):
    entries = spark.createDataFrame([(i, w) for i, w in enumerate(["ash", "elm", "oak"])], "i int, w string")
    return privacy.build_dictionary(entries, "i", F.col("w"), **options)


def test_a_dictionary_held_as_a_table_gives_the_same_pseudonyms(spark):
    df = spark.createDataFrame([("ann@x.org",), ("bo@y.org",), ("none",), (None,)], "email string")
    one = privacy.pseudonymize_email(df, "email", _words(spark), out="p").collect()
    two = privacy.pseudonymize_email(df, "email", _words(spark, literal_limit=0), out="p").collect()
    assert sorted(one, key=str) == sorted(two, key=str)


def test_text_after_an_array_is_no_array(spark):
    texts = ['["a"] junk', "['a']", '\n["a", " ", "b"]', '["a", "b"]', "[]", None]
    df = spark.createDataFrame([(t,) for t in [*texts, texts[3]]], "aliases string")
    for words in (_words(spark), _words(spark, literal_limit=0)):
        got = [(r.aliases, r.p) for r in privacy.pseudonymize_array(df, "aliases", words, out="p").collect()]
        found = dict(got)
        assert len(got) == 7 and [found[t] for t in texts[:2]] == ["??", "??"]
        assert found[texts[2]] == found[texts[3]] and len(json.loads(found[texts[2]])) == 2
        assert (found["[]"], found[None]) == ("[]", None)


def test_addresses_in_other_scripts_differ(spark):
    df = spark.createDataFrame([("東京都港区",), ("大阪市北区",)], "a string")
    assert df.select(enrich.normalise_text(F.col("a"))).distinct().count() == 2


def test_comparison_keeps_unmatched_null_and_repeated_keys(spark):
    left = spark.createDataFrame([(1, 1.0), (1, 2.0), (None, 3.0), (4, 4.0)], "k int, v double")
    right = spark.createDataFrame([(1, 1.0), (None, 3.0), (5, 5.0)], "k int, v double")
    out = compare.compare_datasets(left, right, ["k"])
    rows = sorted((str(r.k), r.v_x or 0, r.v_y or 0, r.isok_summary) for r in out.collect())
    assert rows == [
        ("1", 1.0, 1.0, True), ("1", 2.0, 1.0, False), ("4", 4.0, 0, False),
        ("5", 0, 5.0, False), ("None", 3.0, 3.0, True)]
    assert "FullOuter" not in out._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_an_explicit_null_is_kept_as_text(spark):
    pages = spark.createDataFrame([("s", '{"users": [{"id": null}]}')], "seed string, payload string")
    row = landed.flatten_objects(pages, "users", ["id", "email"]).first()
    assert (row["id"], row["email"]) == ("null", None)
