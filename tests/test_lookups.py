"""Cached service lookups and daily backfills, against plain-Python expectations."""

import datetime as dt
import json

import pytest

from skerry.operators.lookups import backfill_daily, lookup_enrich


def test_lookup_enrich_uses_cache_and_passes_blanks(spark):
    # Services are defined inside the tests so that tasks receive them by value.
    def square_service(params):
        # A made-up service: answers for numbers, fails for the key "boom".
        if params["k"] == "boom":
            raise RuntimeError("service failed")
        return json.dumps({"sq": int(params["k"]) ** 2})

    rows = [(1, "2"), (2, "3"), (3, "3"), (4, None), (5, "  "), (6, "boom"), (7, "4")]
    df = spark.createDataFrame(rows, "id int, k string")
    cache = spark.createDataFrame([("4", '{"sq": 16}', dt.datetime(2024, 1, 1))],
                                  "k string, data string, fetched_at timestamp")
    enriched, new_cache, calls = lookup_enrich(df, ["k"], square_service, cache)
    assert sorted(r.k for r in calls.collect()) == ["2", "3", "boom"]  # each missing key once
    assert sorted((r.k, r.data) for r in new_cache.collect()) == [
        ("2", '{"sq": 4}'), ("3", '{"sq": 9}')]
    got = {r.id: (r.params, r.data, r.error is not None) for r in enriched.collect()}
    assert got == {1: ('{"k":"2"}', '{"sq": 4}', False), 2: ('{"k":"3"}', '{"sq": 9}', False),
                   3: ('{"k":"3"}', '{"sq": 9}', False), 4: (None, None, False),
                   5: (None, None, False), 6: ('{"k":"boom"}', None, True),
                   7: ('{"k":"4"}', '{"sq": 16}', False)}


def test_backfill_budget_cache_and_today(spark):
    def day_service(params):
        # A made-up daily service; entity "x" has no data.
        if params["e"] == "x":
            raise LookupError("no data")
        return f'{params["e"]}@{params["day"]}'

    ents = spark.createDataFrame([("a",), ("b",), ("a",), ("x",)], "e string")
    start = dt.date(2025, 1, 1)
    end = dt.date(2025, 1, 4)
    with pytest.raises(ValueError):
        backfill_daily(ents, ["e"], end, start, day_service)
    days, cache = backfill_daily(ents, ["e"], start, end, day_service, budget=5)
    status = {(r.e, r.day): r.status for r in days.collect()}
    assert len(status) == 12
    # Earliest days first, then entity: Jan 1 (a, b, x) and Jan 2 (a, b) are fetched.
    fetched = {k for k, s in status.items() if s in ("fetched", "failed")}
    assert fetched == {("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 1)),
                       ("x", dt.date(2025, 1, 1)), ("a", dt.date(2025, 1, 2)),
                       ("b", dt.date(2025, 1, 2))}
    assert sum(s == "over_budget" for s in status.values()) == 7
    assert cache.count() == 4  # the failed call is not cached
    again, more = backfill_daily(ents, ["e"], start, end, day_service, cache)
    final = {(r.e, r.day): (r.status, r.data) for r in again.collect()}
    assert sum(s == "cached" for s, _ in final.values()) == 4
    assert all(d == f"{e}@{day}" for (e, day), (s, d) in final.items() if e != "x")
    today = dt.date.today()
    _, recent = backfill_daily(ents, ["e"], today - dt.timedelta(days=1), today, day_service)
    assert {r.day for r in recent.collect()} == {today - dt.timedelta(days=1)}
