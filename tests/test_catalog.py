"""Best title matches: nearest date within the window, popularity otherwise, misses reported."""

import datetime as dt

from skerry.operators.catalog import best_match


def test_best_match_rules(spark):
    d = dt.date
    rows = spark.createDataFrame(
        [(1, "a", d(2020, 1, 10)), (2, "a", d(2030, 1, 1)), (3, "a", None), (4, "b", d(2020, 1, 1)),
         (5, None, d(2020, 1, 1)), (6, "zzz", d(2020, 1, 1))], "id int, t string, day date")
    cands = spark.createDataFrame(
        [(10, "a", 1.0, d(2020, 1, 5)), (11, "a", 1.0, d(2020, 1, 15)), (12, "a", 9.0, d(2000, 1, 1)),
         (13, "b", 2.0, None), (14, "b", 2.0, d(1990, 1, 1))], "cid int, t string, pop double, day date")
    found, missing = best_match(rows, "t", cands, "t", "cid", "pop", "day", "day")
    got = {r.id: r.match_id for r in found.collect()}
    # Row 1: 10 and 11 are five days away, the earlier wins; rows 2 and 3 fall back to the most
    # popular; row 4 has no candidate day within two years, and 13 and 14 tie on popularity.
    assert got == {1: 10, 2: 12, 3: 12, 4: 13}
    assert [(r.title_queried, r.error) for r in missing.collect()] == [("zzz", "no matches")]
