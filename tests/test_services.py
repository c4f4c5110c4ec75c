"""Batch pushes, batch scoring and paged landing against made-up in-test services."""

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from pyspark import TaskContext

from skerry.operators import services


def _folder_target():
    # A made-up target, defined here so that tasks receive it by value.
    class Target:
        def __init__(self, root):
            self.root = root

        def exists(self):
            return os.path.exists(os.path.join(self.root, "columns.json"))

        def recreate(self, columns):
            with open(os.path.join(self.root, "columns.json"), "w") as fh:
                json.dump(columns, fh)

        def send(self, rows):
            with open(os.path.join(self.root, f"b-{uuid.uuid4().hex}.json"), "w") as fh:
                json.dump(rows, fh)

        def batches(self):
            out = []
            for name in os.listdir(self.root):
                if name.startswith("b-"):
                    with open(os.path.join(self.root, name)) as fh:
                        out.append(json.load(fh))
            return out

    return Target(tempfile.mkdtemp(prefix="skerry-target-"))


def test_push_rows_batches_and_types(spark):
    rows = [(i, f"n{i}" if i % 4 else None, i * 0.5, i % 2 == 0, dt.datetime(2025, 1, 1, 0, 0, i % 60))
            for i in range(23)]
    df = spark.createDataFrame(rows, "id int, name string, v double, ok boolean, t timestamp").repartition(2)
    target = _folder_target()
    with pytest.raises(RuntimeError):
        services.push_rows(df, target, 5, "append")
    log = services.push_rows(df, target, 5, "overwrite").collect()
    with open(os.path.join(target.root, "columns.json")) as fh:
        assert [c["dataType"] for c in json.load(fh)] == ["Int64", "String", "Double", "Boolean", "DateTime"]
    batches = target.batches()
    assert all(len(b) <= 5 for b in batches) and sum(len(b) for b in batches) == 23
    assert sum(r.rows for r in log) == 23 and all(r.error is None for r in log)
    got = sorted((r["id"], r["name"], r["t"]) for b in batches for r in b)
    assert got == sorted((i, n, t.strftime("%Y-%m-%dT%H:%M:%S.000000")) for i, n, _, _, t in rows)


def test_append_and_copy(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 3, 1, 12, 0))], "id int, t timestamp")
    target = _folder_target()
    target.recreate([])
    copy, log = services.append_and_copy(df, target, 50)
    assert [tuple(r) for r in copy.collect()] == [(1, dt.datetime(2025, 3, 1, 12, 0))]
    assert target.batches() == [[{"id": 1, "t": "2025-03-01T12:00:00.000000"}]]


def test_score_batches_expands_classes(spark):
    def scorer(rows):
        # A made-up scorer: class "big" for x > 2, and a failure for a batch holding x = 99.
        if any(r["x"] == 99 for r in rows):
            raise ValueError("bad batch")
        return [{"prediction": "big" if r["x"] > 2 else "small",
                 "probabilities": {"big": 0.9 if r["x"] > 2 else 0.1,
                                   "small": 0.1 if r["x"] > 2 else 0.9}} for r in rows]

    df = spark.createDataFrame([(i, float(i)) for i in range(1, 6)] + [(6, 99.0)], "id int, x double")
    out = {r.id: r for r in services.score_batches(df.coalesce(1), scorer, ["x"], 5).collect()}
    assert out[1].prediction == "small" and out[1].proba_small == 0.9
    assert out[4].prediction == "big" and out[4].proba_big == 0.9
    assert out[6].prediction is None and "bad batch" in out[6].error
    assert len(out) == 6


def test_read_paged_styles(spark):
    def numbered(seed, state):
        # A made-up feed: seed "a" has two full pages, "b" none.
        page = state or 1
        n = {"a": 2, "b": 0}[seed]
        return json.dumps({"items": [page] if page <= n else []})

    def cursor(seed, state):
        # A made-up cursor feed counting down from 3 to 0.
        c = 3 if state is None else state - 1
        return json.dumps({"next_cursor": c})

    seeds = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "seed string")
    pages = sorted((r.seed, r.page_no) for r in services.read_paged(seeds, numbered).collect())
    assert pages == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    cur = services.read_paged(seeds.where("seed = 'b'"), cursor, "cursor").collect()
    assert sorted(r.page_no for r in cur) == [1, 2, 3, 4]


def test_short_feeds_are_fetched_by_many_tasks(spark):
    def fetch(seed, state):  # a made-up service with one page for each feed
        return json.dumps({"task": TaskContext.get().partitionId()})

    pages = services.read_paged(spark.range(200).selectExpr("'s' || id AS seed"), fetch)
    assert pages.count() == 200 and pages.select("payload").distinct().count() >= 4
