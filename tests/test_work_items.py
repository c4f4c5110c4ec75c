"""Work-tracker items: ASCII folding by kind, nested values as JSON, query date."""

import datetime as dt
import json

from skerry.sources.work_items import flatten_work_items, fold_text

T = dt.datetime(2025, 1, 1)
SCHEMA = "seed string, page_no int, source_kind string, payload string, fetched_at timestamp"


def test_fold_text():
    assert fold_text("Crème brûlée Ærø") == "Creme brulee r"
    assert fold_text(None) is None


def test_flatten_by_kind(spark):
    # Made-up tracker pages; the second story page is cut short.
    items = [{"id": 1, "name": "Café", "owner": {"näme": "Zoë"}}, {"id": 2, "extra": "ok"}]
    raw = json.dumps(items, ensure_ascii=True)  # escaped characters must fold too
    pages = spark.createDataFrame(
        [("s", 1, kind, raw, T) for kind in ("stories", "epics", "milestones")]
        + [("s", 2, "stories", "[{", T)], SCHEMA)
    when = dt.datetime(2025, 5, 1)
    stories = {r.id: r for r in flatten_work_items(pages, "stories", when).collect()}
    assert stories["1"].name == "Cafe" and json.loads(stories["1"].owner) == {"name": "Zoe"}
    assert stories["2"].extra == "ok" and stories["2"].query_date == when
    epics = {r.id: r for r in flatten_work_items(pages, "epics", when).collect()}
    assert epics["1"].name == "Cafe" and json.loads(epics["1"].owner) == {"näme": "Zoë"}
    milestones = {r.id: r for r in flatten_work_items(pages, "milestones", when).collect()}
    assert milestones["1"].name == "Café"
