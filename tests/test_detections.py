"""Greedy detection steps against plain-Python brute force over the boxes tables."""

import os

import pytest

from skerry.plans import vision

from conftest import data_root


def _iou(a, b):
    ih = max(min(a["y2"], b["y2"]) - max(a["y1"], b["y1"]), 0)
    iw = max(min(a["x2"], b["x2"]) - max(a["x1"], b["x1"]), 0)
    inter = ih * iw
    def area(r):
        return max(r["y2"] - r["y1"], 0) * max(r["x2"] - r["x1"], 0)
    union = area(a) + area(b) - inter
    return inter / union if union > 0 else 0.0


def _boxes(folder):
    import duckdb
    path = os.path.join(data_root(), folder, "boxes.parquet")
    cols = ["image_id", "box_id", "source", "class_id", "score", "y1", "x1", "y2", "x2"]
    rows = duckdb.sql(f"SELECT {', '.join(cols)} FROM '{path}'").fetchall()
    images = {}
    for r in rows:
        images.setdefault(r[0], []).append(dict(zip(cols, r)))
    return images


def order_key(b):
    # Predictions by score descending with missing scores last, then box id.
    return (b["score"] is None, -(b["score"] or 0.0), b["box_id"])


def brute_match(images):
    out = {}
    for img, bs in images.items():
        preds = sorted([b for b in bs if b["source"] == "pred"], key=order_key)
        truths = [b for b in bs if b["source"] == "truth"]
        taken = set()
        for p in preds:
            best = None
            for t in sorted(truths, key=lambda t: t["box_id"]):
                if t["class_id"] != p["class_id"] or t["box_id"] in taken:
                    continue
                v = _iou(p, t)
                if v >= 0.5 and (best is None or v > best[1]):
                    best = (t["box_id"], v)
            if best:
                taken.add(best[0])
            out[(img, p["box_id"])] = best
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_and_average_precision(spark, folder):
    images = _boxes(folder)
    want = brute_match(images)
    got = {(r.image_id, r.pred_id): (None if r.truth_id is None else (r.truth_id, r.iou))
           for r in vision.match_detections(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g is None) == (w is None), key
        if w:
            assert g[0] == w[0] and abs(g[1] - w[1]) < 1e-9
    ap = {r.image_id: r.ap for r in vision.average_precision(spark, os.path.join(data_root(), folder)).collect()}
    for img, bs in images.items():
        n_truth = sum(1 for b in bs if b["source"] == "truth")
        if not n_truth:
            assert img not in ap
            continue
        preds = sorted([b for b in bs if b["source"] == "pred"], key=order_key)
        hits = [want[(img, p["box_id"])] is not None for p in preds]
        precs, tp = [], 0
        for k, h in enumerate(hits, start=1):
            tp += h
            precs.append(tp / k)
        total = sum(max(precs[k:]) / n_truth for k, h in enumerate(hits) if h)
        assert abs(ap[img] - total) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refine_detections(spark, folder):
    images = _boxes(folder)
    want = set()
    for img, bs in images.items():
        cands = sorted([b for b in bs if b["source"] == "pred" and b["class_id"] != 0
                        and b["score"] is not None and b["score"] >= 0.7],
                       key=order_key)
        kept = []
        for b in cands:
            if any(k["class_id"] == b["class_id"] and _iou(k, b) > 0.3 for k in kept):
                continue
            kept.append(b)
        want |= {(img, b["box_id"]) for b in kept[:100]}
    got = {(r.image_id, r.box_id) for r in vision.refine_detections(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


def test_suppression_over_batches_of_any_size(spark):
    # Made-up boxes: crowded groups, a null image, equal scores, repeated rows, missing and empty boxes.
    import random
    from skerry.operators.detections import refine_detections
    rnd, nan = random.Random(3), float("nan")
    rows = []
    for img, n in [(None, 30), (2**60 + 1, 150), (2**60 + 2, 5), (3, 1), (4, 40)]:
        for box in range(n):
            y, x = rnd.uniform(0, 60), rnd.uniform(0, 60)
            rows.append((img, box, "pred", rnd.choice([0, 1, 1, 1, 2]), rnd.choice([0.5, 0.7, 0.8, 0.9, None]),
                         y, x, y + rnd.uniform(-1, 30), x + rnd.uniform(-1, 30)))
    rows += [(4, 50, "pred", 1, 0.95, nan, 0.0, 60.0, 60.0), (4, 51, "pred", 1, 0.95, None, 0.0, 60.0, 60.0),
             (5, 1, "pred", 1, nan, 0.0, 0.0, 9.0, 9.0), (5, 2, "pred", 1, 0.9, 0.0, 0.0, 9.0, 9.0),
             (6, None, "pred", 1, 0.9, 0.0, 0.0, 9.0, 9.0), (6, 2, "pred", 1, 0.9, 0.0, 0.0, 9.0, 9.0),
             (7, 1, "pred", 1, 0.9, 5.0, 5.0, 5.0, 5.0), (7, 1, "pred", 1, 0.9, 5.0, 5.0, 5.0, 5.0)]
    rows += rows[:20]
    names = ["image_id", "box_id", "source", "class_id", "score", "y1", "x1", "y2", "x2"]
    want = []
    for img in {r[0] for r in rows}:
        boxes = [dict(zip(names, r)) for r in rows if r[0] == img and r[3] != 0 and r[4] is not None and not r[4] < 0.7]
        kept = []
        for b in sorted(boxes, key=lambda b: (b["score"] != b["score"], -b["score"], b["box_id"] is None, b["box_id"])):
            whole = lambda r: all(r[c] is not None and r[c] == r[c] for c in names[5:])
            if not any(k["class_id"] == b["class_id"] and whole(k) and whole(b) and _iou(k, b) > 0.3 for k in kept):
                kept.append(b)
        want += [(img, b["box_id"], b["class_id"], str(b["score"])) for b in kept]
    table = spark.createDataFrame(rows, "image_id long, box_id int, source string, class_id int, score double, "
                                        "y1 double, x1 double, y2 double, x2 double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for n in (10000, 7, 1):
            spark.conf.set(size, n)
            got = [(r.image_id, r.box_id, r.class_id, str(r.score)) for r in refine_detections(table, k=1000).collect()]
            assert sorted(got, key=str) == sorted(want, key=str)
    finally:
        spark.conf.set(size, before)


def test_suppression_reads_many_groups_at_once(spark, small_dir):
    plan = vision.refine_detections(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and plan.count("Exchange") == 2


def _grid_boxes(runs, instances, height=40, width=48):
    """Brute force: paint each mask on a pixel grid and read its box off the grid."""
    import numpy as np
    out = {}
    for key in instances:
        m = np.zeros((height, width), dtype=bool)
        for (img, box, y, x1, x2) in runs:
            if (img, box) == key and x2 > x1:
                m[y, x1:x2] = True
        cols, rows = np.where(m.any(axis=0))[0], np.where(m.any(axis=1))[0]
        if cols.size:
            out[key] = (int(rows[0]), int(cols[0]), int(rows[-1]) + 1, int(cols[-1]) + 1)
        else:
            out[key] = (0, 0, 0, 0)
    return out


def test_mask_boxes_against_pixel_grid(spark):
    from skerry.operators.detections import mask_boxes
    import random
    rnd = random.Random(7)
    instances = [(i, b) for i in range(1, 4) for b in range(1, 6)]
    runs = []
    for img, box in instances:
        if (img, box) == (2, 3):
            continue  # an instance with no pixels at all
        for _ in range(rnd.randint(1, 6)):
            y, x1 = rnd.randint(0, 38), rnd.randint(0, 38)
            runs.append((img, box, y, x1, x1 + rnd.randint(-1, 5)))  # some runs are empty
    runs.append((1, 1, 5, 7, 7))
    runs += runs[:3]  # repeated runs
    got = mask_boxes(
        spark.createDataFrame(instances + [(1, 1)], "image_id long, box_id int"),
        spark.createDataFrame(runs, "image_id long, box_id int, y int, x1 int, x2 int"))
    rows = {(r.image_id, r.box_id): (r.y1, r.x1, r.y2, r.x2) for r in got.collect()}
    assert got.count() == len(instances)
    assert rows == _grid_boxes(runs, instances)
