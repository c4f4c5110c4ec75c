"""Segmentation quality against a version that unpacks every pixel."""

from fractions import Fraction

import numpy as np
import pytest

from skerry.operators import masks
from skerry.plans import vision

SHAPE = ("image_id long, height int, width int, pixels array<int>, masks array<struct<mask_id: int, "
         "source: string, class_id: int, score: double, runs: array<int>>>")


def _pixels(runs, size):
    out, at, on = np.zeros(size, bool), 0, False
    for n in runs or []:
        out[at:at + n] = on
        at, on = at + n, not on
    return out


def _runs(pixels):
    edges = np.flatnonzero(np.diff(np.concatenate([[False], pixels]))).tolist()
    return np.diff([0, *edges, len(pixels)]).tolist()


def _precision(image, percent):
    """Average precision by its definition: every prediction is a step."""
    size = image["height"] * image["width"]
    of = lambda s: [(m["mask_id"], m["class_id"], m["score"], _pixels(m["runs"], size))
                    for m in image["masks"] or [] if m["source"] == s]
    truth, preds = of("truth"), of("pred")
    preds.sort(key=lambda p: (p[2] is None, -(p[2] or 0), p[0]))
    free, steps, found = {t[0]: t for t in truth}, [], 0
    for n, (_, kind, _, pixels) in enumerate(preds, 1):
        best = (Fraction(0), 0)
        for i, (_, other, _, true) in free.items():
            if other == kind and (union := int((pixels | true).sum())):
                best = max(best, (Fraction(int((pixels & true).sum()), union), -i))
        hit = best[0] >= Fraction(percent, 100)
        if hit:
            del free[-best[1]]
            found += 1
        steps.append((hit, found / n))
    return sum(max(p for _, p in steps[i:]) for i, (hit, _) in enumerate(steps) if hit) / len(truth)


def _check(rows, got):
    want = {r["image_id"]: r for r in rows if any(m["source"] == "truth" for m in r["masks"] or [])}
    assert {r.image_id for r in got} == set(want) and len(got) == len(want)
    for r in got:
        image = want[r.image_id]
        assert (r.n_truth, r.n_pred) == tuple(sum(m["source"] == s for m in image["masks"]) for s in ("truth", "pred"))
        every = [_precision(image, t) for t in masks.THRESHOLDS]
        assert (r.ap50, r.ap_range) == pytest.approx((every[0], np.mean(every)), abs=1e-12)


def test_random_masks(spark):
    draw, rows = np.random.default_rng(7), []
    for i in range(40):
        high, wide = int(draw.integers(1, 12)), int(draw.integers(1, 12))
        found = []
        for k in range(draw.integers(0, 14)):
            shape = np.zeros((high, wide), bool)
            y, x = draw.integers(0, high), draw.integers(0, wide)
            shape[y:y + draw.integers(0, 8), x:x + draw.integers(1, 9)] = True  # some masks are empty
            shape ^= draw.random((high, wide)) < 0.05
            found.append({"mask_id": k, "source": ["pred", "truth"][k % 2], "class_id": int(draw.integers(1, 3)),
                          "score": None if k % 2 or k == 4 else float(draw.integers(1, 4)) / 4,
                          "runs": _runs(shape.ravel())})
        rows.append({"image_id": i, "height": high, "width": wide, "pixels": None, "masks": found})
    rows.append({"image_id": 90, "height": 2, "width": 2, "pixels": None, "masks": None})
    rows.append({"image_id": 91, "height": 2, "width": 2, "pixels": None, "masks": [
        {"mask_id": 0, "source": "truth", "class_id": 1, "score": None, "runs": None}]})
    table = spark.createDataFrame(rows, SHAPE)
    _check(rows, masks.score_segmentation(table).collect())
    assert masks.score_segmentation(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_score_segmentation(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{data_dir}/images.parquet").drop("pixels").collect()]
    _check(rows, vision.score_segmentation(spark, data_dir).collect())
