"""Object-detection tables: overlaps, greedy matching and suppression, and quality metrics.

Boxes are rows ``(image_id, box_id, source, class_id, score, y1, x1, y2, x2)``. Pairwise work
is an equi-join on the image (and class where it matters), so it scales with the number of
images. The two greedy steps — matching predictions to truth and suppressing overlapping
predictions — depend on earlier decisions within an image, so they run in Python over already
filtered candidates: matching per image in ``applyInPandas``, suppression over batches of many
sorted groups. Images are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOX_COLS = ["y1", "x1", "y2", "x2"]


def box_area(p: str = "") -> Column:
    """max(0, y2 - y1) * max(0, x2 - x1) of the box whose columns carry prefix ``p``."""
    return (F.greatest(F.col(f"{p}y2") - F.col(f"{p}y1"), F.lit(0.0))
            * F.greatest(F.col(f"{p}x2") - F.col(f"{p}x1"), F.lit(0.0)))


def iou(a: str, b: str) -> Column:
    """Intersection over union of two boxes (column prefixes ``a`` and ``b``); 0 when the union
    is 0."""
    ih = F.greatest(F.least(F.col(f"{a}y2"), F.col(f"{b}y2")) - F.greatest(F.col(f"{a}y1"), F.col(f"{b}y1")), F.lit(0.0))
    iw = F.greatest(F.least(F.col(f"{a}x2"), F.col(f"{b}x2")) - F.greatest(F.col(f"{a}x1"), F.col(f"{b}x1")), F.lit(0.0))
    inter = ih * iw
    union = box_area(a) + box_area(b) - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def _side(boxes: DataFrame, source: str, prefix: str) -> DataFrame:
    cols = [F.col("image_id")] + [F.col(c).alias(prefix + c) for c in
                                  ["box_id", "class_id", "score", *BOX_COLS]]
    return boxes.where(F.col("source") == source).select(*cols)


def overlap_join(boxes: DataFrame, same_class: bool = False) -> DataFrame:
    """IoU of every (prediction, truth) pair of the same image (and class if asked).

    Returns ``image_id, pred_id, truth_id, iou`` plus the pair's classes and the prediction
    score, for later steps.
    """
    p, t = _side(boxes, "pred", "p_"), _side(boxes, "truth", "t_")
    keys = ["image_id"]
    if same_class:
        t = t.withColumn("p_class_id", F.col("t_class_id"))
        keys.append("p_class_id")
    pairs = p.join(t, keys, "inner")
    return pairs.select("image_id", F.col("p_box_id").alias("pred_id"),
                        F.col("t_box_id").alias("truth_id"), iou("p_", "t_").alias("iou"),
                        "p_class_id", "t_class_id", "p_score")


def _greedy_match(pdf: pd.DataFrame) -> pd.DataFrame:
    """Within one image: predictions in (score desc, id asc) order each take the unmatched
    candidate truth with the highest IoU (ties by truth id)."""
    pdf = pdf.sort_values(["p_score", "pred_id", "iou", "truth_id"],
                          ascending=[False, True, False, True], kind="mergesort")
    taken: set = set()
    out_pred, out_truth, out_iou = [], [], []
    done: set = set()
    for pred, truth, value in zip(pdf["pred_id"].to_numpy(), pdf["truth_id"].to_numpy(),
                                  pdf["iou"].to_numpy()):
        if pred in done or truth in taken:
            continue
        taken.add(truth)
        done.add(pred)
        out_pred.append(pred)
        out_truth.append(truth)
        out_iou.append(value)
    return pd.DataFrame({"image_id": np.full(len(out_pred), pdf["image_id"].iloc[0], dtype="int64"),
                         "pred_id": np.asarray(out_pred, dtype="int32"),
                         "truth_id": np.asarray(out_truth, dtype="int32"),
                         "iou": np.asarray(out_iou, dtype="float64")})


def match_detections(boxes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per prediction with ``truth_id`` and ``iou`` of its greedy match (null when
    unmatched). Only same-class pairs at or above ``threshold`` reach the per-image step."""
    cands = (overlap_join(boxes, same_class=True).where(F.col("iou") >= threshold)
             .select("image_id", "pred_id", "truth_id", "iou", "p_score"))
    matched = cands.groupBy("image_id").applyInPandas(
        _greedy_match, "image_id long, pred_id int, truth_id int, iou double")
    preds = boxes.where(F.col("source") == "pred").select(
        "image_id", F.col("box_id").alias("pred_id"))
    return preds.join(matched, ["image_id", "pred_id"], "left").select(
        "image_id", "pred_id", "truth_id", "iou")


def _unsuppressed(rows: pa.RecordBatch, group: np.ndarray, threshold: float) -> np.ndarray:
    """Positions of the boxes that no kept box before them in their group overlaps by more than ``threshold``."""
    y1, x1, y2, x2 = (rows[c].to_numpy(zero_copy_only=False) for c in BOX_COLS)
    area = np.maximum(y2 - y1, 0) * np.maximum(x2 - x1, 0)
    kept = np.zeros(len(group), bool)
    left = np.arange(len(group))
    while len(left):
        # The best box left in each group is kept; then it and all that it overlaps are done.
        first = np.flatnonzero(np.diff(group[left], prepend=-1))
        kept[left[first]] = True
        best = np.repeat(left[first], np.diff(first, append=len(left)))
        ih = np.maximum(np.minimum(y2[left], y2[best]) - np.maximum(y1[left], y1[best]), 0)
        iw = np.maximum(np.minimum(x2[left], x2[best]) - np.maximum(x1[left], x1[best]), 0)
        inter = ih * iw
        union = area[left] + area[best] - inter
        ious = np.where(union > 0, inter / np.where(union > 0, union, 1), 0.0)
        left = left[(left != best) & ~(ious > threshold)]
    return np.flatnonzero(kept)


def _nms(threshold: float):
    """Suppression over boxes sorted by image and class, the best first.

    A batch holds many small groups or a part of a large one. The kept boxes of its last group go
    before the next batch, where that group may go on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.concat_batches([held, batch]) if held else batch
            image = rows["image_id"].dictionary_encode("encode").indices.to_numpy()  # a null is an id, too
            begins = (np.diff(image, prepend=-1) != 0) | (np.diff(rows["class_id"].to_numpy(), prepend=0) != 0)
            group = np.cumsum(begins)
            kept = _unsuppressed(rows, group, threshold)
            new = kept[len(held):] if held else kept
            yield rows.take(pa.array(new)).select(["image_id", "box_id", "class_id", "score"])
            held = rows.take(pa.array(kept[group[kept] == group[-1:]]))
    return run


def refine_detections(boxes: DataFrame, min_conf: float = 0.7, iou_threshold: float = 0.3,
                      k: int = 100) -> DataFrame:
    """Drop background (class 0) and scores below ``min_conf``; per image and class keep a box
    unless it overlaps an already kept box by more than ``iou_threshold``; then keep the first
    ``k`` per image in (score desc, box id) order."""
    preds = boxes.where((F.col("source") == "pred") & (F.col("class_id") != 0)
                        & (F.col("score") >= min_conf)).select(
        "image_id", "box_id", "class_id", "score", *BOX_COLS)
    groups = preds.repartition("image_id", "class_id").sortWithinPartitions(
        "image_id", "class_id", -F.col("score"), F.col("box_id").asc_nulls_last())
    kept = groups.mapInArrow(_nms(iou_threshold), "image_id long, box_id int, class_id int, score double")
    w = Window.partitionBy("image_id").orderBy(F.col("score").desc(), F.col("box_id").asc())
    return kept.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")


def average_precision(boxes: DataFrame, matches: DataFrame) -> DataFrame:
    """Per image with truth: area under the precision envelope of predictions taken in
    (score desc, id) order. Images without predictions score 0."""
    truth = boxes.where(F.col("source") == "truth").groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_truth"))
    preds = boxes.where(F.col("source") == "pred").select(
        "image_id", F.col("box_id").alias("pred_id"), "score")
    steps = preds.join(matches.select("image_id", "pred_id", "truth_id"), ["image_id", "pred_id"], "left")
    order = Window.partitionBy("image_id").orderBy(F.col("score").desc(), F.col("pred_id").asc())
    steps = (steps.withColumn("__hit", F.col("truth_id").isNotNull().cast("int"))
             .withColumn("__k", F.row_number().over(order))
             .withColumn("__tp", F.sum("__hit").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("__prec", F.col("__tp") / F.col("__k")))
    back = Window.partitionBy("image_id").orderBy(F.col("__k").desc())
    steps = steps.withColumn("__env", F.max("__prec").over(
        back.rowsBetween(Window.unboundedPreceding, 0)))
    per_image = steps.groupBy("image_id").agg(
        F.sum(F.when(F.col("__hit") == 1, F.col("__env")).otherwise(0.0)).alias("__area"))
    return truth.join(per_image, "image_id", "left").select(
        "image_id", (F.coalesce(F.col("__area"), F.lit(0.0)) / F.col("n_truth")).alias("ap"))


def detection_recall(boxes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per image with truth: share of truth boxes whose best IoU with any prediction of the
    image (any class) is at or above ``threshold``."""
    best = overlap_join(boxes).groupBy("image_id", "truth_id").agg(F.max("iou").alias("best"))
    found = best.where(F.col("best") >= threshold).groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_found"))
    truth = boxes.where(F.col("source") == "truth").groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_truth"))
    return truth.join(found, "image_id", "left").select(
        "image_id", "n_truth",
        (F.coalesce(F.col("n_found"), F.lit(0)) / F.col("n_truth")).alias("recall"))


def mask_boxes(instances: DataFrame, runs: DataFrame) -> DataFrame:
    """Tight bounding box of each instance mask, with the far edges exclusive.

    A mask is stored as pixel runs ``(image_id, box_id, y, x1, x2)``: row ``y`` is set from
    column ``x1`` up to but excluding ``x2``. The box is ``(min y, min x1, max y + 1,
    max x2)`` over the non-empty runs; an instance in ``instances`` (``image_id, box_id``)
    without any set pixel gets ``(0, 0, 0, 0)``. The runs are aggregated per instance with a
    map-side partial aggregate, so no instance's pixels ever gather in one task.
    """
    tight = (runs.where(F.col("x2") > F.col("x1"))
             .groupBy("image_id", "box_id")
             .agg(F.min("y").alias("y1"), F.min("x1").alias("x1"),
                  (F.max("y") + 1).alias("y2"), F.max("x2").alias("x2")))
    keys = instances.select("image_id", "box_id").dropDuplicates()
    return keys.join(tight, ["image_id", "box_id"], "left").select(
        "image_id", "box_id",
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in BOX_COLS])
