"""Detection evaluation jobs over the boxes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import detections as det, masks
from skerry.tables import load


def overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """IoU of every prediction and truth box pair within an image."""
    return det.overlap_join(load(spark, data_dir, "boxes")).select(
        "image_id", "pred_id", "truth_id", "iou")


def match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy matching of predictions to same-class truth boxes at IoU 0.5."""
    return det.match_detections(load(spark, data_dir, "boxes"), 0.5)


def refine_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confident, non-background predictions after per-class suppression, top 100 per image."""
    return det.refine_detections(load(spark, data_dir, "boxes"), 0.7, 0.3, 100)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-image average precision at IoU 0.5."""
    boxes = load(spark, data_dir, "boxes")
    return det.average_precision(boxes, det.match_detections(boxes, 0.5))


def detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-image share of truth boxes found by some prediction at IoU 0.5, any class."""
    return det.detection_recall(load(spark, data_dir, "boxes"), 0.5)


def score_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of each image's predicted masks, at one overlap and over the usual range."""
    return masks.score_segmentation(load(spark, data_dir, "images"))


_PAIRS_SQL = """
p AS (SELECT * FROM boxes WHERE source = 'pred'),
t AS (SELECT * FROM boxes WHERE source = 'truth'),
pairs AS (
  SELECT p.image_id, p.box_id AS pred_id, t.box_id AS truth_id,
         greatest(least(p.y2, t.y2) - greatest(p.y1, t.y1), 0)
           * greatest(least(p.x2, t.x2) - greatest(p.x1, t.x1), 0) AS inter,
         greatest(p.y2 - p.y1, 0) * greatest(p.x2 - p.x1, 0)
           + greatest(t.y2 - t.y1, 0) * greatest(t.x2 - t.x1, 0) AS area_sum
  FROM p JOIN t ON p.image_id = t.image_id),
ious AS (SELECT image_id, pred_id, truth_id,
                CASE WHEN area_sum - inter > 0 THEN inter / (area_sum - inter) ELSE 0.0 END AS iou
         FROM pairs)"""

# Reference result of overlap_join.
OVERLAP_JOIN_SQL = f"WITH {_PAIRS_SQL}\nSELECT * FROM ious\n"

# Reference result of detection_recall.
DETECTION_RECALL_SQL = f"""
WITH {_PAIRS_SQL},
best AS (SELECT image_id, truth_id, max(iou) AS b FROM ious GROUP BY ALL),
n AS (SELECT image_id, count(*) AS n_truth FROM t GROUP BY image_id)
SELECT n.image_id, n.n_truth,
       coalesce((SELECT count(*) FROM best WHERE best.image_id = n.image_id AND b >= 0.5), 0)
         / n.n_truth AS recall
FROM n
"""
