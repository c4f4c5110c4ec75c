"""Instance masks as run lengths: overlaps and segmentation quality, without unpacking pixels.

``runs`` tells a mask's pixels row by row, off and on by turns, off first. The pixels that are on form
spans; two masks of an image share what their spans share, and spans can only meet in the same row
of pixels, so the overlap of all masks is one equi-join on image, class and row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.session import ship_library

#: Overlaps that a match must reach, in percent: the usual range.
THRESHOLDS = tuple(range(50, 100, 5))


def mask_spans(runs: pd.Series, width: pd.Series) -> pd.Series:
    """The pixels of a mask that are on, as (row, first column, column after the last)."""
    found = []
    for run, wide in zip(runs, width, strict=True):
        edges = np.concatenate([[0], np.cumsum(np.asarray([] if run is None else run, np.int64))])
        start, end = edges[1:-1:2], edges[2::2]
        start, end = start[end > start], end[end > start]
        rows = (end - 1) // wide - start // wide + 1  # a run may go on in the next rows
        which = np.repeat(np.arange(len(start)), rows)
        row = start[which] // wide + np.arange(len(which)) - np.repeat(np.cumsum(rows) - rows, rows)
        first = np.maximum(start[which], row * wide) - row * wide
        after = np.minimum(end[which], (row + 1) * wide) - row * wide
        found.append([{"row": r, "start": a, "end": b}
                      for r, a, b in zip(row.tolist(), first.tolist(), after.tolist(), strict=True)])
    return pd.Series(found, dtype=object)


def mask_table(images: DataFrame) -> DataFrame:
    """One row per mask of ``images`` (image_id, width, masks), with its number of pixels."""
    on = F.filter("mask.runs", lambda _, i: i % 2 == 1)
    return images.select("image_id", "width", F.explode("masks").alias("mask")).select(
        "image_id", "width", "mask.*",
        F.coalesce(F.aggregate(on, F.lit(0).cast("long"), lambda a, n: a + n), F.lit(0)).alias("pixels"))


def mask_overlaps(masks: DataFrame) -> DataFrame:
    """Shared and united pixels of each predicted and true mask of an image that have a class in common.

    Returns image_id, pred_id, truth_id, shared and united. Pairs that share no pixel are left out.
    """
    ship_library(masks.sparkSession)
    split = F.pandas_udf(mask_spans, "array<struct<row: int, start: int, end: int>>")
    spans = masks.where("width > 0").select(
        "image_id", "class_id", "source", "mask_id", "pixels",
        F.explode(split("runs", "width")).alias("span")).select("*", "span.*").drop("span")
    side = lambda source, name: spans.where(F.col("source") == source).select(
        "image_id", "class_id", "row", F.col("mask_id").alias(f"{name}_id"), F.col("pixels").alias(f"{name}_pixels"),
        F.col("start").alias(f"{name}_start"), F.col("end").alias(f"{name}_end"))
    common = (F.least("pred_end", "truth_end") - F.greatest("pred_start", "truth_start")).cast("long")
    pairs = side("pred", "pred").join(side("truth", "truth"), ["image_id", "class_id", "row"]).where(common > 0)
    return pairs.groupBy("image_id", "pred_id", "truth_id").agg(
        F.sum(common).alias("shared"), F.first(F.col("pred_pixels") + F.col("truth_pixels")).alias("both")).select(
        "image_id", "pred_id", "truth_id", "shared", (F.col("both") - F.col("shared")).alias("united"))


def _hits(pairs: Column, percent: int) -> Column:
    """The places of the predictions that find a true mask, where an overlap of ``percent`` is asked.

    ``pairs`` come by place of the prediction and then by falling overlap, so the first free one counts.
    """
    close = F.filter(pairs, lambda p: p["shared"] * 100 >= p["united"] * percent)
    state = lambda taken, places: F.struct(taken.alias("taken"), places.alias("places"))
    none = state(F.array().cast("array<int>"), F.array().cast("array<int>"))
    return F.aggregate(close, none, lambda s, p: F.when(
        F.array_contains(s["taken"], p["truth_id"]) | F.array_contains(s["places"], p["place"]), s).otherwise(
        state(F.concat(s["taken"], F.array(p["truth_id"])), F.concat(s["places"], F.array(p["place"])))))["places"]


def _area(places: Column) -> Column:
    """The sum over hits of the best precision at this or a later prediction."""
    precision = F.reverse(F.transform(places, lambda place, i: (i + 1) / place))
    state = lambda best, area: F.struct(best.alias("best"), area.alias("area"))
    return F.aggregate(precision, state(F.lit(0.0), F.lit(0.0)), lambda s, p: state(
        F.greatest(s["best"], p), s["area"] + F.greatest(s["best"], p)))["area"]


def score_segmentation(images: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Average precision of the predicted masks of each image that has true ones.

    Predictions take, in the order of their scores (null last, ties by mask_id), the free true mask of their
    class with the largest overlap, if shared / united pixels reach the threshold. All thresholds (in
    percent) are judged from one table of overlaps. Returns image_id, n_truth, n_pred, one ``ap``
    with the first threshold's number, such as ap50, and ap_range, the mean over all thresholds.
    """
    masks = mask_table(images)
    sides = masks.groupBy("image_id").agg(*(F.count(F.when(F.col("source") == s, 1)).alias(f"n_{s}")
                                            for s in ("truth", "pred")))
    order = Window.partitionBy("image_id").orderBy(F.desc_nulls_last("score"), "mask_id")
    places = masks.where("source = 'pred'").select(
        "image_id", F.col("mask_id").alias("pred_id"), F.row_number().over(order).alias("place"))
    close = mask_overlaps(masks).where(F.col("shared") * 100 >= F.col("united") * min(thresholds))
    pairs = close.join(places, ["image_id", "pred_id"]).groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", (-F.col("shared") / F.col("united")).alias("apart"), "truth_id", "shared", "united"))).alias("pairs"))
    judged = sides.where("n_truth > 0").join(pairs, "image_id", "left").select(
        "image_id", "n_truth", "n_pred",
        F.array(*(F.coalesce(_area(_hits(F.col("pairs"), t)), F.lit(0.0)) / F.col("n_truth")
                  for t in thresholds)).alias("ap"))
    return judged.select("image_id", "n_truth", "n_pred", F.col("ap")[0].alias(f"ap{thresholds[0]}"), (
        F.aggregate("ap", F.lit(0.0), lambda a, x: a + x) / len(thresholds)).alias("ap_range"))
