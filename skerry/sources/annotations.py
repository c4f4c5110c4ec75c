"""Object annotation files (the common images / annotations / categories JSON layout) as tables.

Each file is one JSON document holding three lists. Spark reads the files in parallel (one
file is one unit of work, as a JSON document cannot be split), and the lists are exploded into
an image table, a class table and an annotation table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Class lists up to this size are broadcast to the annotations; larger ones are joined.
BROADCAST_CLASSES = 100_000

ANNOTATION_FILE = """
images ARRAY<STRUCT<id: BIGINT, file_name: STRING, width: INT, height: INT>>,
annotations ARRAY<STRUCT<id: BIGINT, image_id: BIGINT, category_id: INT, bbox: ARRAY<DOUBLE>,
                         area: DOUBLE, iscrowd: INT>>,
categories ARRAY<STRUCT<id: INT, name: STRING, supercategory: STRING>>
"""


def read_annotations(spark: SparkSession, path: str, class_ids: Sequence[int] | None = None,
                     image_dir: str = "") -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(images, classes, annotations)`` of the annotation files under ``path``.

    Only the requested ``class_ids`` are kept (all classes when none are given), and only the
    images holding at least one annotation of a kept class. A crowd annotation gets its class
    id negated; annotations covering less than one pixel are dropped. Boxes are
    ``(y1, x1, y2, x2)`` pixels; image paths are ``image_dir/file_name``.
    """
    files = spark.read.schema(ANNOTATION_FILE).option("multiLine", "true").json(path)
    classes = files.select(F.explode("categories").alias("c")).select(
        F.col("c.id").alias("class_id"), F.col("c.name").alias("name")).dropDuplicates(["class_id"])
    if class_ids:
        classes = classes.where(F.col("class_id").isin([int(c) for c in class_ids]))
    kept = classes.select(F.col("class_id").alias("category_id"))
    if kept.count() <= BROADCAST_CLASSES:
        kept = F.broadcast(kept)
    anns = files.select(F.explode("annotations").alias("a")).select("a.*").join(
        kept, "category_id", "left_semi").where(F.col("area") >= 1)
    x, y, w, h = (F.col("bbox")[i] for i in range(4))
    annotations = anns.select(
        F.col("id").alias("annotation_id"), "image_id",
        F.when(F.col("iscrowd") == 1, -F.col("category_id")).otherwise(F.col("category_id"))
        .alias("class_id"),
        y.alias("y1"), x.alias("x1"), (y + h).alias("y2"), (x + w).alias("x2"), "area")
    prefix = image_dir.rstrip("/") + "/" if image_dir else ""
    images = files.select(F.explode("images").alias("i")).select("i.*").join(
        annotations.select(F.col("image_id").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("image_id"), F.concat(F.lit(prefix), F.col("file_name")).alias("path"),
        "width", "height")
    return images, classes, annotations
