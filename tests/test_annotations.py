"""Annotation files: class filter, crowd classes, tiny annotations and image selection."""

import json
import os
import tempfile

from skerry.sources.annotations import read_annotations


def test_read_annotations(spark):
    # Two made-up annotation files.
    d = tempfile.mkdtemp(prefix="skerry-ann-")
    docs = [
        {"images": [{"id": 1, "file_name": "a.png", "width": 10, "height": 8},
                    {"id": 2, "file_name": "b.png", "width": 10, "height": 8}],
         "annotations": [{"id": 11, "image_id": 1, "category_id": 5, "bbox": [1, 2, 3, 4], "area": 12, "iscrowd": 0},
                         {"id": 12, "image_id": 1, "category_id": 6, "bbox": [0, 0, 2, 2], "area": 4, "iscrowd": 1},
                         {"id": 13, "image_id": 2, "category_id": 7, "bbox": [0, 0, 5, 5], "area": 25, "iscrowd": 0},
                         {"id": 14, "image_id": 2, "category_id": 5, "bbox": [0, 0, 0.5, 0.5], "area": 0.25, "iscrowd": 0}],
         "categories": [{"id": 5, "name": "cat"}, {"id": 6, "name": "dog"}, {"id": 7, "name": "cow"}]},
        {"images": [{"id": 3, "file_name": "c.png", "width": 4, "height": 4}],
         "annotations": [{"id": 31, "image_id": 3, "category_id": 6, "bbox": [1, 1, 1, 1], "area": 1, "iscrowd": 0}],
         "categories": [{"id": 6, "name": "dog"}]},
    ]
    for i, doc in enumerate(docs):
        with open(os.path.join(d, f"part{i}.json"), "w") as fh:
            json.dump(doc, fh, indent=1)
    images, classes, anns = read_annotations(spark, d, [5, 6], "imgs")
    assert sorted((r.class_id, r.name) for r in classes.collect()) == [(5, "cat"), (6, "dog")]
    assert sorted((r.annotation_id, r.class_id, r.y1, r.x1, r.y2, r.x2) for r in anns.collect()) == [
        (11, 5, 2.0, 1.0, 6.0, 4.0), (12, -6, 0.0, 0.0, 2.0, 2.0), (31, 6, 1.0, 1.0, 2.0, 2.0)]
    assert sorted((r.image_id, r.path) for r in images.collect()) == [(1, "imgs/a.png"), (3, "imgs/c.png")]
    _, every, _ = read_annotations(spark, d)
    assert every.count() == 3
