"""Image tables: resizing with recorded geometry, scoring with a supplied network, and running a
supplied object detector.

An image table holds decoded pixels: ``(image_id, height, width, channels, pixels)`` with
``pixels`` the row-major ``uint8`` bytes of a ``height x width x channels`` array. The
geometry of a resize (scale, padding, window, crop) is column arithmetic that Spark evaluates
in the JVM; only the pixel work runs in Python, on Arrow batches inside the tasks, and the
supplied networks see whole batches of images at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.session import ship_library

MODES = ("none", "square", "pad64", "crop")


def as_array(pixels: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """The pixel bytes as a ``height x width x channels`` uint8 array (ValueError if the byte
    count does not fit)."""
    return np.frombuffer(pixels, dtype=np.uint8).reshape(int(height), int(width), int(channels))


def resize_pixels(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize keeping the value range (pixel centres aligned)."""
    h, w, channels = img.shape
    if (h, w) == (height, width):
        return img
    ys = np.clip((np.arange(height) + 0.5) * h / height - 0.5, 0, h - 1)
    xs = np.clip((np.arange(width) + 0.5) * w / width - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = (ys - y0)[:, None], np.repeat(xs - x0, channels)
    left, right = ((x[:, None] * channels + np.arange(channels)).ravel() for x in (x0, x1))
    used, at = np.unique(np.concatenate([y0, y1]), return_inverse=True)  # neighbouring rows share theirs
    rows = img.reshape(h, w * channels)[used].astype(np.float64)
    rows = rows.take(left, axis=1) * (1 - wx) + rows.take(right, axis=1) * wx
    out = rows[at[:height]] * (1 - wy) + rows[at[height:]] * wy
    return np.clip(np.rint(out), 0, 255).astype(np.uint8).reshape(height, width, channels)


def _geometry(mode: str, min_dim: int | None, max_dim: int | None, min_scale: float | None,
              seed: int) -> list[Column]:
    """The scale, and by axis the resized length, the output's length and the offsets between them.

    Images grow until the shorter side has ``min_dim`` and the scale is ``min_scale``; in ``square``
    mode they shrink again until the longer side fits ``max_dim``. A resized image lies in the middle
    of a larger output, and a smaller output is cut from a place that follows from the image's id.
    """
    sides = {"height": "y", "width": "x"}
    lengths = [F.col(side).cast("double") for side in sides]
    bounds = [F.lit(1.0)]
    if mode != "none":
        bounds += [F.lit(float(min_dim)) / F.least(*lengths)] if min_dim else []
        bounds += [F.lit(float(min_scale))] if min_scale else []
    scale = F.greatest(*bounds, F.lit(0.0))
    if mode == "square":
        scale = F.least(scale, F.lit(float(max_dim)) / F.greatest(*lengths))
    columns = [scale.alias("scale")]
    for (side, axis), length, offset in zip(sides.items(), lengths, ("top", "left")):
        inner = F.round(length * scale)
        outer = {"none": inner, "square": F.lit(max_dim), "pad64": F.ceil(inner / 64) * 64,
                 "crop": F.lit(min_dim)}[mode]
        spare = outer - inner
        draw = F.pmod(F.xxhash64("image_id", F.lit(seed), F.lit(axis)), (1 - spare).cast("long"))
        columns += [value.cast("int").alias(name) for name, value in (
            (f"new_{side}", inner), (f"out_{side}", outer),
            (offset, F.floor(F.greatest(spare, F.lit(0)) / 2)),
            (f"crop_{axis}", F.when(spare < 0, draw).otherwise(0)))]
    return columns


def _on_canvas(r) -> np.ndarray:
    """The resized image of row ``r``, cut or padded to its output size."""
    img = resize_pixels(as_array(r.pixels, r.height, r.width, r.channels), r.new_height, r.new_width)
    if r.out_height < img.shape[0] or r.out_width < img.shape[1]:
        img = img[r.crop_y:r.crop_y + r.out_height, r.crop_x:r.crop_x + r.out_width]
    canvas = np.zeros((r.out_height, r.out_width, r.channels), dtype=np.uint8)
    canvas[r.top:r.top + img.shape[0], r.left:r.left + img.shape[1]] = img
    return canvas


def _prepare_batches(batches: Iterator[pd.DataFrame], copies: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        canvases = [_on_canvas(r) for r in pdf.itertuples(index=False)]
        for copy_no in range(copies):
            # Augmented copies alternate a left-right flip.
            yield pdf.assign(copy_no=copy_no, pixels=[
                (canvas[:, ::-1] if copy_no % 2 == 1 else canvas).tobytes() for canvas in canvases])


def prepare_images(images: DataFrame, mode: str = "square", min_dim: int | None = None,
                   max_dim: int | None = None, min_scale: float | None = None, copies: int = 1,
                   seed: int = 0) -> DataFrame:
    """Resize images by ``mode`` (``none``, ``square``, ``pad64`` or ``crop``) and record the
    geometry: ``scale``, the image ``window`` ``(y1, x1, y2, x2)`` inside the output and the
    ``crop`` offsets. ``copies`` > 1 adds augmented copies (odd copies flipped left to right)
    numbered by ``copy_no``; other columns (labels) are carried along.
    """
    ship_library(images.sparkSession)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "square" and not max_dim:
        raise ValueError("square mode needs max_dim")
    if mode in ("crop", "pad64") and not min_dim:
        raise ValueError(f"{mode} mode needs min_dim")
    geo = images.select("*", *_geometry(mode, min_dim, max_dim, min_scale, seed))
    geo = geo.withColumn("copy_no", F.lit(0))
    out = geo.mapInPandas(lambda it: _prepare_batches(it, max(1, copies)), geo.schema)
    return out.withColumn("window", F.array(
        F.col("top"), F.col("left"),
        F.col("top") + F.least(F.col("new_height"), F.col("out_height")),
        F.col("left") + F.least(F.col("new_width"), F.col("out_width")))).withColumns({
            "height": F.col("out_height"), "width": F.col("out_width")})


def _score_batches(batches: Iterator[pd.DataFrame], model: Callable[[np.ndarray], np.ndarray],
                   batch_size: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), batch_size):
            chunk = pdf.iloc[start:start + batch_size]
            arrays, ok = [], []
            for r in chunk.itertuples(index=False):
                try:
                    arrays.append(as_array(r.pixels, r.height, r.width, r.channels).astype(np.float32) / 255.0)
                    ok.append(True)
                except (ValueError, TypeError):
                    ok.append(False)
            scores = iter(np.asarray(model(np.stack(arrays))).tolist() if arrays else [])
            yield pd.DataFrame({"image_id": chunk["image_id"].to_numpy(),
                                "prediction": [next(scores) if good else None for good in ok],
                                "error": [0 if good else 1 for good in ok]})


def score_images(images: DataFrame, model: Callable[[np.ndarray], np.ndarray],
                 class_names: Sequence[str] | None = None, output: str = "labels",
                 top_k: int = 5, min_probability: float = 0.0, batch_size: int = 100) -> DataFrame:
    """Run ``model`` on batches of images (``N x H x W x C`` floats in 0..1; images of one
    batch must share their size, as after :func:`prepare_images`).

    ``labels``: the model returns class probabilities and ``prediction`` is the ``top_k``
    likeliest ``class_names`` with probability at least ``min_probability``, most likely first.
    ``features``: the model returns a feature vector per image, kept as ``prediction``. An image
    whose pixels cannot be decoded gets a null prediction and ``error`` 1.
    """
    ship_library(images.sparkSession)
    if output not in ("labels", "features"):
        raise ValueError("output must be 'labels' or 'features'")
    size = int(batch_size)
    raw = images.select("image_id", "height", "width", "channels", "pixels").mapInPandas(
        lambda it: _score_batches(it, model, size),
        "image_id long, prediction array<double>, error int")
    if output == "features":
        return raw
    names = F.array(*[F.lit(n) for n in class_names or []])
    ranked = F.transform(F.col("prediction"), lambda p, i: F.struct(
        p.alias("probability"), F.element_at(names, i + 1).alias("label")))
    kept = F.filter(F.sort_array(ranked, asc=False), lambda s: s["probability"] >= min_probability)
    return raw.select("image_id", F.slice(kept, 1, top_k).alias("prediction"), "error")


def _detect_batches(batches: Iterator[pd.DataFrame], detector: Callable[[np.ndarray], list[dict]]
                    ) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            for inst in detector(as_array(r.pixels, r.height, r.width, r.channels)):
                y1, x1, y2, x2 = (int(v) for v in inst["box"])
                rows.append((r.image_id, y1, x1, y2, x2, int(inst["class_id"]), float(inst["score"]),
                             [{"y": int(a), "x1": int(b), "x2": int(c)} for a, b, c in inst.get("mask", [])]))
        yield pd.DataFrame(rows, columns=["image_id", "y1", "x1", "y2", "x2", "class_id", "score", "mask"])


def detect_objects(images: DataFrame, detector: Callable[[np.ndarray], list[dict]],
                   class_names: Sequence[str]) -> DataFrame:
    """One row per detected instance: ``image_id``, box ``(y1, x1, y2, x2)``, ``class_id``,
    ``class_name``, ``score`` and ``mask`` as pixel runs ``(y, x1, x2)``.

    ``detector`` gets one ``H x W x C`` uint8 array and returns instances as dicts with
    ``box``, ``class_id``, ``score`` and ``mask`` runs. Class names are a literal array, so
    naming needs no join.
    """
    ship_library(images.sparkSession)
    found = images.select("image_id", "height", "width", "channels", "pixels").mapInPandas(
        lambda it: _detect_batches(it, detector),
        "image_id long, y1 int, x1 int, y2 int, x2 int, class_id int, score double, "
        "mask array<struct<y:int,x1:int,x2:int>>")
    names = F.array(*[F.lit(n) for n in class_names])
    return found.withColumn("class_name", F.try_element_at(names, F.col("class_id") + 1))
