"""Image resizing geometry against the plain formulas, and scoring and detection with made-up
models."""

import numpy as np
import pandas as pd

from skerry.operators import images as img


def _table(spark, arrays, broken=()):
    rows = [(i, a.shape[0], a.shape[1], a.shape[2], a.tobytes()) for i, a in arrays.items()]
    rows += [(i, 4, 4, 3, b"\x00\x01") for i in broken]  # pixel bytes that do not fit the size
    return spark.createDataFrame(rows, "image_id long, height int, width int, channels int, pixels binary")


# Worked out by hand for sides of 50 to 80: 40 x 100 shrinks to 32 x 80, 64 x 64 stays.
SQUARE = {1: (0.8, (24, 0, 56, 80)), 2: (1.0, (8, 8, 72, 72))}


def test_square_pad64_and_crop(spark):
    rng = np.random.default_rng(3)
    arrays = {1: rng.integers(0, 255, (40, 100, 3), dtype=np.uint8),
              2: rng.integers(0, 255, (64, 64, 3), dtype=np.uint8)}
    table = _table(spark, arrays)
    sq = {r.image_id: r for r in img.prepare_images(table, "square", min_dim=50, max_dim=80).collect()}
    for i, a in arrays.items():
        scale, window = SQUARE[i]
        assert abs(sq[i].scale - scale) < 1e-12 and tuple(sq[i].window) == window
        assert len(sq[i].pixels) == 80 * 80 * 3
    pad = {r.image_id: r for r in img.prepare_images(table, "pad64", min_dim=64).collect()}
    assert (pad[1].height, pad[1].width) == (64, 192)  # scaled by 1.6 to 64 x 160, then padded
    assert tuple(pad[2].window) == (0, 0, 64, 64)
    out = np.frombuffer(pad[2].pixels, np.uint8).reshape(64, 64, 3)
    assert np.array_equal(out, arrays[2])
    crops = img.prepare_images(table, "crop", min_dim=32, copies=2, seed=5).collect()
    assert len(crops) == 4
    for r in crops:
        a = img.resize_pixels(arrays[r.image_id], r.new_height, r.new_width)
        want = a[r.crop_y:r.crop_y + 32, r.crop_x:r.crop_x + 32]
        got = np.frombuffer(r.pixels, np.uint8).reshape(32, 32, 3)
        assert np.array_equal(got, want[:, ::-1] if r.copy_no == 1 else want)


def test_resize_blends_the_four_nearest_pixels():
    rng = np.random.default_rng(4)
    for h, w, height, width, channels in ((9, 14, 4, 5, 3), (3, 2, 11, 7, 1), (40, 6, 5, 20, 4)):
        a = rng.integers(0, 256, (h, w, channels), dtype=np.uint8)
        got = img.resize_pixels(a, height, width)
        assert got.shape == (height, width, channels)
        for i, j in np.ndindex(height, width):
            y = min(max((i + 0.5) * h / height - 0.5, 0), h - 1)
            x = min(max((j + 0.5) * w / width - 0.5, 0), w - 1)
            near = [(p, q, (1 - abs(y - p)) * (1 - abs(x - q))) for p in range(h) for q in range(w)
                    if abs(y - p) < 1 and abs(x - q) < 1]
            assert np.abs(got[i, j] - sum(share * a[p, q] for p, q, share in near)).max() < 0.5 + 1e-6


def test_copies_share_one_resize(monkeypatch):
    resized, resize = [], img.resize_pixels
    monkeypatch.setattr(img, "resize_pixels", lambda *a: resized.append(1) or resize(*a))
    pixels = np.arange(48, dtype=np.uint8).reshape(4, 4, 3)
    row = {"image_id": 1, "height": 4, "width": 4, "channels": 3, "pixels": pixels.tobytes(), "new_height": 2,
           "new_width": 2, "out_height": 2, "out_width": 2, "top": 0, "left": 0, "crop_y": 0, "crop_x": 0, "copy_no": 0}
    out = pd.concat(img._prepare_batches(iter([pd.DataFrame([row])]), 3))
    small = resize(pixels, 2, 2)
    assert list(out["copy_no"]) == [0, 1, 2] and len(resized) == 1
    assert list(out["pixels"]) == [small.tobytes(), small[:, ::-1].tobytes(), small.tobytes()]


def test_score_and_detect(spark):
    a = np.zeros((6, 8, 3), dtype=np.uint8)
    a[1:3, 2:5] = 255
    table = _table(spark, {1: a, 2: np.full((6, 8, 3), 255, np.uint8)}, broken=[3])

    def network(batch):
        # A made-up network: probability of "white" is the share of white pixels.
        white = (batch == 1.0).all(axis=-1).mean(axis=(1, 2))
        return np.stack([1 - white, white], axis=1)

    got = {r.image_id: r for r in img.score_images(table, network, ["dark", "white"], top_k=1).collect()}
    assert got[1].prediction[0].label == "dark" and abs(got[1].prediction[0].probability - 0.875) < 1e-9
    assert got[2].prediction[0].label == "white" and got[2].error == 0
    assert got[3].prediction is None and got[3].error == 1
    feats = {r.image_id: r.prediction for r in img.score_images(table, network, output="features").collect()}
    assert feats[2] == [0.0, 1.0]

    def detector(image):
        # A made-up detector: the white region as one instance of class 1.
        ys, xs = np.nonzero((image == 255).all(axis=-1))
        if not len(ys):
            return []
        return [{"box": (ys.min(), xs.min(), ys.max() + 1, xs.max() + 1), "class_id": 1, "score": 0.5,
                 "mask": [(y, xs[ys == y].min(), xs[ys == y].max() + 1) for y in np.unique(ys)]}]

    found = {r.image_id: r for r in img.detect_objects(table.where("image_id < 3"), detector, ["bg", "white"]).collect()}
    assert (found[1].y1, found[1].x1, found[1].y2, found[1].x2) == (1, 2, 3, 5)
    assert found[1].class_name == "white" and [tuple(m) for m in found[1].mask] == [(1, 2, 5), (2, 2, 5)]
