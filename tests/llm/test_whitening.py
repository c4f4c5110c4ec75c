"""Whitened coordinates against a plain eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pytest

from skerry.llm import whitening
from skerry.llm.whitening import Spectrum


def _check(rows, got, most=8):
    """``rows``: (id, vector). Compares what does not depend on the sign of a component."""
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for _, v in rows])
    n, total = len(x), x.sum(axis=0)
    away = (x * n - total) / n
    variance, axes = np.linalg.eigh(away.T @ away / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    k = min(most, x.shape[1])
    assert len(got) == n * k and {r.n for r in got} == {n}
    deviation = {i: sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, total)) for (i, _), row in zip(rows, x)}
    place = {i: p for p, (i, _) in enumerate(rows)}
    white = np.zeros((n, k))
    for r in got:
        assert r.deviation == deviation[r.vec_id]
        assert r.explained == pytest.approx(max(variance[r.component - 1], 0) / variance.sum(), abs=1e-12)
        white[place[r.vec_id], r.component - 1] = np.nan if r.whitened is None else r.whitened
    there = variance[:k] > 1e-12 * variance.sum()
    assert np.isnan(white[:, ~there]).all()
    want = away @ axes[:, :k][:, there] / np.sqrt(variance[:k][there])
    white = white[:, there]
    sign = np.sign((white * want).sum(axis=0))
    assert np.abs(white * sign - want).max() < 1e-8
    assert all(r.identity_error < 1e-9 for r in got)
    assert np.abs(white.T @ white / n - np.eye(there.sum())).max() < 1e-9


def _spread(rng, n, size):
    return rng.standard_normal((n, size)) @ np.diag(np.geomspace(1, 0.05, size)) @ \
        np.linalg.qr(rng.standard_normal((size, size)))[0]


def test_updates_keep_the_spectrum():
    rng = np.random.default_rng(2)
    rows = _spread(rng, 400, 20)
    rows[50:60] = rows[49]
    rows[60:70] = 0
    rows[70:80, 3:] = 0
    spectrum = Spectrum(20)
    for i, x in enumerate(rows):
        spectrum.add(x)
        if i in (0, 1, 5, 19, 60, 399):
            total = rows[:i + 1].T @ rows[:i + 1]
            values, vectors = spectrum.values, spectrum.vectors
            assert np.allclose(vectors * values @ vectors.T, total, atol=1e-7 * values[-1])
            assert np.allclose(vectors.T @ vectors, np.eye(20), atol=1e-11)


def test_whitened_coordinates(spark):
    rows = list(enumerate(_spread(np.random.default_rng(1), 900, 24).tolist()))
    table = spark.createDataFrame([(i, v, i, 1.5) for i, v in rows],
                                  "vec_id long, embedding array<double>, n long, total double")
    for parts in (1, 23):  # one spectrum, and more than one task combines at once
        _check(rows, whitening.whiten(table.repartition(parts)).collect())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    flat = [(i, [0.5, float(i % 3), float(i % 2)]) for i in range(12)]  # one axis without variance
    odd = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [nan, 0.0, 0.0]), (94, [inf, 0.0, 0.0])]
    table = spark.createDataFrame(flat + odd, "vec_id long, embedding array<float>")
    _check(flat, whitening.whiten(table).collect())
    copies = table.where("vec_id < 12").union(spark.createDataFrame(
        [(None, [0.5, 1.0, 1.0])] * 2, "vec_id long, embedding array<float>"))
    got = whitening.whiten(copies).collect()
    assert len(got) == 14 * 3 and sum(r.vec_id is None for r in got) == 6 and {r.n for r in got} == {14}
    mixed = table.union(spark.createDataFrame([(50, [1.0])], "vec_id long, embedding array<float>"))
    got = whitening.whiten(mixed).collect()
    _check(flat, [r for r in got if r.vec_id < 50])
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in got if r.vec_id == 50] == [(1, 0, None, None)]
    empty = whitening.whiten(table.limit(0))
    assert empty.count() == 0 and dict(empty.dtypes) == dict(whitening.whiten(table).dtypes)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whitened_embeddings(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in whitening.load(spark, data_dir, "embeddings").collect()]
    sound = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    got = whitening.whitened_embeddings(spark, data_dir).collect()
    if len({i for i, _ in sound}) == len(sound):
        _check(sound, got)
    assert len(got) == 8 * len(sound)
