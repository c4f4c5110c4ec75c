"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

The covariance matrix is never decomposed from its sums in one place. Each task keeps the spectrum
(eigenvalues and eigenvectors) of its own rows and renews it row by row: one more centred row changes the
matrix by a product of rank one, and the new eigenvalues are the roots of a secular equation. Spectra of
tasks are combined in the same way, a few at a time, each eigenvector of one being one more row for
the other. The result is a basis near the true one. Rounding in thousands of updates is undone by a
last step (Rayleigh-Ritz): all tasks add up the covariance within this basis, where it is
nearly diagonal, and its eigenvectors turn the basis into place.

Vectors are taken in fixed point, so that sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.session import cut_lineage
from skerry.tables import load

STEPS = 1024  # fixed-point steps in 1.0
OFFSET = 100_000
COMBINED = 8  # spectra that one task combines
_TINY = 1e-14
_CLOSE = 1e-8  # of roots; the last step removes what is left of the error
_SPECTRUM = "part long, spectrum array<double>"


class Spectrum:
    """Eigenvalues, ascending, and eigenvectors of a sum of products x x'."""

    def __init__(self, size: int) -> None:
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        """Renew the spectrum for the sum plus x x'."""
        z = x @ self.vectors
        self._join_equal(z)
        # An eigenvector that x does not touch stays as it is, and so does its eigenvalue.
        moved = np.flatnonzero(np.abs(z) > _TINY * np.abs(x).max(initial=0))
        if not len(moved):
            return
        old, z = self.values[moved], z[moved]
        origin, shift = secular_roots(old, z ** 2)
        away = (old[:, None] - old[origin]) - shift  # old less new eigenvalues, without cancellation
        # The vector for which the roots found are exact keeps the eigenvectors at right angles.
        k = np.arange(len(old))
        others = old[k[:-1] + (k[:-1] >= k[:, None])] - old[:, None]
        weight = np.sqrt(np.abs(np.prod(-away[:, :-1] / others, axis=1) * away[:, -1]))
        turn = np.copysign(weight, z)[:, None] / away
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, moved] = self.vectors[:, moved] @ turn
        self.values[moved] = old[origin] + shift
        order = np.argsort(self.values)
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _join_equal(self, z: np.ndarray) -> None:
        """Turn eigenvectors of equal eigenvalue so that ``z`` touches only one of them."""
        apart = np.diff(self.values) > _TINY * self.values[-1]
        if apart.all():
            return
        edges = np.flatnonzero(np.concatenate([[True], apart, [True]]))
        for at, to in zip(edges[:-1], edges[1:], strict=True):
            length = np.linalg.norm(z[at:to])
            if to - at > 1 and length:
                mirror = z[at:to] / length
                mirror[0] += np.copysign(1, mirror[0])
                mirror /= np.linalg.norm(mirror)
                part = self.vectors[:, at:to]
                part -= 2 * np.outer(part @ mirror, mirror)
                z[at] = -np.copysign(length, z[at])
                z[at + 1:to] = 0


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots r of 1 + sum(weights / (poles - r)) = 0, as (index of a pole, distance from it).

    ``poles`` ascend strictly and ``weights`` are positive, so one root follows each pole. All are
    sought at once: near a root the sum is replaced by one term for each of the two poles beside it.
    """
    size = len(poles)
    k, total = np.arange(size), weights.sum()
    after = np.append(poles[1:], poles[-1] + total)
    middle = (after - poles) / 2
    left = 1 + weights @ (1 / ((poles[:, None] - poles) - middle)) >= 0
    left[-1] = True
    origin = np.where(left, k, np.minimum(k + 1, size - 1))
    gaps = poles[:, None] - poles[origin]
    near, far = poles - poles[origin], after - poles[origin]
    low, high = np.where(left, 0, -middle), np.where(left, middle, 0)
    high[-1] = total
    root = (low + high) / 2
    below = weights[:, None] * (k[:, None] <= k)
    for _ in range(60):
        part = 1 / (gaps - root)
        value = 1 + weights @ part
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        part *= part
        slope, slope_below = weights @ part, np.einsum("ij,ij->j", below, part)
        one, two = near - root, far - root
        a = (one + two) * value - one * two * slope
        b = one * two * value
        c = value - one * slope_below - two * (slope - slope_below)
        with np.errstate(all="ignore"):
            wide = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - wide) / (2 * c), 2 * b / (a + wide))
            step[-1] = one[-1] + one[-1] ** 2 * slope[-1] / (value[-1] - one[-1] * slope[-1])  # one pole only
        last, root = root, root + step
        root = np.where((root >= low) & (root <= high) & (root != 0), root, (low + high) / 2)
        if (np.abs(root - last) <= _CLOSE * np.abs(root)).all():
            break
    return origin, root


def _fixed(vectors: pd.Series) -> np.ndarray:
    return np.floor(STEPS * np.stack(vectors.to_numpy()).astype(float)).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        total = _fixed(batch["vector"]).sum(axis=0)
        yield pd.DataFrame({"axis": np.arange(len(total)), "total": total, "n": len(batch)})


def _spectra(batches: Iterator[pd.DataFrame], centred: Callable) -> Iterator[pd.DataFrame]:
    spectrum = None
    for batch in batches:
        for x in centred(batch["vector"]):
            spectrum = spectrum or Spectrum(len(x))
            spectrum.add(x)
    if spectrum:
        yield _row(TaskContext.get().partitionId(), spectrum)


def _row(part: int, spectrum: Spectrum) -> pd.DataFrame:
    """Eigenvectors, each as long as the root of its eigenvalue, so that they can be added as rows."""
    rows = (spectrum.vectors * np.sqrt(np.maximum(spectrum.values, 0))).T
    return pd.DataFrame({"part": [part], "spectrum": [rows.ravel()]})


def _combined(spectra: pd.DataFrame) -> pd.DataFrame:
    rows = [np.asarray(s).reshape(int(len(s) ** 0.5), -1) for s in spectra["spectrum"]]
    spectrum = Spectrum(len(rows[0]))
    for x in np.concatenate(rows):
        if x.any():
            spectrum.add(x)
    return _row(int(spectra["part"].iloc[0]) // COMBINED, spectrum)


def _products(rows: DataFrame, projected: Callable, size: int) -> np.ndarray:
    """The mean of y y' over the projected rows y, added up by Spark."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            y = projected(batch["vector"])
            total, n = total + y.T @ y, n + len(y)
        if n:
            yield pd.DataFrame({"cell": np.arange(size * size), "total": total.ravel(), "n": n})

    cells = rows.mapInPandas(products, "cell int, total double, n long").groupBy("cell").agg(
        (F.sum("total") / F.sum("n")).alias("mean")).orderBy("cell").toPandas()
    return cells["mean"].to_numpy().reshape(size, size)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 8) -> DataFrame:
    """The first ``components`` whitened coordinates of each vector, one row for each of them.

    Columns: the id, component (from 1, by falling variance), n (vectors used), deviation (exact squared
    distance from the mean, times n squared, in fixed point; null beyond the range of a long), whitened,
    explained (the component's share of the variance), identity_error (the largest error in the covariance of
    all whitened coordinates). Null and empty vectors and those with null or non-finite entries are
    left out; null and repeated ids keep their rows. Vectors of different sizes are fitted apart. A component
    without variance has no whitened coordinate (null). An empty table gives an empty result.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), value.alias("vector")).where(sound & (F.size(value) > 0))
    sizes = [r[0] for r in rows.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    found = None
    for size in sizes:
        part = _whiten(rows.where(F.size("vector") == size), size, min(components, size))
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.select("id", *(F.lit(None).cast(kind).alias(name) for name, kind in _COLUMNS))
    return found.withColumnRenamed("id", id_col)


_COLUMNS = [("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double")]


def _whiten(rows: DataFrame, size: int, components: int) -> DataFrame:
    sums = rows.mapInPandas(_sums, "axis int, total long, n long").groupBy("axis").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("axis").toPandas()
    total, n = sums["total"].to_numpy(), int(sums["n"].iloc[0])

    def centred(vectors: pd.Series) -> np.ndarray:
        return (n * _fixed(vectors) - total) / n

    spectra = cut_lineage(rows.mapInPandas(lambda b: _spectra(b, centred), _SPECTRUM))
    while spectra.count() > 1:
        spectra = cut_lineage(spectra.groupBy(F.floor(F.col("part") / COMBINED)).applyInPandas(
            _combined, _SPECTRUM))
    basis = np.asarray(spectra.first()["spectrum"]).reshape(size, size).T
    basis = np.linalg.qr(basis / np.maximum(np.linalg.norm(basis, axis=0), 1e-300))[0]

    variance, turn = np.linalg.eigh(_products(rows, lambda v: centred(v) @ basis, size))
    variance, axes = variance[::-1], (basis @ turn)[:, ::-1]
    spread = max(float(variance.sum()), 0.0)
    there = min(components, int((variance > 1e-12 * spread).sum()))
    scaled = axes[:, :there] / np.sqrt(variance[:there])
    error = None
    if there:
        error = float(np.abs(_products(rows, lambda v: centred(v) @ scaled, there) - np.eye(there)).max())
    share = np.maximum(variance[:components], 0) / spread if spread else np.full(components, np.nan)

    def coordinates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = n * _fixed(batch["vector"]) - total
            exact = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pd.Series((away ** 2).sum(axis=1)).astype("Int64").where(exact)
            white = np.full((len(batch), components), np.nan)
            white[:, :there] = away / n @ scaled
            yield pd.DataFrame({
                "id": batch["id"].repeat(components).to_numpy(),
                "component": np.tile(np.arange(1, components + 1), len(batch)), "n": n,
                "deviation": deviation.repeat(components).array, "whitened": white.ravel(),
                "explained": np.tile(share, len(batch)), "identity_error": np.nan if error is None else error})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(coordinates, ", ".join([f"id {kind}", *(f"{c} {k}" for c, k in _COLUMNS)]))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened coordinates of the table ``embeddings``."""
    return whiten(load(spark, data_dir, "embeddings"))
