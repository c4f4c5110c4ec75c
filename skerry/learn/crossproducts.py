"""Linear models from one matrix of cross-products that Spark adds up in a single pass.

The matrix holds the sum of a * b over all rows for each pair of columns, so any least-squares fit and any
principal components over these columns follow from it without reading the rows again. Rows are added up
apart by which of their columns are missing; a fit uses all rows that are complete in its own columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.session import ship_library


@dataclass(frozen=True)
class CrossProducts:
    """Sums of products by set of missing columns.

    ``columns`` names the column behind each row of a matrix: first ``None``, which is one in all
    rows, then the numbers (less ``means``) and an indicator for each level of a category.
    """

    columns: list[str | None]
    means: dict[str, float]
    sums: dict[frozenset[str], np.ndarray]

    def over(self, used: Sequence[str]) -> np.ndarray:
        """The matrix of all rows that miss none of ``used``."""
        size = len(self.columns)
        return sum((m for missing, m in self.sums.items() if not missing & set(used)), np.zeros((size, size)))


def _missing(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType.typeName()
    return F.col(name).isNull() | F.isnan(name) if kind in ("double", "float") else F.col(name).isNull()


def cross_products(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()) -> CrossProducts:
    """Cross-products of the given columns of ``df``. Null and NaN are missing.

    The matrix has one row for each number and each level of a category; it must fit in a task.
    """
    ship_library(df.sparkSession)
    known = {c: F.when(~_missing(df, c), F.col(c).cast("double" if c in numeric else "string"))
             for c in [*numeric, *categorical]}
    stats = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(known[c]).alias(f"mean {c}") for c in numeric],
                   *[F.array_sort(F.collect_set(known[c])).alias(f"levels {c}") for c in categorical]).first()
    means = {c: stats[f"mean {c}"] or 0.0 for c in numeric}
    columns: list[str | None] = [None, *numeric]
    values = [F.lit(1.0), *[F.coalesce(known[c] - means[c], F.lit(0.0)) for c in numeric]]
    for c in categorical:
        columns += [c] * len(stats[f"levels {c}"])
        values += [F.coalesce((known[c] == level).cast("double"), F.lit(0.0)) for level in stats[f"levels {c}"]]
    size, names = len(columns), [*numeric, *categorical]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for missing, rows in batch.groupby("missing")["x"]:
                x = np.stack(rows.to_numpy())
                found[missing] = found.get(missing, 0) + x.T @ x
        for missing, total in found.items():
            yield pd.DataFrame({"missing": missing, "cell": np.arange(size * size), "total": total.ravel()})

    gaps = F.concat(*[_missing(df, c).cast("int").cast("string") for c in names])
    cells = df.select(gaps.alias("missing"), F.array(*values).alias("x")).mapInPandas(
        add_up, "missing string, cell int, total double").groupBy("missing", "cell").agg(
        F.sum("total").alias("total")).orderBy("missing", "cell").toPandas()
    return CrossProducts(columns, means, {
        frozenset(c for c, gap in zip(names, missing, strict=True) if gap == "1"):
            part["total"].to_numpy().reshape(size, size)
        for missing, part in cells.groupby("missing")})


def least_squares(products: CrossProducts, target: str, cause: str,
                  others: Sequence[str] = ()) -> tuple[float, float, int] | None:
    """The coefficient of ``cause`` in the fit of ``target`` on it, ``others`` and an intercept.

    Returns (coefficient, classical standard error, residual degrees of freedom), or None if the rows
    don't determine the coefficient.
    """
    total = products.over([target, cause, *others])
    used = [i for i, c in enumerate(products.columns) if c is None or c == cause or c in others]
    y, x = products.columns.index(target), used.index(products.columns.index(cause))
    matrix, right = total[np.ix_(used, used)], total[used, y]
    scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1))
    values, vectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    free = values > 1e-10 * values.max(initial=0)  # levels add up to the intercept, so one is left over
    vectors, values = vectors[:, free], values[free]
    freedom = round(total[0, 0]) - len(values)
    if abs((vectors[x] ** 2).sum() - 1) > 1e-6 or freedom < 1:
        return None
    inverse = vectors / values @ vectors.T / np.outer(scale, scale)
    fitted = inverse @ right
    left = max(total[y, y] - 2 * fitted @ right + fitted @ matrix @ fitted, 0.0)
    return float(fitted[x]), math.sqrt(left / freedom * inverse[x, x]), freedom


def t_test(value: float, freedom: int) -> float:
    """The two-sided p value of a t statistic: the incomplete beta function, by its continued fraction."""
    a, b, x = freedom / 2, 0.5, freedom / (freedom + value * value)
    if x in (0, 1):
        return float(x)
    if turned := x > (a + 1) / (a + b + 2):  # the fraction converges fast on one side only
        a, b, x = b, a, 1 - x
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    fraction = 1.0
    for m in range(200, 0, -1):
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        fraction = 1 + odd / (1 + even / fraction)
    part = front / fraction
    return 1 - part if turned else part


def graph_effects(df: DataFrame, edges: Sequence[tuple[str, str]], outcome: str) -> DataFrame:
    """The linear effect on ``outcome`` of every numeric column with an edge to it in a causal graph.

    ``edges`` are (cause, effect) pairs of column names. Once the parents of a cause are held fixed, no
    other path through the graph can mimic its effect; so each cause is adjusted for its parents. Text
    columns count as categories. Rows are left out of a fit only if they miss one of its columns.

    Returns cause, adjusted_for (ascending), effect, std_error, t_value and p_value. All four numbers
    are null if the rows don't determine the effect. A graph with a cycle or an unknown column is an error.
    """
    parents = {effect: sorted({a for a, b in edges if b == effect}) for _, effect in edges}
    names = sorted({c for edge in edges for c in edge} | {outcome})
    if unknown := set(names) - set(df.columns):
        raise ValueError(f"the graph names columns that are not there: {sorted(unknown)}")
    left = dict(parents)
    while ready := [c for c in left if not set(left[c]) & set(left)]:
        for c in ready:
            del left[c]
    if left:
        raise ValueError(f"the graph has a cycle through {sorted(left)}")
    texts = {c for c in names if df.schema[c].dataType.typeName() in ("string", "boolean")}
    causes = [c for c in parents.get(outcome, []) if c not in texts]
    used = sorted({outcome, *causes, *(p for c in causes for p in parents.get(c, []))})
    products = cross_products(df, [c for c in used if c not in texts], [c for c in used if c in texts])
    rows = []
    for cause in causes:
        adjusted = parents.get(cause, [])
        fit = least_squares(products, outcome, cause, adjusted)
        if fit:
            effect, error, freedom = fit
            t = effect / error if error else math.copysign(math.inf, effect)
            rows.append((cause, adjusted, effect, error, t, t_test(t, freedom)))
        else:
            rows.append((cause, adjusted, None, None, None, None))
    return df.sparkSession.createDataFrame(
        rows, "cause string, adjusted_for array<string>, effect double, std_error double, "
              "t_value double, p_value double")


def principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Principal components of ``columns``, each centred and divided by its sample standard deviation.

    Rows that miss one of the columns are left out. One row per component (from 1, by falling variance)
    and column: loading, variance along the component, singular_value of the scaled rows, and the mean
    and deviation that :func:`component_scores` needs. In each component the largest loading is positive. A
    constant column has no part in any component. Fewer than two complete rows give no components.
    """
    products = cross_products(df, columns)
    total = products.over(columns)
    n = round(total[0, 0])
    shape = "component int, column_name string, loading double, variance double, singular_value double, " \
            "mean double, deviation double"
    if n < 2:
        return df.sparkSession.createDataFrame([], shape)
    shift = total[0, 1:] / n
    covariance = (total[1:, 1:] - n * np.outer(shift, shift)) / (n - 1)
    deviation = np.sqrt(np.maximum(np.diag(covariance), 0))
    spread = np.where(deviation > 0, deviation, 1)
    variance, loadings = np.linalg.eigh(covariance / np.outer(spread, spread))
    rows = []
    for i, at in enumerate(reversed(range(len(columns))), 1):
        axis = loadings[:, at] * np.sign(loadings[np.abs(loadings[:, at]).argmax(), at])
        along = max(float(variance[at]), 0.0)
        rows += [(i, c, float(axis[j]), along, math.sqrt(along * (n - 1)), float(products.means[c] + shift[j]),
                  float(spread[j])) for j, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, shape)


def component_scores(df: DataFrame, components: DataFrame, copy_cols: Sequence[str] = ()) -> DataFrame:
    """The place of each row of ``df`` along saved principal components: ``component_1`` and so on.

    Rows that miss one of the columns keep null scores.
    """
    scores: dict[int, Column] = {}
    for r in components.orderBy("component", "column_name").collect():  # one row per component and column
        part = (F.col(r.column_name) - r.mean) / r.deviation * r.loading
        scores[r.component] = scores[r.component] + part if r.component in scores else part
    return df.select(*copy_cols, *(score.alias(f"component_{i}") for i, score in scores.items()))
