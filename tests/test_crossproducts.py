"""Fits and components from cross-products against the same fits made row by row with numpy."""

import itertools

import duckdb
import numpy as np
import pytest

from skerry.learn import crossproducts


def _rows(data_dir, columns, where):
    complete = " AND ".join(f"{c} IS NOT NULL" for c in where)
    return duckdb.connect().execute(
        f"SELECT {', '.join(columns)} FROM '{data_dir}/observations.parquet' WHERE {complete}").fetchnumpy()


def _fit(data_dir, cause, parents):
    used = ["outcome", cause, *parents]
    rows = _rows(data_dir, used, used)
    columns = [np.ones(len(rows["outcome"])), rows[cause].astype(float)]
    for p in parents:
        if rows[p].dtype.kind in "OUM":
            columns += [(rows[p] == level).astype(float) for level in sorted(set(rows[p]))[1:]]
        else:
            columns.append(rows[p].astype(float))
    x, y = np.stack(columns, axis=1), np.asarray(rows["outcome"], float)
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    freedom = len(y) - x.shape[1]
    error = np.sqrt(((y - x @ b) ** 2).sum() / freedom * np.linalg.inv(x.T @ x)[1, 1])
    return b[1], error, freedom


def test_graphs_that_cannot_be_used(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3), 1.0) for i in range(9)],
                               "a double, b double, y double, one double")
    with pytest.raises(ValueError, match="cycle"):
        crossproducts.graph_effects(df, [("a", "b"), ("b", "a"), ("a", "y")], "y")
    with pytest.raises(ValueError, match="not there"):
        crossproducts.graph_effects(df, [("c", "y")], "y")
    same = crossproducts.graph_effects(df, [("b", "a"), ("a", "y"), ("one", "y")], "y").collect()
    assert [(r.cause, r.effect) for r in same] == [("a", None), ("one", None)]  # a is b, and one never changes
    assert crossproducts.graph_effects(df.limit(0), [("a", "y")], "y").first().effect is None
    assert crossproducts.graph_effects(df, [("a", "b")], "y").count() == 0


def test_p_values():
    known = {(2.0, 10): 0.07338803, (0.5, 3): 0.65145, (12.706205, 1): 0.05, (1.959964, 10**7): 0.05, (0.0, 5): 1.0}
    for (t, freedom), p in known.items():  # from printed tables
        assert crossproducts.t_test(t, freedom) == pytest.approx(p, rel=2e-5)
    assert crossproducts.t_test(40.0, 1000) < 1e-200


def test_saved_components_score_new_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 5.0), (2, 2.0, 1.0, 5.0), (3, 4.0, 4.0, 5.0), (4, None, 1.0, 5.0)],
                               "id int, a double, b double, c double")
    saved = crossproducts.principal_components(df, ["a", "b", "c"])
    scores = crossproducts.component_scores(df, saved, ["id"]).collect()
    assert scores[3].component_1 is None
    along = np.array([[s.component_1, s.component_2, s.component_3] for s in scores[:3]])
    variance = [r.variance for r in saved.where("column_name = 'a'").orderBy("component").collect()]
    assert np.allclose(along.var(axis=0, ddof=1), variance) and variance[2] == 0
    assert crossproducts.principal_components(df.limit(1), ["a"]).count() == 0
