"""Local linear explanations of a classifier (LIME for tabular rows).

One synthetic neighbourhood is drawn and scored once with the model; it is shared by every
row. For each explained row the first sample is replaced by the row itself, samples are
weighted by a kernel on their distance to the row, and a ridge regression of each class
probability on the preprocessed features gives the explanation. Rows are explained in
parallel with ``mapInPandas``; only the bounded sample (``n`` rows) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.learn.tabular import class_labels, predict, sample_neighborhood


def _ridge(x: np.ndarray, y: np.ndarray, w: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted ridge with an unpenalised intercept; returns (coefficients, intercepts)."""
    sw = w.sum()
    xm = (w[:, None] * x).sum(0) / sw
    ym = (w[:, None] * y).sum(0) / sw
    xc, yc = x - xm, y - ym
    a = xc.T @ (w[:, None] * xc) + alpha * np.eye(x.shape[1])
    b = np.linalg.solve(a, xc.T @ (w[:, None] * yc))
    return b, ym - xm @ b


def explain_rows(rows: DataFrame, train: DataFrame, model: PipelineModel, id_col: str,
                 numeric: Sequence[str], categorical: Sequence[str], n: int = 1000,
                 kernel_width: float = 10.0, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """Explanations of each row, as one table holding two kinds of rows (split them with
    ``explanation_parts``): coefficients ``(_exp_id, feature, coef_<class>...)`` and one
    summary row per explained row ``(_exp_id, features, r2_score, kernel_distance_avg,
    kernel_distance_std)``, where the kernel fields are the mean and population deviation of
    the sample weights.
    """
    numeric, categorical = list(numeric), list(categorical)
    labels = class_labels(model)
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in numeric]).first()
    means = {c: float(stats[f"m_{c}"]) for c in numeric}
    stds = {c: float(stats[f"s_{c}"] or 1.0) for c in numeric}
    sample = sample_neighborhood(train, numeric, categorical, n=n, seed=seed)
    scored = predict(model, sample, copy_cols=["sample_id", *numeric, *categorical])
    local = scored.orderBy("sample_id").toPandas()  # bounded: n rows
    probs = np.vstack(local["probability"].to_numpy())
    feature_names = numeric + categorical
    to_explain = predict(model, rows, copy_cols=[id_col, *numeric, *categorical])

    base_num = np.column_stack([
        (local[c].astype("float64").fillna(means[c]).to_numpy() - means[c]) / (stds[c] or 1.0)
        for c in numeric]) if numeric else np.zeros((len(local), 0))
    base_cat = [local[c].to_numpy(dtype=object) for c in categorical]
    shared = rows.sparkSession.sparkContext.broadcast((base_num, base_cat, probs))

    def run(batches):
        num, cats, base_probs = shared.value
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                own_num = np.asarray([((r[c] if r[c] is not None and not pd.isna(r[c]) else means[c])
                                       - means[c]) / (stds[c] or 1.0) for c in numeric])
                x_num = num.copy()
                x_num[0] = own_num
                cat_cols = []
                for c, values in zip(categorical, cats):
                    ref = r[c]
                    same = (pd.isna(values) if ref is None else (values == ref)).astype("float64")
                    same[0] = 1.0
                    cat_cols.append(same)
                x = np.column_stack([x_num, *cat_cols]) if cat_cols else x_num
                y = base_probs.copy()
                y[0] = np.asarray(r["probability"], dtype="float64")
                d = np.sqrt(((x - x[0]) ** 2).sum(1))
                w = np.sqrt(np.exp(-(d ** 2) / kernel_width ** 2))
                b, c0 = _ridge(x, y, w, alpha)
                pred = x @ b + c0
                ss_res = ((y - pred) ** 2).sum(0)
                ss_tot = ((y - y.mean(0)) ** 2).sum(0)
                r2 = float(np.mean(np.where(ss_tot > 0, 1 - ss_res / np.where(ss_tot > 0, ss_tot, 1), 0.0)))
                exp_id = int(r[id_col])
                for j, f in enumerate(feature_names):
                    out.append((exp_id, f, *[float(v) for v in b[j]], None, None, None, None))
                out.append((exp_id, None, *[None] * len(labels), ",".join(feature_names), r2,
                            float(w.mean()), float(w.std())))
            yield pd.DataFrame(out, columns=["_exp_id", "feature", *[f"coef_{lab}" for lab in labels],
                                             "features", "r2_score", "kernel_distance_avg",
                                             "kernel_distance_std"])

    coef_fields = ", ".join(f"coef_{lab} double" for lab in labels)
    schema = (f"_exp_id long, feature string, {coef_fields}, features string, r2_score double, "
              "kernel_distance_avg double, kernel_distance_std double")
    return to_explain.mapInPandas(run, schema)


def explanation_parts(explained: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``explain_rows`` into (coefficients, summary)."""
    coef_cols = [c for c in explained.columns if c.startswith("coef_")]
    coefs = explained.where(F.col("feature").isNotNull()).select("_exp_id", "feature", *coef_cols)
    summary = explained.where(F.col("feature").isNull()).select(
        "_exp_id", "features", "r2_score", "kernel_distance_avg", "kernel_distance_std")
    return coefs, summary
