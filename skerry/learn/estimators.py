"""The kinds of models that can be trained on tables, and the preparation each of them needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import (Imputer, OneHotEncoder, QuantileDiscretizer, SQLTransformer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

FEATURES, PREDICTED = "__features", "__pred"
#: How each kind wants its features. Trees split numbers and category numbers as they are. Naive Bayes
#: counts how often each class falls into a bin. The other kinds need indicators and an equal spread.
FORMS = {"random_forest": "plain", "gbm": "plain", "naive_bayes": "binned", "glm": "scaled", "deeplearning": "scaled"}


def feature_stages(numeric: Sequence[str], categorical: Sequence[str], form: str = "plain") -> list:
    """Preprocessing: missing numbers are flagged and imputed with the training mean;
    categories are indexed with missing and unseen values kept as their own level.

    ``scaled`` turns categories into indicators and gives all features the same spread. ``binned``
    turns numbers into indicators as well, one for each of ten equally filled bins and one for missing.
    """
    indexed = [f"__idx_{c}" for c in categorical]
    stages: list = [StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep")]
    stages = stages if categorical else []
    if form == "binned":
        shown, bins = [f"__num_{c}" for c in numeric], [f"__bin_{c}" for c in numeric]
        known = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), double('NaN')) AS `{n}`"
                          for c, n in zip(numeric, shown, strict=True))
        if numeric:
            stages += [SQLTransformer(statement=f"SELECT *, {known} FROM __THIS__"),
                       QuantileDiscretizer(inputCols=shown, outputCols=bins, numBuckets=10, handleInvalid="keep")]
        inputs, indexed = [], [*bins, *indexed]
    else:
        inputs = [f"__imp_{c}" for c in numeric]
        flags = ", ".join(f"CAST(`{c}` IS NULL AS DOUBLE) AS `__miss_{c}`" for c in numeric)
        if numeric:
            stages += [SQLTransformer(statement=f"SELECT *, {flags} FROM __THIS__"),
                       Imputer(inputCols=list(numeric), outputCols=inputs, strategy="mean")]
        inputs = inputs + [f"__miss_{c}" for c in numeric]
    if indexed and form != "plain":
        shown = [f"__one{c}" for c in indexed]
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=shown, dropLast=False, handleInvalid="keep"))
        indexed = shown
    out = "__unscaled" if form == "scaled" else FEATURES
    stages.append(VectorAssembler(inputCols=inputs + indexed, outputCol=out, handleInvalid="keep"))
    if form == "scaled":
        stages.append(StandardScaler(inputCol=out, outputCol=FEATURES, withMean=True, withStd=True))
    return stages


def classifier(kind: str, target: str, classes: int, features: int, params: dict) -> Estimator:
    """An untrained classifier of ``kind`` for the indexed column ``target``.

    ``params`` go to the MLlib estimator. Boosted trees only tell two classes apart, so one series of
    trees is trained for each class against the rest and the surest one decides.
    """
    shared = {"featuresCol": FEATURES, "labelCol": target, "predictionCol": PREDICTED}
    scores = {"probabilityCol": "probability", "rawPredictionCol": "__raw"}
    if kind == "random_forest":
        return RandomForestClassifier(**shared, **scores, **{"numTrees": 100, "maxDepth": 6, "seed": 7} | params)
    if kind == "gbm":
        trees = GBTClassifier(**{"maxIter": 15, "maxDepth": 4, "stepSize": 0.2, "seed": 7} | params)
        trees.setRawPredictionCol("__raw")
        return OneVsRest(**shared, rawPredictionCol="__raw", classifier=trees)
    if kind == "glm":
        return LogisticRegression(**shared, **scores, **{"regParam": 0.001, "maxIter": 50} | params)
    if kind == "naive_bayes":
        return NaiveBayes(**shared, **scores, **{"modelType": "multinomial"} | params)
    if kind == "deeplearning":
        return MultilayerPerceptronClassifier(
            **shared, **scores, **{"layers": [features, 16, 8, classes], "maxIter": 150, "seed": 7} | params)
    raise ValueError(f"unsupported algorithm: {kind}")


def regressor(kind: str, target: str, params: dict) -> Estimator:
    """An untrained regression model of ``kind`` for the column ``target``."""
    shared = {"featuresCol": FEATURES, "labelCol": target, "predictionCol": "prediction"}
    if kind == "random_forest":
        return RandomForestRegressor(**shared, **{"numTrees": 100, "maxDepth": 8, "seed": 7} | params)
    if kind == "gbm":
        return GBTRegressor(**shared, **{"maxIter": 30, "maxDepth": 4, "stepSize": 0.2, "seed": 7} | params)
    if kind == "glm":
        return LinearRegression(**shared, **params)
    raise ValueError(f"unsupported algorithm: {kind}")


CLASSIFIERS = ("glm", "gbm", "random_forest", "naive_bayes", "deeplearning")
REGRESSORS = ("glm", "gbm", "random_forest")
