"""Mixing documents to target shares by source, language and topic.

Documents fall into cells by source, language and topic. Iterative proportional fitting scales the
cells' token weights to each of the three target marginals by turns, until all hold. A document is
then drawn with a probability in proportion to its cell's weight over its present tokens, at most
one, calibrated so that the expected tokens meet a budget. Chance comes from a hash, so a lost task
draws the same documents again.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.session import write_table
from skerry.tables import load

DIMENSIONS = ("source", "lang", "topic")
TOPICS = 8
BUDGET = 0.5       # expected tokens, as a share of those there are
FLATTENING = 0.5   # default targets: present shares to this power
UNKNOWN = "unknown"


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``__counts``, how often each word occurs in the text, by hashed word, and ``n_tokens``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern=r"\W+").transform(
        docs.withColumn("__text", text))
    return HashingTF(inputCol="__tokens", outputCol="__counts", numFeatures=1024).transform(tokens).select(
        *docs.columns, "__counts", F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_tokens"))


def learn_topics(counted: DataFrame, topics: int = TOPICS) -> PipelineModel | None:
    """Groups of documents with similar words, fitted on all documents with ``__counts``.

    None if there are no documents to fit.
    """
    if counted.isEmpty():
        return None
    return Pipeline(stages=[
        Normalizer(inputCol="__counts", outputCol="__features"),
        KMeans(featuresCol="__features", predictionCol="__topic", k=topics, seed=5,
               initMode="random", maxIter=8),
    ]).fit(counted.select("__counts"))


def add_cell(counted: DataFrame, topics: PipelineModel | None) -> DataFrame:
    """Replace ``__counts`` by the struct ``__cell`` (source, lang, topic as text)."""
    known = topics.transform(counted) if topics else counted.withColumn("__topic", F.lit(0))
    return known.withColumn("__cell", F.struct(
        F.coalesce("__source", F.lit(UNKNOWN)).alias("source"),
        F.coalesce("__lang", F.lit(UNKNOWN)).alias("lang"),
        F.col("__topic").cast("string").alias("topic"))).drop(
        "__counts", "__features", "__topic", "__source", "__lang")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], rounds: int = 30,
         tolerance: float = 0.01) -> DataFrame:
    """Cells (the dimensions and ``tokens``) with ``weight``, whose shares meet the targets.

    A dimension without targets gets its present shares to the power ``FLATTENING``. Values that a
    target leaves out get nothing. Sources may be many: they stay a table, one row each, and a round
    scales every source to its target and adds up what languages and topics have then. Those sums, a
    few for each language, are fitted to their own two marginals at once on Spark's driver. Fitting
    ends when all marginals are within ``tolerance`` or, where the cells can't meet the targets
    together, after ``rounds``.
    """
    spark = cells.sparkSession
    cells = cells.where("tokens > 0").withColumn("group", F.concat_ws("\n", "lang", "topic"))
    sources = cells.groupBy("source").agg(
        F.sum("tokens").alias("own"),
        F.collect_list(F.struct("lang", "topic", "group", "tokens")).alias("parts"))
    if "source" in targets:
        given = spark.createDataFrame([(k, float(v)) for k, v in targets["source"].items()],
                                      "source string, share double")
        sources = sources.join(given, "source")
    else:
        sources = sources.withColumn("share", F.pow("own", F.lit(FLATTENING)))
    sources = write_table(sources, "mixture-sources")
    total = sources.agg(F.sum("share")).first()[0] or 1.0

    now = {tuple(r[:2]): float(r[2]) for r in cells.groupBy("lang", "topic").agg(
        F.sum("tokens")).collect()}
    wanted = [_shares(now, axis, targets.get(name)) for axis, name in enumerate(DIMENSIONS[1:])]
    factors = {pair: 1.0 for pair in now}
    for _ in range(rounds):
        held = F.from_json(F.lit(json.dumps({"\n".join(k): v for k, v in factors.items()})),
                           "map<string,double>")
        scaled = F.transform("parts", lambda p: p["tokens"] * F.coalesce(held[p["group"]], F.lit(0.0)))
        reach = F.aggregate(scaled, F.lit(0.0), lambda x, y: x + y)
        weighted = sources.withColumn("by", F.when(reach > 0, F.col("share") / total / reach)
                                      .otherwise(0.0)).select(
            "source", "by", F.explode("parts").alias("p")).select(
            "source", "p.lang", "p.topic", "p.tokens",
            (F.col("by") * F.col("p.tokens") * F.coalesce(held[F.col("p.group")], F.lit(0.0))
             ).alias("weight"))
        now = {tuple(r[:2]): r[2] for r in weighted.groupBy("lang", "topic").agg(
            F.sum("weight")).collect()}
        if all(abs(_sum(now, axis, name) - share) <= tolerance * share
               for axis, shares in enumerate(wanted) for name, share in shares.items()):
            break
        for _ in range(200):
            for axis, shares in enumerate(wanted):
                by = {name: share / (_sum(now, axis, name) or 1.0) for name, share in shares.items()}
                for pair in now:
                    now[pair] *= by.get(pair[axis], 0.0)
                    factors[pair] *= by.get(pair[axis], 0.0)
    return write_table(weighted, "mixture-weights")


def _sum(weights: Mapping[tuple[str, str], float], axis: int, name: str) -> float:
    return sum(w for pair, w in weights.items() if pair[axis] == name)


def _shares(now: Mapping[tuple[str, str], float], axis: int,
            given: Mapping[str, float] | None) -> dict[str, float]:
    """The target share of each language or topic that there is."""
    names = sorted({pair[axis] for pair in now})
    raw = {n: given.get(n, 0.0) if given else _sum(now, axis, n) ** FLATTENING for n in names}
    return {n: share / (sum(raw.values()) or 1.0) for n, share in raw.items()}


def calibrate(cells: DataFrame, budget: float) -> DataFrame:
    """Add ``probability`` to raked cells, so that ``budget`` of all tokens are expected.

    Probabilities follow weight by tokens; where they reach one, the other cells make up for it.
    """
    rate = F.col("weight") / F.col("tokens")
    steps = [1.2 ** k for k in range(100)]
    total, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    scales = [budget * (total or 0) / (weight or 1.0) * step for step in steps]
    expected = cells.agg(*[F.sum(F.least(F.lit(1.0), rate * s) * F.col("tokens")) for s in scales]
                         ).first()
    scale = float(np.interp(budget * (total or 0), [x or 0.0 for x in expected], scales))
    return cells.withColumn("probability", F.least(F.lit(1.0), rate * scale))


def sample_mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                   budget: float = BUDGET, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = 1, columns: Sequence[str] | None = None) -> DataFrame:
    """The documents drawn, with ``topic``, ``n_tokens`` and ``probability``.

    Texts are read once: their word counts are written with the ``columns`` to return, which are
    all by default. Leaving out the text saves writing it.

    Expected tokens are ``budget`` times those there are. Null sources and languages count as
    ``unknown``; documents without words are never drawn; repeated rows are drawn alike. Columns of
    ``docs`` with the names of the added ones are replaced. An empty table gives an empty result.
    """
    added = ("topic", "n_tokens", "probability")
    docs = docs.drop(*added)
    columns = [c for c in columns or docs.columns if c not in added]
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 40))
    counted = write_table(count_words(docs, text_col).select(
        *columns, F.col("source").alias("__source"), F.col("lang").alias("__lang"), "__counts", "n_tokens",
        (chance / float(1 << 40)).alias("__chance")), "mixture-documents")
    placed = add_cell(counted, learn_topics(counted))
    cells = write_table(placed.groupBy("__cell").agg(F.sum("n_tokens").alias("tokens")).select(
        "__cell.*", "tokens"), "mixture-cells")
    rates = write_table(calibrate(rake(cells, targets or {}), budget).select(
        F.struct(*DIMENSIONS).alias("__cell"), "probability"), "mixture-rates")
    return placed.where("n_tokens > 0").join(rates, "__cell").where(
        F.col("__chance") < F.col("probability")).select(
        *columns, F.col("__cell.topic").alias("topic"), "n_tokens", "probability")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that large sources and languages weigh less: half of all tokens."""
    return sample_mixture(load(spark, data_dir, "documents"), columns=["doc_id", "source", "lang"])
