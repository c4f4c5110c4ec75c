"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Unlabelled text holds toxic documents too, so it can't serve as the negative class. The loss on
negatives is therefore estimated as the loss of all text, taken as negative, less the share that
toxic documents have in it, which follows from the class prior. Where that estimate falls below
zero the model has begun to learn single documents by heart, and the step goes back instead.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skerry.llm.shared import fold, narrow_broadcast, slices
from skerry.session import cut_lineage
from skerry.tables import load

TOXIC_FROM = 0.3
LEAST_DOCS = 3          # a word counts once so many confirmed documents have it
CLEAR = 3.0             # and once it is in more of them than chance explains, in standard deviations
DRIVER_BYTES = 64 << 20  # above this, the documents to learn from stay on the executors
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Classifier:
    """A logistic model of the words that a text has; ``words`` are their hashes in order."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        places, sizes = _places(self.words, texts)
        return _scores(self.weights, self.bias, places, np.cumsum(sizes))


def word_hashes(text: str | None) -> np.ndarray:
    """The hashed distinct words of a whole text: runs of letters in lower case."""
    words = set(_WORD.findall(text.lower())) if isinstance(text, str) else ()
    return np.array([zlib.crc32(w) for w in " ".join(words).encode().split()], np.int64)


def _places(words: np.ndarray, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of each text stand in ``words``, in a row, and how many each text has."""
    found = [np.zeros(0, np.int32)]
    for text in texts:
        hashes = word_hashes(text)
        at = np.searchsorted(words, hashes)
        inside = at < len(words)
        at, hashes = at[inside], hashes[inside]
        found.append(at[words[at] == hashes].astype(np.int32))
    return np.concatenate(found), np.array([len(x) for x in found[1:]], np.int64)


def _scores(weights: np.ndarray, bias: float, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.r_[0.0, np.cumsum(weights[places], dtype=float)]
    sums = total[ends] - total[np.r_[0, ends[:-1]]] if len(ends) else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(sums + bias, -50, 50)))


def _slopes(block: tuple, weights: np.ndarray, bias: float, toxic_share: float,
            share: float) -> np.ndarray:
    """What a block of documents adds to the slopes and to the loss on negatives.

    First the slopes of the loss on negatives, then those of the loss on toxic documents, each with
    the bias last, then the loss on negatives itself.
    """
    places, sizes, toxic = block
    score = _scores(weights, bias, places, np.cumsum(sizes))
    negative = share - toxic_share * toxic
    lost = -np.log1p(-np.minimum(score, 1 - 1e-9)) @ negative
    parts = []
    for slope in (score * negative, (score - 1) * toxic_share * toxic):
        parts += [np.bincount(places, np.repeat(slope, sizes), len(weights)), [slope.sum()]]
    return np.concatenate([*parts, [lost]])


def fit(slopes: Callable[[np.ndarray, float], np.ndarray], penalty: np.ndarray, prior: float,
        steps: int = 100, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk estimate with the logistic loss.

    ``slopes`` adds up ``_slopes`` over all documents. Steps adapt to each word. Weights are never
    negative: a word can speak for toxicity, not against it.
    """
    weights, bias = np.zeros(len(penalty)), float(np.log(prior / (1 - prior)))
    squares = np.full(len(penalty) + 1, 1e-8)
    for _ in range(steps):
        total = slopes(weights, bias)
        negative, positive = total[:-1].reshape(2, -1)
        gradient = negative + positive if total[-1] >= 0 else -negative
        squares += gradient ** 2
        step = rate / np.sqrt(squares)
        weights = np.maximum(weights - step[:-1] * (gradient[:-1] + penalty), 0)
        bias -= step[-1] * gradient[-1]
    return weights, bias


def _telling_words(rows: DataFrame, toxic: int, total: int) -> pd.DataFrame:
    """The words that toxic documents have more often than all text, with their documents' numbers."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in slices(batch["text"], 8_000_000):  # a batch may hold many long texts
                hashes = [word_hashes(t) for t in texts]
                toxic = batch["toxic"].to_numpy()[first:first + len(texts)]
                marks = np.repeat(toxic, [len(x) for x in hashes])
                words, at = np.unique(np.concatenate([np.zeros(0, np.int64), *hashes]), return_inverse=True)
                yield pd.DataFrame({"word": words, "n": np.bincount(at, minlength=len(words)),
                                    "toxic": np.bincount(at, marks, len(words)).astype(np.int64)})

    chance = F.col("n") * (toxic / total)
    found = rows.mapInPandas(count, "word long, n long, toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    return found.where((F.col("toxic") >= LEAST_DOCS) & (
        F.col("toxic") - chance > CLEAR * F.sqrt(chance + 0.1))).toPandas().sort_values("word")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", doubt: float = 0.1) -> Classifier:
    """A classifier from the toxic rows of ``labels`` and all ``docs``.

    Every document counts, both in choosing the words and in weighing them. The penalty on a word is
    ``doubt`` times the chance variation of its own slope, so a rare word, such as one of a language
    with few documents, needs no more evidence than a common one. The class prior is the share of
    toxic rows among all labelled ones; without toxic documents every score is the prior. Null
    labels and ids without a document are passed over.
    """
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    prior = marked.agg(F.coalesce(F.avg(F.col(label_col).cast("double")), F.lit(0.0))).first()[0]
    prior = float(np.clip(prior, 1e-4, 0.99))
    ids = cut_lineage(marked.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        narrow_broadcast(ids.withColumn("marked", F.lit(1)), 16), "id", "left").select(
            "text", F.coalesce("marked", F.lit(0)).alias("toxic"))
    toxic, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    found = _telling_words(rows, toxic, total) if toxic else pd.DataFrame()
    if found.empty:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    words = found["word"].to_numpy()

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, sizes = _places(words, batch["text"])
            yield pd.DataFrame({"places": [places.tobytes()], "sizes": [sizes.astype(np.int32).tobytes()],
                                "toxic": [batch["toxic"].to_numpy(np.int8).tobytes()]})

    def block(row: Row) -> tuple:
        return (np.frombuffer(row["places"], np.int32), np.frombuffer(row["sizes"], np.int32),
                np.frombuffer(row["toxic"], np.int8))

    blocks = cut_lineage(rows.mapInPandas(reduce, "places binary, sizes binary, toxic binary"))
    size = blocks.agg(F.sum(F.length("places") + F.length("sizes"))).first()[0]
    shares = prior / toxic, 1 / total
    frequency = np.maximum(found["toxic"] / toxic, found["n"] / total).to_numpy()
    penalty = doubt * prior * np.sqrt(frequency / toxic)
    if size <= DRIVER_BYTES:
        whole = tuple(map(np.concatenate, zip(*map(block, blocks.collect()))))
        weights, bias = fit(lambda w, b: _slopes(whole, w, b, *shares), penalty, prior)
    else:
        kept = blocks.rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)
        weights, bias = fit(lambda w, b: kept.map(lambda x: _slopes(x, w, b, *shares)).treeReduce(np.add),
                            penalty, prior)
        kept.unpersist()
    used = weights > 0
    return Classifier(words[used], weights[used], bias)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """The score of each whole text, 0 to 1; a null or empty text gets the score of no words."""
    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series(classifier.scores(texts))

    # Marked so that Spark runs it once, also when a later filter reads its result.
    return judge.asNondeterministic()(text)


def drop_toxic(docs: DataFrame, classifier: Classifier, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC_FROM``."""
    scored = docs.withColumn("__toxicity", toxicity(F.col(text_col), classifier))
    return scored.where(F.col("__toxicity") < TOXIC_FROM).select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the documents and labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    classifier = train(docs.where(~held_out), load(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       toxicity(F.col("text"), classifier).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
