"""Text scoring with a hashed maximum-entropy language model.

The probability of a word given the words before it is a product of two softmaxes: the word's class,
then the word within its class. Both take their weights from hashed features of the context: the
previous word, the word before that (a skip feature) and the two together. The most frequent words
form classes of ``CLASS_WORDS`` words with similar endings. All other words, unseen ones too, share
``TAIL_CLASSES`` classes by ending; inside those, a word's share follows its smoothed count.

Counts come from every training text. Weights are trained by rounds of distributed gradient
updates: each task steps through its texts from the current weights, and the changes are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.llm.shared import fold, slices
from skerry.session import write_table
from skerry.tables import load

END = b"\n"  # no word contains white space
CLASS_WORDS = 64
HEAD_CLASSES = 32
TAIL_CLASSES = 32
KNOWN_WORDS = 1 << 18  # counts that every task holds at most; the counts of other words are joined
CONTEXT_WORDS = 1 << 16
CLASS_ROWS = 1 << 13
WORD_ROWS = 1 << 14
BLOCK = 8192  # positions in one array step
STEPWISE = 24  # rows of one key that are added in step with those of other keys
STEP = 0.3
SMOOTHING = 0.1
_HEAD = CLASS_WORDS * HEAD_CLASSES
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def words_of(text: str) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased, then one end."""
    return [*text.encode().lower().split(), END]


def tail_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % TAIL_CLASSES


class _Codes(dict):
    """Word to code; a word that is not held gets the code of its tail class."""

    def __missing__(self, word: bytes) -> int:
        return KNOWN_WORDS + tail_class(word)


@dataclass
class Model:
    codes: dict[bytes, int]
    classes: np.ndarray       # class of each code
    log_counts: np.ndarray    # log10 of the smoothed count of each code, 0 if it is to be joined
    tail_masses: np.ndarray   # log10 of the summed smoothed counts of each tail class
    class_bias: np.ndarray
    word_bias: np.ndarray
    tokens: int               # in the training texts
    distinct: int
    class_weights: np.ndarray
    word_weights: np.ndarray

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """Codes of all texts in a row, the end of each text, and its words."""
        words = [words_of(t) for t in texts]
        look = self.codes.__getitem__
        codes = np.array([c for own in words for c in map(look, own)], np.int64)
        return codes, np.cumsum([len(w) for w in words]), words

    def contexts(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Three hashes a position: previous word, the one before it, and both.

        Words that are too rare to say much as a context stand for their tail class.
        """
        codes = np.where(codes < CONTEXT_WORDS, codes,
                         KNOWN_WORDS - HEAD_CLASSES + self.classes[codes])
        start = KNOWN_WORDS + TAIL_CLASSES
        firsts = np.r_[0, ends[:-1]]
        one = np.r_[start, codes[:-1]]
        one[firsts] = start
        two = np.r_[start, one[:-1]]
        two[firsts] = start
        one, two = one.astype(np.uint64) + np.uint64(1), two.astype(np.uint64) + np.uint64(1)
        return np.stack([one * _MIX[0], two * _MIX[1], (one * _MIX[0] ^ two) * _MIX[2]])

    def forward(self, codes: np.ndarray, hashes: np.ndarray) -> tuple:
        """Probabilities of the class and of the word within a head class, with the rows used."""
        own = self.classes[codes]
        rows = ((hashes >> np.uint64(40)) % np.uint64(CLASS_ROWS)).astype(np.uint16)
        logits = _logits(self.class_weights, rows)
        logits += self.class_bias
        head = np.flatnonzero(codes < _HEAD)
        mixed = (hashes[:, head] + own[head].astype(np.uint64) * _MIX[2]) * _MIX[0]
        word_rows = ((mixed >> np.uint64(40)) % np.uint64(WORD_ROWS)).astype(np.uint16)
        word_logits = _logits(self.word_weights, word_rows)
        word_logits += self.word_bias.take(own[head], axis=0)
        return own, rows, _softmax(logits), head, word_rows, _softmax(word_logits)


def _logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = weights.take(rows[0], axis=0)
    for own in rows[1:]:
        total += weights.take(own, axis=0)
    return total


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Softmax in place. The exponential is (1 + u + u * u / 2) ** 256 with u = x / 256, which is
    positive for every x and takes array steps alone; its small error is part of the model."""
    np.minimum(logits, 80, out=logits)  # far from overflow in 32 bits
    logits *= 0.5 ** 0.5 / 256
    logits += 0.5 ** 0.5
    logits *= logits  # (1 + u) ** 2 / 2
    logits += 0.5
    for _ in range(8):
        logits *= logits
    logits *= 1 / (logits @ np.ones(logits.shape[1], np.float32))[:, None]
    return logits


def _sums_by_key(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the rows of ``values`` by key, and the keys.

    Keys are taken from the most frequent to the rarest. Step i then adds the i-th row of all keys
    that have one, which are the first ones; what the few very frequent keys have left is added up
    key by key.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    total = values.take(order[starts], axis=0)
    more = np.searchsorted(-sizes, -np.arange(1, STEPWISE + 1), side="left")  # keys with over i rows
    for i, n in enumerate(more[:-1], 1):
        total[:n] += values.take(order[starts[:n] + i], axis=0)
    for key in range(more[-1]):
        rest = order[starts[key] + STEPWISE:starts[key] + sizes[key]]
        total[key] += np.ones(len(rest), np.float32) @ values.take(rest, axis=0)
    return total, ordered[starts]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, tail, n): how often each word occurs in ``docs``, as a written table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text if isinstance(text, str) else ""))
                if len(counts) > 500_000:
                    yield frame(counts)
                    counts.clear()
        yield frame(counts)

    def frame(counts: Counter) -> pd.DataFrame:
        words = list(counts)
        return pd.DataFrame({"word": words, "tail": [tail_class(w) for w in words],
                             "n": list(counts.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(
        run, "word binary, tail int, n long")
    return write_table(counted.groupBy("word", "tail").agg(F.sum("n").alias("n")), "word-counts")


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most ``KNOWN_WORDS``, without sorting all of them: a word is in
    from the least band of counts on whose words, with those of higher bands, are not too many."""
    band = F.floor(F.log2("n") * 64)
    held, least = 0, 1 << 20
    for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        held += row["count"]
        if held > KNOWN_WORDS:
            break
        least = row["band"]
    return counts.where(band >= least)


def new_model(counts: DataFrame) -> Model:
    """A model with the counts' own frequencies and no context weights yet."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = sorted(((bytes(r["word"]), r["tail"], r["n"]) for r in _frequent(counts).collect()),
                 key=lambda r: (-r[2], r[0]))
    head = sorted(top[:_HEAD], key=lambda r: r[0][::-1])  # similar endings share a class
    held = head + top[_HEAD:]
    smoothed = np.array([n for *_, n in held], float) + SMOOTHING
    masses = np.full(TAIL_CLASSES, SMOOTHING)
    for tail, mass in counts.groupBy("tail").agg(F.sum(F.col("n") + SMOOTHING)).collect():
        masses[tail] += mass
    np.subtract.at(masses, [tail for _, tail, _ in head], smoothed[:len(head)])
    masses = np.maximum(masses, SMOOTHING)
    shares = np.full(_HEAD, 1e-9)
    shares[:len(head)] = smoothed[:len(head)]
    shares = shares.reshape(HEAD_CLASSES, CLASS_WORDS)
    classes = np.zeros(KNOWN_WORDS + TAIL_CLASSES, np.int64)
    classes[:_HEAD] = np.arange(_HEAD) // CLASS_WORDS
    classes[len(head):len(held)] = [HEAD_CLASSES + tail for _, tail, _ in held[len(head):]]
    classes[KNOWN_WORDS:] = HEAD_CLASSES + np.arange(TAIL_CLASSES)
    log_counts = np.zeros(KNOWN_WORDS + TAIL_CLASSES)
    log_counts[:len(held)] = np.log10(smoothed)
    width = HEAD_CLASSES + TAIL_CLASSES
    return Model(_Codes({w: i for i, (w, *_) in enumerate(held)}), classes, log_counts,
                 np.log10(masses), np.log(np.r_[shares.sum(axis=1), masses]).astype(np.float32),
                 np.log(shares).astype(np.float32), tokens, distinct,
                 np.zeros((CLASS_ROWS, width), np.float32),
                 np.zeros((WORD_ROWS, CLASS_WORDS), np.float32))


def _descend(weights: np.ndarray, squares: np.ndarray, hits: np.ndarray, rows: np.ndarray,
             gradient: np.ndarray) -> None:
    """One adaptive step on the rows of each feature; positions of a row are added up first."""
    for own in rows:
        total, at = _sums_by_key(gradient, own)
        hits += np.bincount(own, minlength=len(hits))
        squares[at] += np.einsum("ij,ij->i", total, total) / total.shape[1]
        total *= (STEP / np.sqrt(squares[at] + 1e-3))[:, None]
        weights[at] -= total


def train_round(model: Model, docs: DataFrame, text_col: str = "text") -> None:
    """Update the model's weights by one pass of every task over its texts.

    A task returns the change of each row of weights with the number of positions that used it; the
    changes are averaged by these numbers. They are added up in two steps, so no task holds more
    than a share of all changes, and what reaches Spark's driver is as large as the model. As every
    task returns a whole model, there are only four for each core, however many files there are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = [model.class_weights.copy(), model.word_weights.copy()]
        squares = [np.zeros(len(w), np.float32) for w in start]
        hits = [np.zeros(len(w), np.int64) for w in start]
        for batch in batches:
            for _, texts in slices(batch["text"], 400_000):
                codes, ends, _ = model.encode(texts)
                hashes = model.contexts(codes, ends)
                for at in range(0, len(codes), BLOCK):
                    part = codes[at:at + BLOCK]
                    own, rows, p, head, word_rows, q = model.forward(part, hashes[:, at:at + BLOCK])
                    p[np.arange(len(part)), own] -= 1
                    _descend(model.class_weights, squares[0], hits[0], rows, p)
                    if len(head):
                        q[np.arange(len(head)), part[head] % CLASS_WORDS] -= 1
                        _descend(model.word_weights, squares[1], hits[1], word_rows, q)
        for kind, now in enumerate((model.class_weights, model.word_weights)):
            change = (now - start[kind]) * hits[kind][:, None]
            for at in range(0, len(now), 1024):
                yield pd.DataFrame({"kind": [kind], "at": [at],
                                    "hits": [hits[kind][at:at + 1024].tobytes()],
                                    "change": [change[at:at + 1024].astype(np.float32).tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[:1].copy()
        for name, kind in (("hits", np.int64), ("change", np.float32)):
            total = sum(np.frombuffer(x, kind) for x in rows[name])
            first[name] = [total.astype(kind).tobytes()]
        return first

    shape = "kind long, at long, hits binary, change binary"
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    parts = docs.select(F.col(text_col).alias("text")).coalesce(tasks).mapInPandas(run, shape)
    share = F.pmod(F.spark_partition_id(), F.lit(math.isqrt(tasks)))
    parts = parts.groupBy("kind", "at", share).applyInPandas(lambda rows: add(rows), shape)
    for row in parts.groupBy("kind", "at").applyInPandas(add, shape).collect():
        weights = model.word_weights if row["kind"] else model.class_weights
        hits = np.frombuffer(row["hits"], np.int64)
        change = np.frombuffer(row["change"], np.float32).reshape(len(hits), -1)
        weights[row["at"]:row["at"] + len(hits)] += change / np.maximum(hits, 1)[:, None]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rounds: int = 2) -> tuple[Model, DataFrame]:
    """A model of all texts in ``docs`` and their word counts; each text serves in one round."""
    counts = count_words(docs, text_col)
    model = new_model(counts)
    share = F.coalesce(F.pmod(F.xxhash64(id_col), F.lit(rounds)), F.lit(0))
    for i in range(rounds):
        train_round(model, docs.where(share == i), text_col)
    return model, counts


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``score`` is the log10 probability of the text under the model; ``base_score`` the same by
    smoothed word frequencies alone. A null text counts as empty, which is one end. Repeated rows
    are scored apart. Words whose counts the tasks don't hold are joined with ``counts``.
    """
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField(
        id_col, docs.schema[id_col].dataType)]).add("word", "binary").add("times", "long").add(
        "n_tokens", "long").add("n_known", "long").add("base", "double").add("score", "double")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in slices(batch["__text"], 400_000):
                codes, ends, words = model.encode(texts)
                firsts = np.r_[0, ends[:-1]]
                value = model.log_counts[codes]
                total = np.empty(len(codes))
                hashes = model.contexts(codes, ends)
                for at in range(0, len(codes), BLOCK):
                    part = codes[at:at + BLOCK]
                    own, _, p, head, _, q = model.forward(part, hashes[:, at:at + BLOCK])
                    found = np.log10(np.maximum(p[np.arange(len(part)), own], 1e-30), dtype=float)
                    tail = own >= HEAD_CLASSES
                    found[tail] += (value[at:at + BLOCK][tail]
                                    - model.tail_masses[own[tail] - HEAD_CLASSES])
                    found[head] += np.log10(np.maximum(
                        q[np.arange(len(head)), part[head] % CLASS_WORDS], 1e-30))
                    total[at:at + BLOCK] = found
                rows = batch.iloc[first:first + len(texts)]
                # The text's own row has a key that is no word and differs from row to row.
                yield pd.DataFrame({
                    "row": rows["row"], id_col: rows["__id"], "times": 0,
                    "word": [b" %d" % r for r in rows["row"]], "n_tokens": ends - firsts,
                    "n_known": np.add.reduceat(codes < KNOWN_WORDS, firsts, dtype=np.int64),
                    "base": np.add.reduceat(value, firsts),
                    "score": np.add.reduceat(total, firsts)})[schema.names]
                rare = [(r, w, n) for r, own, a, b in zip(rows["row"], words, firsts, ends)
                        for w, n in Counter(own[i] for i in np.flatnonzero(
                            codes[a:b] >= KNOWN_WORDS)).items()]
                if rare:
                    yield pd.DataFrame(rare, columns=["row", "word", "times"]).assign(
                        **{id_col: None, "n_tokens": 0, "n_known": 0, "base": 0.0,
                           "score": 0.0})[schema.names]

    scored = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("__id"),
                         F.col(text_col).alias("__text")).mapInPandas(run, schema)
    joined = scored.join(counts.select("word", "n"), "word", "left")
    value = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    size = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return joined.groupBy("row").agg(
        F.max(id_col).alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
              ).alias("n_known"),
        (F.sum(F.col("base") + value) - F.sum("n_tokens") * size).alias("base_score"),
        F.sum(F.col("score") + value).alias("score")).drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from nine tenths of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    model, counts = train(docs.where(~held_out))
    scored = score_texts(docs, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
                         "score")
