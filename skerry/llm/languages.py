"""Language identification by rank-order profiles of character n-grams.

Each language's profile lists its most frequent n-grams by rank. A text is ranked the same way,
and the language with the smallest out-of-place distance wins: the sum, over the text's n-grams,
of how far each lies from its rank in the profile, or the profile's length if it is missing there.
N-grams are counted by a 16-bit hash, which turns counting into array work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.llm.shared import fold, slices
from skerry.tables import load

UNDETERMINED = "und"
LONGEST_GRAM = 4
PROFILE_LENGTH = 300
GRAM_BITS = 16
SLICE = 500_000  # characters whose n-grams a task holds at once


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashed n-grams of each text, repeats included.

    Texts are lower-cased, everything but letters counts as a gap between words, and n-grams of one
    to ``LONGEST_GRAM`` characters lie within one word and the gaps at its sides.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    ends = np.cumsum([len(t) for t in lowered])
    keep = letter | np.r_[True, letter[:-1]]  # one gap after each word
    keep[np.r_[0, ends[:-1]]] = True
    ends = np.cumsum(keep)[ends - 1]
    letter = letter[keep]
    codes = np.where(letter, codes[keep], 0).astype(np.uint64)
    grams = []
    value, inner = codes.copy(), np.ones(len(codes), bool)
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            value = value[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
            inner = inner[:-1] & letter[n - 2:-1] if n > 2 else inner[:-1]
        at = np.flatnonzero(inner if n > 2 else letter[:len(value)] | letter[n - 1:])
        hashed = (value[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        grams.append(np.split((hashed >> np.uint64(64 - GRAM_BITS)).astype(np.int64),
                              np.searchsorted(at, ends[:-1])))
    return [np.concatenate(parts) for parts in zip(*grams)]


def ranked(counts: np.ndarray, length: int) -> np.ndarray:
    """The hashes of the most frequent n-grams, best first; ties go to the smaller hash."""
    seen = np.flatnonzero(counts)
    order = counts[seen] * (1 << GRAM_BITS) + ((1 << GRAM_BITS) - 1 - seen)
    if len(order) > length:
        order = np.partition(order, len(order) - length)[-length:]
    return (1 << GRAM_BITS) - 1 - np.sort(order)[::-1] % (1 << GRAM_BITS)


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                   length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, counted over every row with a language and a text.

    Tasks add up their counts before the shuffle, so it grows with tasks and languages, not with
    text. The result has ``length`` numbers a language.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, texts in slices(batch["text"], SLICE):
                grams = pd.Series(gram_hashes(texts))
                langs = batch["lang"].iloc[first:first + len(texts)].to_numpy()
                for lang, own in grams.groupby(langs):
                    totals[lang] = totals.get(lang, 0) + np.bincount(
                        np.concatenate(own.to_list()), minlength=1 << GRAM_BITS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = (rows.where("lang IS NOT NULL AND text IS NOT NULL")
              .mapInPandas(run, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def add_language(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                 out: str = "language") -> DataFrame:
    """Add ``out``, a struct of ``lang`` and ``score``, judged from the whole text alone.

    The score is one less the distance as a share of the largest possible. Null texts, texts
    without a letter and an empty set of profiles give ``und`` and zero. Equal distances go to the
    first language by name.
    """
    names = sorted(profiles)
    length = max([len(p) for p in profiles.values()], default=1)
    places = np.full((len(names), 1 << GRAM_BITS), -1, np.int32)
    for i, name in enumerate(names):
        places[i, profiles[name]] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang string, score double")
    def judge(column: pd.Series) -> pd.DataFrame:
        found = []
        for _, texts in slices(column, SLICE):
            for grams in gram_hashes(texts):
                if not len(grams) or not names:
                    found.append((UNDETERMINED, 0.0))
                    continue
                own = ranked(np.bincount(grams, minlength=1 << GRAM_BITS), length)
                there = places[:, own]
                away = np.where(there < 0, length, np.abs(there - np.arange(len(own)))).sum(axis=1)
                best = int(away.argmin())
                found.append((names[best], 1 - away[best] / (length * len(own))))
        return pd.DataFrame(found, columns=["lang", "score"])

    # Marked so that Spark runs it once, also when a later filter reads its result.
    return docs.withColumn(out, judge.asNondeterministic()(F.col(text_col)))


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` in a known language; a missing ``lang_col`` is filled with it."""
    judged = add_language(docs, profiles, text_col, "__language")
    return judged.where(F.col("__language.lang") != UNDETERMINED).withColumn(
        lang_col, F.coalesce(lang_col, "__language.lang")).select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a language."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    judged = add_language(docs.select("doc_id", "text"), learn_profiles(docs.where(~held_out)))
    return judged.select("doc_id", held_out.alias("held_out"),
                         F.col("language.lang").alias("lang_pred"),
                         F.col("language.score").alias("score"))
