"""Pseudonymisation: replace values by dictionary words chosen from a stable hash.

This is masking, not anonymity: equal values map to equal words and the mapping is public.

A dictionary is a table of words in a fixed order. Up to ``LITERAL_LIMIT`` words it is read
once (its size is counted first) and embedded in the expression as a literal array, so the
lookup runs in generated code, needs no join and also works on streams. Larger dictionaries
are joined: broadcast when their counted size allows it, shuffled otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from skerry.functions.hashing import is_blank, md5_bucket
from skerry.functions.json import is_json_array
from skerry.operators.positions import position_within_groups

LITERAL_LIMIT = 200_000
BROADCAST_LIMIT = 5_000_000


@dataclass
class Dictionary:
    """Words in order: ``words`` when small enough to inline, else a table ``(idx, word)``."""

    size: int
    words: list[str] | None = None
    table: DataFrame | None = None


def build_dictionary(entries: DataFrame, order_col: str, word: Column,
                     literal_limit: int = LITERAL_LIMIT) -> Dictionary:
    """Number ``word`` from 0 in ``order_col`` order; inline it when it is small."""
    words = entries.select(F.col(order_col).alias("__o"), word.alias("word"))
    size = words.count()
    if size == 0:
        raise ValueError("the pseudonym dictionary is empty")
    if size <= literal_limit:
        rows = words.orderBy("__o").select("word").collect()
        return Dictionary(size=size, words=[r.word for r in rows])
    table = position_within_groups(words, [], ["__o"], out="idx").select("idx", "word")
    return Dictionary(size=size, table=table)


_SEP = "\u0001"


def _word_array(d: Dictionary) -> Column:
    """The words as one constant array (the split of a literal folds to a single literal)."""
    if any(_SEP in w for w in d.words):
        raise ValueError("dictionary words may not contain the U+0001 control character")
    return F.split(F.lit(_SEP.join(d.words)), _SEP)


def _lookup_literal(d: Dictionary, bucket: Column) -> Column:
    return F.element_at(_word_array(d), (bucket + 1).cast("int"))


def _join_lookup(df: DataFrame, d: Dictionary, bucket_col: str, out: str) -> DataFrame:
    table = d.table.select(F.col("idx").alias("__idx"), F.col("word").alias(out))
    if d.size <= BROADCAST_LIMIT:
        table = F.broadcast(table)
    return df.join(table, F.col(bucket_col) == F.col("__idx"), "left").drop("__idx")


def _place_after(df: DataFrame, col: str, out: str) -> DataFrame:
    """Move ``out`` right after ``col`` (unless it replaces it)."""
    if out == col:
        return df
    cols = [c for c in df.columns if c != out]
    i = cols.index(col)
    return df.select(*cols[:i + 1], out, *cols[i + 1:])


def pseudonymize(df: DataFrame, col: str, d: Dictionary, out: str | None = None,
                 salt: str = "", skip_blank: bool = True) -> DataFrame:
    """Replace ``col`` by ``dictionary[md5 bucket of the value]``; null (and, with
    ``skip_blank``, blank) values give null.

    Works in place (``out`` None) or adds ``out`` right after ``col``.
    """
    target = out or col
    bucket = md5_bucket(F.col(col), d.size, salt)
    keep = ~is_blank(F.col(col)) if skip_blank else F.col(col).isNotNull()
    if d.words is not None:
        value = F.when(keep, _lookup_literal(d, bucket))
        return _place_after(df.withColumn(target, value), col, target)
    with_bucket = df.withColumn("__bucket", F.when(keep, bucket))
    joined = _join_lookup(with_bucket, d, "__bucket", "__found").drop("__bucket")
    return _place_after(joined.withColumn(target, F.col("__found")).drop("__found"), col, target)


def pseudonymize_email(df: DataFrame, col: str, d: Dictionary, out: str | None = None,
                       salt: str = "") -> DataFrame:
    """Replace the local part of an email by a dictionary word, keeping the domain.

    Null or blank give null; no at-sign or several give '???'.
    """
    target = out or col
    e = F.col(col)
    n_at = F.size(F.split(e, "@")) - 1
    local, domain = F.substring_index(e, "@", 1), F.substring_index(e, "@", -1)
    tmp = df.withColumn("__local", local)
    tmp = pseudonymize(tmp, "__local", d, out="__word", salt=salt, skip_blank=False)
    value = (F.when(is_blank(e), F.lit(None).cast("string"))
             .when(n_at != 1, F.lit("???"))
             .otherwise(F.concat(F.col("__word"), F.lit("@"), domain)))
    return _place_after(tmp.withColumn(target, value).drop("__local", "__word"), col, target)


def pseudonymize_array(df: DataFrame, col: str, d: Dictionary, out: str | None = None,
                       salt: str = "") -> DataFrame:
    """Map each member of a JSON array text; blank members are dropped, order is kept.

    Null stays null; text that is not a JSON array gives '??'. The result is compact JSON.
    With a large dictionary the members of each distinct array are joined to it.
    """
    target = out or col
    parsed = F.from_json(F.col(col), ArrayType(StringType()))
    kept = F.filter(parsed, lambda x: ~is_blank(x))
    if d.words is not None:
        mapped = F.transform(kept, lambda x: _lookup_literal(d, md5_bucket(x, d.size, salt)))
        value = (F.when(F.col(col).isNull(), F.lit(None).cast("string"))
                 .when(~is_json_array(F.col(col)), F.lit("??"))
                 .otherwise(F.to_json(mapped)))
        return _place_after(df.withColumn(target, value), col, target)
    members = (df.select(F.col(col).alias("__text"), kept.alias("__kept")).distinct()
               .select("__text", F.posexplode("__kept").alias("__pos", "__m"))
               .withColumn("__bucket", md5_bucket(F.col("__m"), d.size, salt)))
    members = _join_lookup(members, d, "__bucket", "__word")
    rebuilt = members.groupBy("__text").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("__pos", "__word"))),
                              lambda s: s["__word"])).alias("__arr"))
    joined = df.join(rebuilt, F.col(col) == F.col("__text"), "left").drop("__text")
    value = (F.when(F.col(col).isNull(), F.lit(None).cast("string"))
             .when(~is_json_array(F.col(col)), F.lit("??"))
             .otherwise(F.coalesce(F.col("__arr"), F.lit("[]"))))
    return _place_after(joined.withColumn(target, value).drop("__arr"), col, target)


def unique_pseudonyms(values: DataFrame, col: str, d: Dictionary, salt: str = "") -> DataFrame:
    """Collision-free mapping ``(value, pseudonym)`` for the distinct non-blank values.

    Each value's word is ``dictionary[md5 bucket]``. Values that get the same word are ranked
    by byte order from 1 and get ``word-rank``. Ranking per word rather than per bucket keeps
    pseudonyms distinct even when the dictionary repeats a word. Ranking is skew-safe.
    """
    distinct = (values.select(F.col(col).alias("value")).where(~is_blank(F.col("value")))
                .distinct().withColumn("__bucket", md5_bucket(F.col("value"), d.size, salt)))
    if d.words is not None:
        worded = distinct.withColumn("__word", _lookup_literal(d, F.col("__bucket")))
    else:
        worded = _join_lookup(distinct, d, "__bucket", "__word")
    ranked = position_within_groups(worded, ["__word"], ["value"], out="__rank")
    return ranked.select(F.col("value").alias(col), F.concat(
        F.col("__word"), F.lit("-"), (F.col("__rank") + 1).cast("string")).alias("pseudonym"))


def new_unique_pseudonyms(mapping: DataFrame, values: DataFrame, col: str, d: Dictionary,
                          salt: str = "") -> DataFrame:
    """Pseudonyms for the values not yet in ``mapping``.

    New values of a word are numbered after the highest number already used with that word. The mapping
    is never broadcast: a stream would send it through Spark's driver again with every batch.
    """
    new = (values.select(col).where(~is_blank(F.col(col))).distinct()
           .join(mapping.select(col).hint("merge"), col, "left_anti"))
    fresh = unique_pseudonyms(new, col, d, salt)
    word = F.regexp_extract("pseudonym", r"^(.*)-\d+$", 1)
    number = F.regexp_extract("pseudonym", r"-(\d+)$", 1).cast("long")
    used = mapping.groupBy(word.alias("__w")).agg(F.max(number).alias("__base"))
    return (fresh.withColumn("__w", word)
            .join(F.broadcast(used) if d.size <= BROADCAST_LIMIT else used, "__w", "left")
            .select(col, F.concat(F.col("__w"), F.lit("-"),
                                  (number + F.coalesce(F.col("__base"), F.lit(0))).cast("string"))
                    .alias("pseudonym")))


def extend_unique_pseudonyms(mapping: DataFrame, values: DataFrame, col: str, d: Dictionary,
                             salt: str = "") -> DataFrame:
    """``mapping`` with the values that it lacks; existing pseudonyms never change."""
    return mapping.unionByName(new_unique_pseudonyms(mapping, values, col, d, salt))
