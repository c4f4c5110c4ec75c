"""Benchmark items inside training documents, by MinHash containment search.

An item counts as leaked if at least ``CONTAINED`` of its distinct five-word shingles occur in a
document, however long that document is. The search keeps only a MinHash sketch of each item: its
smallest shingle hashes. Items are partitioned by size, and each partition's sketches are one longer
than the number of shingles that a leaked item of that size may lack, so a document with a leaked
item always has one of its sketch's hashes. The few pairs found that way are verified by the exact
share of all the item's shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.shared import narrow_broadcast
from skerry.session import cut_lineage, write_table
from skerry.tables import load

SHINGLE_WORDS = 5
CONTAINED = 0.8


def words(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, sizes: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """The distinct hashes of a whole text's shingles of the given numbers of words."""
    def hashes(w: Column, size: int) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) >= size, each).otherwise(F.array().cast("array<bigint>"))

    # The words are bound to a lambda's variable, so that they are split once a text.
    return F.array_distinct(F.get(F.transform(
        F.array(words(text)), lambda w: F.concat(*(hashes(w, size) for size in sizes))), F.lit(0)))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               contained: float = CONTAINED) -> DataFrame:
    """(id, item id, item_shingles, containment) for every leaked item of every document.

    An item of fewer than five words is one shingle of its own length, so it is found wherever its words
    stand together. Repeated items are found once under each of their ids, and repeated documents once
    under their id. Documents without an id, and items or documents without words, are in no pair. Either table
    may be empty.
    """
    texts = items.select(F.col(item_id_col).alias("__item"), F.col(item_text_col).alias("__text"))
    length = F.least(F.size(words(F.col("__text"))), F.lit(SHINGLE_WORDS))
    own_size = F.coalesce(*(F.when(length == size, shingles(F.col("__text"), [size]))
                            for size in range(1, SHINGLE_WORDS + 1)))
    tests = write_table(
        texts.distinct().select("__item", own_size.alias("__shingles"), length.alias("__size"),
                                F.xxhash64("__item", "__text").alias("__key")).where("__size > 0"),
        "benchmark-shingles").withColumn("__n", F.size("__shingles"))
    sizes = [r[0] for r in tests.select("__size").distinct().orderBy("__size").collect()] or [SHINGLE_WORDS]
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("__n")))  # size of the item's partition
    length = F.least(F.col("__n"), F.floor(largest * (1 - contained) + 1e-9) + 1).cast("int")
    sketches = cut_lineage(tests.select("__key", F.explode(
        F.slice(F.array_sort("__shingles"), F.lit(1), length)).alias("__hash")))

    own = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).where(
        "__id IS NOT NULL")
    # The outer form keeps Spark from testing for empty arrays first, which would hash texts twice.
    hashes = own.select("__id", F.explode_outer(shingles(F.col("__text"), sizes)).alias("__hash"))
    pairs = write_table(hashes.join(narrow_broadcast(sketches, 24), "__hash").select(
        "__id", "__key").distinct(), "leak-candidates")

    suspects = own.join(pairs.select("__id").distinct(), "__id", "left_semi").select(
        "__id", shingles(F.col("__text"), sizes).alias("__own"))
    share = F.size(F.array_intersect("__own", "__shingles")) / F.col("__n")
    return (suspects.join(pairs, "__id").join(tests, "__key").withColumn("containment", share)
            .where(F.col("containment") >= contained - 1e-9)
            .groupBy(F.col("__id").alias(id_col), F.col("__item").alias(item_id_col),
                     F.col("__n").alias("item_shingles")).agg(
                         F.max("containment").alias("containment")))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = write_table(find_items(docs, items, id_col, **options).select(id_col).distinct(),
                        "leaked-documents")
    return docs.join(found, id_col, "left_anti").select(*docs.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles found there."""
    return find_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
