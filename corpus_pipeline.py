"""A corpus pipeline: from raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on. ``run`` applies them in
turn to the table ``documents`` and writes each stage's result, so the next one reads a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.llm import languages, leaks, mixture, simhash, toxicity
from skerry.session import write_table
from skerry.tables import load


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in missing languages."""
    return languages.keep_identified(docs, languages.learn_profiles(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, learning from the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, load(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.drop_leaks(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to flatter shares of sources, languages and topics."""
    return mixture.sample_mixture(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of the table ``documents`` in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
