"""Helpers that several corpus operators use: folds, text slices, samples and components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.session import cut_lineage

BROADCAST_BYTES = 32 << 20


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``. A null id gives null."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string").cast("binary")) % folds


def slices(texts: Sequence[str | None], limit: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a column of texts into runs of about ``limit`` characters: (first position, texts).

    Array work on a run then needs memory in proportion to the limit (or to one longer text),
    however many rows an Arrow batch holds. Nulls become empty texts.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def narrow_broadcast(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a materialised table of fixed-width rows for broadcasting if it is small enough.

    Above ``BROADCAST_BYTES`` the table is returned as it is and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    Each pass points all neighbours of a node to the smallest of them, first the larger ones and
    then the smaller ones, so trees of links turn into stars in a logarithmic number of passes.
    Passes only join and pre-aggregate pairs; no component ever meets in one task. Each pass is
    checkpointed, so a lost executor costs a re-read.
    """
    pairs = _ordered(links.select(F.col(a).alias("x"), F.col(b).alias("y")))
    state = None
    while True:
        pairs = cut_lineage(pairs)
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct())
        state = now
        both = pairs.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(
            pairs.select("lo", "hi"))
        least = both.groupBy("n").agg(F.least(F.min("m"), F.min("n")).alias("to"))
        large = _ordered(both.join(least, "n").where("m > n").select(F.col("m").alias("x"),
                                                                     F.col("to").alias("y")))
        least = large.groupBy("hi").agg(F.min("lo").alias("to"))
        small = large.join(least, "hi").select("to", F.explode(F.array("hi", "lo")).alias("x"))
        pairs = _ordered(small.select("x", F.col("to").alias("y")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("x != y").select(F.greatest("x", "y").alias("hi"),
                                        F.least("x", "y").alias("lo")).distinct()
